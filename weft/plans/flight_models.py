"""Flight-delay models: encoders, single models, sweeps and stacked ensembles,
all fitted on training years (UTC year of utc2H up to 2017, or YEAR up to
2017 for the tree sweep) and scored on 2018."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.operators import ensembles as en
from weft.operators import flights as fl
from weft.operators.ranking import global_rank
from weft.operators.sizing import bounded_broadcast, dealt_out
from weft.session import fresh_dir, read_table

SEED = 42
INDEXED_COLUMNS = ("OP_UNIQUE_CARRIER", "ORIGIN", "DEST")
ROC_SCORES = ("prev_dep_delay_fair_1", "mean_prev_dep_delay", "outbound_delay_2H", "od_median_delay_2H")
TREE_DEPTHS = (5, 10, 15, 20)
MIN_LEAF_SHARE = 0.005  # smaller leaves only learn noise
#: The meta model trusts predictions on training rows, so its base models must not fit them too closely.
STACKED_LEAF_SHARE = 0.05
MAX_BINS = 350
TASK_ROWS = 100_000


def _flights(spark, data_dir):
    return read_table(spark, data_dir, "flights")


def training_rows(flights: DataFrame) -> DataFrame:
    """Usable flights of the training years (UTC year of utc2H up to 2017)."""
    return fl.not_cancelled_or_diverted(flights).where(fl.is_train())


def index_table(train: DataFrame, columns=INDEXED_COLUMNS) -> DataFrame:
    """``(column_name, value, index, train_rows)``: values by falling training
    frequency, ties by value; one row per distinct non-null value."""
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("p"))
    counts = long.select("p.column_name", "p.value").where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("train_rows")
    )
    # One global rank over (column, falling count, value), then each column's
    # start is subtracted: no task ever holds all values of a column.
    ranked = global_rank(counts, [F.asc("column_name"), F.desc("train_rows"), F.asc("value")], "__r")
    sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("__n"))
    # one row per indexed column
    starts = sizes.select(
        "column_name", F.sum("__n").over(Window.orderBy("column_name").rowsBetween(Window.unboundedPreceding, -1)).alias("__start")
    ).fillna(0, subset=["__start"])
    return ranked.join(F.broadcast(starts), "column_name").select(
        "column_name", "value", (F.col("__r") - F.col("__start") - 1).cast("int").alias("index"), "train_rows"
    )


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered indexes of carrier, origin and destination codes on training flights."""
    return index_table(training_rows(_flights(spark, data_dir)))


def _carrier_index(spark, data_dir):
    idx = index_table(training_rows(_flights(spark, data_dir)), ("OP_UNIQUE_CARRIER",))
    k = idx.count()
    return idx, k


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot vectors (last slot dropped) of the carrier index for 2018 flights."""
    idx, k = _carrier_index(spark, data_dir)
    test = fl.not_cancelled_or_diverted(_flights(spark, data_dir)).where(fl.is_test())
    values = test.select(F.col("OP_UNIQUE_CARRIER").alias("value")).distinct()
    j = values.join(bounded_broadcast(idx.select("value", "index"), rows=k), "value", "left")
    index = F.coalesce("index", F.lit(k))
    vector = (
        F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))
        if k > 0
        else F.array().cast("array<double>")
    )
    return j.select("value", index.cast("int").alias("index"), vector.alias("vector"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 stacking features of each usable flight as one vector, NaN for missing."""
    rows = fl.stacking_features(fl.not_cancelled_or_diverted(_flights(spark, data_dir)))
    vec = en.assembler(fl.STACKING_FEATURES, "v").transform(rows)
    return vec.select(F.col("DEP_DEL15").alias("label"), vector_to_array("v").alias("features"))


def run_indexed_feature_table(spark: SparkSession, flights: DataFrame, path: str) -> DataFrame:
    """Write usable flights with the carrier index and stacking features, partitioned by YEAR,
    replacing any earlier table, and read it back."""
    idx = index_table(training_rows(flights), ("OP_UNIQUE_CARRIER",))
    k = idx.count()
    usable = fl.stacking_features(fl.usable_flights(flights))
    j = usable.join(bounded_broadcast(idx.select(F.col("value").alias("OP_UNIQUE_CARRIER"), "index"), rows=k), "OP_UNIQUE_CARRIER", "left")
    table = j.select(
        "YEAR", "utc2H", "OP_UNIQUE_CARRIER", F.coalesce("index", F.lit(k)).cast("int").alias("carrier_index"), "DEP_DEL15",
        fl.feature_array(fl.STACKING_FEATURES, nan_for_null=False).alias("features"),
    )
    table.write.mode("overwrite").partitionBy("YEAR").parquet(path)
    schema = "utc2H timestamp, OP_UNIQUE_CARRIER string, carrier_index int, DEP_DEL15 double, features array<double>, YEAR int"
    back = spark.read.schema(schema).parquet(path)
    return back.select("YEAR", "utc2H", "OP_UNIQUE_CARRIER", "carrier_index", "DEP_DEL15", "features")


def indexed_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table, written partitioned by year and read back."""
    return run_indexed_feature_table(spark, _flights(spark, data_dir), fresh_dir(spark, "indexed_features"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of single delay features as scores for the 2018 delay label."""
    test = fl.usable_flights(_flights(spark, data_dir)).where(fl.is_test()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        labels = {r[0] for r in test.select("DEP_DEL15").distinct().collect()}
        rows = []
        for c in ROC_SCORES:
            if {0.0, 1.0} <= labels:
                ev = BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="DEP_DEL15", metricName="areaUnderROC", numBins=0)
                rows.append((c, float(ev.evaluate(test.withColumn(c, F.col(c).cast("double"))))))
            else:
                rows.append((c, None))
    finally:
        test.unpersist()
    return spark.createDataFrame(rows, "score string, auc double")


# ------------------------------------------------------------------- models


def _split_usable(spark, data_dir):
    """Usable flights with label, training weight and split, the weights from training rows only."""
    usable = fl.stacking_features(fl.with_split(fl.usable_flights(_flights(spark, data_dir))))
    usable = usable.withColumn("label", F.col("DEP_DEL15"))
    weights = fl.class_weights(usable.where(F.col("split") == "train"))
    return en.with_weights(usable, weights)


def _prepared(spark, data_dir, features):
    data = en.assembler(features).transform(_split_usable(spark, data_dir))
    data = dealt_out(data.select("label", "weight", "split", "features"), TASK_ROWS).persist(StorageLevel.MEMORY_AND_DISK)
    return data.where(F.col("split") == "train"), data.where(F.col("split") == "test"), data


def _confusion_of(model, test):
    return en.confusion(model.transform(test))


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-10 tree on the 33 tree features, trained on YEAR <= 2017, confusion on 2018."""
    return _tree_sweep(spark, data_dir, depths=(10,), sets={"all": fl.TREE_FEATURES}).drop("feature_set", "depth")


def weighted_forest(seed: int = SEED, **settings) -> RandomForestClassifier:
    """A forest of 50 trees that gives both labels the same weight."""
    return RandomForestClassifier(numTrees=50, weightCol="weight", seed=seed, **settings)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted forest of 50 trees on the 22 boosted-stacking features."""
    train, test, data = _prepared(spark, data_dir, fl.BOOSTED_FEATURES)
    return _confusion_of(weighted_forest().fit(train), test)


def save_forest(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Fit the forest of :func:`random_forest` on the training years and save it."""
    train, _, data = _prepared(spark, data_dir, fl.BOOSTED_FEATURES)
    weighted_forest().fit(train).write().overwrite().save(model_dir)
    data.unpersist()


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted boosted trees, 50 rounds, on the 22 boosted-stacking features."""
    train, test, data = _prepared(spark, data_dir, fl.BOOSTED_FEATURES)
    m = GBTClassifier(maxIter=50, weightCol="weight", seed=SEED).fit(train)
    return _confusion_of(m, test)


def elastic_net_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strongly regularised elastic-net logistic model on the 15 stacking features."""
    train, test, data = _prepared(spark, data_dir, fl.STACKING_FEATURES)
    m = LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.2).fit(train)
    return _confusion_of(m, test)


def run_flight_stacking(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Forest (weighted) and tree feed a logistic meta model; models are saved to ``out_dir``."""
    train, test, data = _prepared(spark, data_dir, fl.STACKING_FEATURES)
    stacked = en.fit_stacked(
        train,
        [("rf_pred", RandomForestClassifier(numTrees=50, weightCol="weight", seed=SEED)), ("dt_pred", DecisionTreeClassifier(seed=SEED))],
        LogisticRegression(maxIter=100),
    )
    for name, m in stacked.base:
        m.write().overwrite().save(f"{out_dir}/{name}")
    stacked.meta.write().overwrite().save(f"{out_dir}/meta")
    out = stacked.transform(test)
    return out.groupBy("label", "rf_pred", "dt_pred", "prediction").agg(F.count(F.lit(1)).alias("count"))


def flight_stacking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement counts of the forest, the tree and the stacked prediction on 2018 flights."""
    return run_flight_stacking(spark, data_dir, fresh_dir(spark, "flight_stacking"))


def flight_boosted_stacking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two seeded weighted forests and weighted boosted trees under a logistic meta model."""
    train, test, data = _prepared(spark, data_dir, fl.BOOSTED_FEATURES)
    stacked = en.fit_stacked(
        train,
        [
            ("rf1_pred", weighted_forest(minWeightFractionPerNode=STACKED_LEAF_SHARE)),
            ("rf2_pred", weighted_forest(SEED + 1, minWeightFractionPerNode=STACKED_LEAF_SHARE)),
            ("gbt_pred", GBTClassifier(maxIter=50, weightCol="weight", minWeightFractionPerNode=STACKED_LEAF_SHARE, seed=SEED)),
        ],
        LogisticRegression(),
    )
    out = stacked.transform(test)
    return out.groupBy("label", "rf1_pred", "rf2_pred", "gbt_pred", "prediction").agg(F.count(F.lit(1)).alias("count"))


def _tree_sweep(spark, data_dir, depths=TREE_DEPTHS, sets=None):
    sets = sets or {"all": fl.TREE_FEATURES, "no_weather": fl.TREE_FEATURES_NO_WEATHER}
    rows = fl.tree_feature_rows(_flights(spark, data_dir)).where(F.col("YEAR") <= 2018)
    # prepared once (both vectors, split by YEAR) and cached for every fit
    for name, cols in sets.items():
        rows = en.assembler(cols, f"f_{name}").transform(rows)
    prepared = rows.select(F.col("DEP_DEL15").alias("label"), "YEAR", *[f"f_{n}" for n in sets]).persist(StorageLevel.MEMORY_AND_DISK)
    train = prepared.where(F.col("YEAR") <= 2017)
    test = prepared.where(F.col("YEAR") == 2018)
    out = None
    for name in sets:
        for depth in depths:
            m = DecisionTreeClassifier(featuresCol=f"f_{name}", maxDepth=depth, maxBins=MAX_BINS, minWeightFractionPerNode=MIN_LEAF_SHARE, seed=SEED).fit(train)
            part = en.confusion(m.transform(test)).select(F.lit(name).alias("feature_set"), F.lit(depth).alias("depth"), "*")
            out = part if out is None else out.unionByName(part)
    return out


def flight_tree_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of trees of depth 5-20 on two feature sets."""
    return _tree_sweep(spark, data_dir)


def flight_model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ROC AUC of a forest, boosted trees and an elastic-net logistic model on
    encoded flight features; the encoders are fitted once on training rows."""
    usable = fl.with_split(fl.usable_flights(_flights(spark, data_dir))).withColumn("label", F.col("DEP_DEL15"))
    feature_cols = [c for c in fl.MODEL_COLUMNS if c not in ("utc2H", "DEP_DEL15")]
    numeric = [c for c in feature_cols if c != "OP_UNIQUE_CARRIER"]
    encode = Pipeline(
        stages=[
            StringIndexer(inputCol="OP_UNIQUE_CARRIER", outputCol="carrier_idx", handleInvalid="keep", stringOrderType="frequencyDesc"),
            OneHotEncoder(inputCol="carrier_idx", outputCol="carrier_vec"),
            en.assembler([c if c != "OP_UNIQUE_CARRIER" else "carrier_vec" for c in feature_cols]),
        ]
    )
    train_raw = usable.where(F.col("split") == "train")
    enc = encode.fit(train_raw)
    data = dealt_out(enc.transform(usable).select("label", "split", "features"), TASK_ROWS).persist(StorageLevel.MEMORY_AND_DISK)
    train, test = data.where(F.col("split") == "train"), data.where(F.col("split") == "test")
    models = {
        "random_forest": RandomForestClassifier(numTrees=20, seed=SEED),
        "boosted_trees": GBTClassifier(maxIter=10, seed=SEED),
        "logistic": LogisticRegression(maxIter=10, regParam=0.3, elasticNetParam=0.2),
    }
    rows = []
    for name, est in models.items():
        scored = est.fit(train).transform(test).withColumn("p1", vector_to_array("probability")[1])
        auc = BinaryClassificationEvaluator(rawPredictionCol="p1", labelCol="label", numBins=0).evaluate(scored)
        rows.append((name, float(auc)))
    data.unpersist()
    return spark.createDataFrame(rows, "model string, auc double")


# ------------------------------------------------------------- reference SQL

_TRAIN = "CANCELLED = 0 AND DIVERTED = 0 AND year(utc2H AT TIME ZONE 'UTC') <= 2017"
_TEST = "CANCELLED = 0 AND DIVERTED = 0 AND year(utc2H AT TIME ZONE 'UTC') = 2018"

INDEX_STRINGS_SQL = f"""
WITH t AS (SELECT * FROM flights WHERE {_TRAIN}),
l AS (
  SELECT 'OP_UNIQUE_CARRIER' AS column_name, OP_UNIQUE_CARRIER AS value FROM t
  UNION ALL SELECT 'ORIGIN', ORIGIN FROM t
  UNION ALL SELECT 'DEST', DEST FROM t
),
c AS (SELECT column_name, value, count(*) AS train_rows FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY train_rows DESC, value) - 1 AS INTEGER) AS index, train_rows
FROM c
"""

ONE_HOT_SQL = f"""
WITH c AS (
  SELECT OP_UNIQUE_CARRIER AS value, row_number() OVER (ORDER BY count(*) DESC, OP_UNIQUE_CARRIER) - 1 AS index
  FROM flights WHERE {_TRAIN} AND OP_UNIQUE_CARRIER IS NOT NULL GROUP BY OP_UNIQUE_CARRIER
),
k AS (SELECT count(*) AS k FROM c),
v AS (SELECT DISTINCT OP_UNIQUE_CARRIER AS value FROM flights WHERE {_TEST})
SELECT v.value, CAST(coalesce(c.index, k.k) AS INTEGER) AS index,
       list_transform(range(k.k), lambda i: CASE WHEN i = coalesce(c.index, k.k) THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS vector
FROM v LEFT JOIN c ON c.value = v.value, k
"""

_STACK_SQL = ", ".join(
    "CASE WHEN od_median_delay_2H > 15 THEN 1.0 ELSE 0.0 END" if c == "od_median_delay_2H_binary" else f"CAST({c} AS DOUBLE)"
    for c in fl.STACKING_FEATURES
)

INDEXED_FEATURE_TABLE_SQL = f"""
WITH c AS (
  SELECT OP_UNIQUE_CARRIER AS value, row_number() OVER (ORDER BY count(*) DESC, OP_UNIQUE_CARRIER) - 1 AS index
  FROM flights WHERE {_TRAIN} AND OP_UNIQUE_CARRIER IS NOT NULL GROUP BY OP_UNIQUE_CARRIER
),
k AS (SELECT count(*) AS k FROM c),
u AS (SELECT {", ".join(c if c in ("utc2H", "OP_UNIQUE_CARRIER") else f"coalesce({c}, 0) AS {c}" for c in fl.MODEL_COLUMNS)}
      FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0)
SELECT YEAR, utc2H, OP_UNIQUE_CARRIER, CAST(coalesce(c.index, k.k) AS INTEGER) AS carrier_index, DEP_DEL15,
       [{_STACK_SQL}] AS features
FROM u LEFT JOIN c ON c.value = u.OP_UNIQUE_CARRIER, k
"""

ROC_AUC_SQL = " UNION ALL ".join(
    f"""
(WITH t AS (SELECT coalesce({c}, 0) AS s, coalesce(DEP_DEL15, 0) AS y FROM flights WHERE {_TEST}),
g AS (SELECT s, sum(y) AS pos, count(*) - sum(y) AS neg FROM t GROUP BY s),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM g)
SELECT '{c}' AS score, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END AS auc FROM c)"""
    for c in ROC_SCORES
)
