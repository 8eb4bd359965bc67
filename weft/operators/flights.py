"""Flight-table preparation and delay profiles.

The profiles are plain grouped aggregations; where several groupings of the same
rows are wanted they are computed in one scan with grouping sets (one
``Expand``, one shuffle) instead of one job per grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.binning import interval_bin, threshold_flag
from weft.operators.ranking import global_rank

DELAY_COLUMNS = (
    "ARR_DELAY",
    "DEP_DELAY",
    "CARRIER_DELAY",
    "WEATHER_DELAY",
    "NAS_DELAY",
    "SECURITY_DELAY",
    "LATE_AIRCRAFT_DELAY",
)
PERIOD_DELAYS = ("DEP_DELAY", "WEATHER_DELAY", "NAS_DELAY", "LATE_AIRCRAFT_DELAY")
RECENT_DELAYS = (
    "od_median_delay_2H",
    "od_median_delay_4H",
    "outbound_delay_2H",
    "outbound_delay_4H",
    "inbound_delay_2H",
    "inbound_delay_4H",
)
PREVIOUS_LEG_DELAYS = (
    "prev_dep_delay_fair_1", "prev_dep_delay_fair_2", "prev_dep_delay_fair_3", "prev_dep_delay_fair_4",
    "prev_dep_delay_fair_5", "prev_arr_delay_fair_1", "prev_arr_delay_fair_2", "prev_arr_delay_fair_3",
    "prev_arr_delay_fair_4", "prev_arr_delay_fair_5",
)
WEATHER_2H = (
    "ORIGIN_TS_2H", "ORIGIN_ICE_2H", "ORIGIN_SNOW_2H", "ORIGIN_FOG_2H", "DEST_TS_2H", "DEST_ICE_2H", "DEST_SNOW_2H",
    "DEST_FOG_2H",
)
DELAY_STATES = (
    "delay_state_2018_2H", "delay_state_2017_2H", "delay_state_2016_2H", "delay_state_2015_2H",
    "delay_state_2018_4H", "delay_state_2017_4H", "delay_state_2016_4H", "delay_state_2015_4H",
)

# Columns kept for modelling, in this order.
MODEL_COLUMNS = (
    "utc2H", "OP_CARRIER_FL_NUM", "OP_UNIQUE_CARRIER", "YEAR", "MONTH", "DAY_OF_WEEK", "QUARTER", "DAY_OF_MONTH",
    "DISTANCE_GROUP", "dep_hour", "ORIGIN_TS_2H", "ORIGIN_ICE_2H", "ORIGIN_SNOW_2H", "ORIGIN_FOG_2H", "DEST_TS_2H",
    "DEST_ICE_2H", "DEST_SNOW_2H", "DEST_FOG_2H", "ORIGIN_TS_4H", "ORIGIN_ICE_4H", "ORIGIN_SNOW_4H", "ORIGIN_FOG_4H",
    "DEST_TS_4H", "DEST_ICE_4H", "DEST_SNOW_4H", "DEST_FOG_4H", "od_median_delay_2H", "od_median_delay_4H",
    "delay_state_2018_2H", "delay_state_2017_2H", "delay_state_2016_2H", "delay_state_2015_2H",
    "delay_state_2018_4H", "delay_state_2017_4H", "delay_state_2016_4H", "delay_state_2015_4H", "outbound_delay_2H",
    "outbound_delay_4H", "inbound_delay_2H", "inbound_delay_4H", "origin_pagerank", "dest_pagerank",
    "prev_dep_delay_fair_1", "mean_prev_dep_delay", "DEP_DEL15",
)

# The 15 stacking features, in vector order; the od median delay enters as a 0/1 flag.
STACKING_FEATURES = (
    "MONTH", "DAY_OF_WEEK", "dep_hour", "DEST_TS_2H", "DEST_ICE_2H", "DEST_SNOW_2H", "DEST_FOG_2H", "ORIGIN_TS_2H",
    "ORIGIN_ICE_2H", "ORIGIN_SNOW_2H", "ORIGIN_FOG_2H", "od_median_delay_2H_binary", "delay_state_2017_2H",
    "outbound_delay_2H", "inbound_delay_2H",
)

# The 22 features of the boosted stacking model, in vector order.
BOOSTED_FEATURES = (
    "MONTH", "DAY_OF_WEEK", "YEAR", "ORIGIN_TS_2H", "ORIGIN_ICE_2H", "ORIGIN_SNOW_2H", "ORIGIN_FOG_2H", "DEST_TS_2H",
    "DEST_ICE_2H", "DEST_SNOW_2H", "DEST_FOG_2H", "od_median_delay_2H", "delay_state_2018_2H", "delay_state_2017_2H",
    "delay_state_2016_2H", "delay_state_2015_2H", "outbound_delay_2H", "inbound_delay_2H", "origin_pagerank",
    "dest_pagerank", "prev_dep_delay_fair_1", "mean_prev_dep_delay",
)

# The 33 tree features ('all'); 'no_weather' drops the eight 2-hour weather columns.
TREE_BASE = ("YEAR", "MONTH", "DAY_OF_WEEK", "QUARTER", "DAY_OF_MONTH", "DISTANCE_GROUP", "OP_CARRIER_AIRLINE_ID")
TREE_FILLED = WEATHER_2H + DELAY_STATES
TREE_BINNED = tuple(f"{c}_binned" for c in PREVIOUS_LEG_DELAYS)
TREE_FEATURES = TREE_BASE + TREE_FILLED + TREE_BINNED
TREE_FEATURES_NO_WEATHER = tuple(c for c in TREE_FEATURES if c not in WEATHER_2H)

TRAIN_END = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
TEST_END = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------- preparation


def not_cancelled_or_diverted(flights: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted."""
    return flights.where((F.col("CANCELLED") == 0) & (F.col("DIVERTED") == 0))


def fill_numeric_nulls(df: DataFrame, value: int = 0) -> DataFrame:
    """Nulls in numeric columns become ``value``; strings and timestamps stay."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in numeric})


def usable_flights(flights: DataFrame) -> DataFrame:
    """Flights neither cancelled nor diverted, modelling columns only, numeric nulls 0."""
    return fill_numeric_nulls(not_cancelled_or_diverted(flights).select(*MODEL_COLUMNS))


def utc_year(spark: SparkSession, c: str = "utc2H") -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return F.year(F.to_utc_timestamp(F.col(c), tz))


def is_train(c: str = "utc2H") -> Column:
    """UTC year up to 2017, as a range predicate that reaches the Parquet scan."""
    return F.col(c) < F.lit(TRAIN_END)


def is_test(c: str = "utc2H") -> Column:
    """UTC year 2018."""
    return (F.col(c) >= F.lit(TRAIN_END)) & (F.col(c) < F.lit(TEST_END))


def split_label(c: str = "utc2H") -> Column:
    """'train', 'test' or null from the UTC year of a timestamp."""
    return F.when(is_train(c), F.lit("train")).when(is_test(c), F.lit("test"))


def with_split(df: DataFrame, c: str = "utc2H") -> DataFrame:
    """Rows of the training or test years with a ``split`` column; later years dropped."""
    return df.where(F.col(c) < F.lit(TEST_END)).withColumn("split", split_label(c))


def threshold_flags(flights: DataFrame, columns=RECENT_DELAYS, threshold: float = 15) -> DataFrame:
    """Each column beside a ``_binary`` flag for values over ``threshold``."""
    return flights.select(*columns, *[threshold_flag(c, threshold).alias(f"{c}_binary") for c in columns])


def ordinal_bins(flights: DataFrame, columns=PREVIOUS_LEG_DELAYS) -> DataFrame:
    """Each column beside its ``_binned`` ordinal class."""
    return flights.select(*columns, *[interval_bin(c).alias(f"{c}_binned") for c in columns])


def condition_flags(flights: DataFrame) -> DataFrame:
    """Delayed flights marked true (never false) for a weather cause, a NAS cause or a diversion."""
    delayed = F.col("DEP_DEL15") == 1
    return flights.select(
        "ORIGIN",
        "DEST",
        "QUARTER",
        "DEP_DELAY",
        F.when(delayed & (F.col("WEATHER_DELAY") > 1), F.lit(True)).alias("weather_cause"),
        F.when(delayed & (F.col("NAS_DELAY") > 1), F.lit(True)).alias("nas_cause"),
        F.when(delayed & F.col("DIV_DISTANCE").isNotNull(), F.lit(True)).alias("delayed_diverted"),
    )


def tree_feature_rows(flights: DataFrame) -> DataFrame:
    """Labelled rows with weather and delay-state nulls as -1 and previous-leg delays binned."""
    df = flights.where(F.col("DEP_DEL15").isNotNull())
    df = df.withColumns({c: F.coalesce(F.col(c), F.lit(-1)) for c in TREE_FILLED})
    binned = [interval_bin(c).alias(f"{c}_binned") for c in PREVIOUS_LEG_DELAYS]
    return df.select("DEP_DEL15", *TREE_BASE, *TREE_FILLED, *binned)


def select_by_type(schema: T.StructType, exclude=()) -> list[tuple[str, int, str]]:
    """``(column_name, position, kind)`` for columns not excluded; kind is 'string' or 'other'."""
    return [
        (f.name, i, "string" if isinstance(f.dataType, T.StringType) else "other")
        for i, f in enumerate(schema.fields)
        if f.name not in set(exclude)
    ]


def stacking_features(df: DataFrame) -> DataFrame:
    """Adds the 0/1 od median delay flag used by the stacking features."""
    return df.withColumn("od_median_delay_2H_binary", threshold_flag("od_median_delay_2H").cast("double"))


def feature_array(columns, nan_for_null: bool = True) -> Column:
    """Columns as one ``array<double>``; nulls become NaN."""
    vals = [F.col(c).cast("double") for c in columns]
    if nan_for_null:
        vals = [F.coalesce(v, F.lit(float("nan"))) for v in vals]
    return F.array(*vals)


def class_weights(train: DataFrame, label: str = "DEP_DEL15") -> DataFrame:
    """``(label, train_rows, weight)``: weight N / (2 * rows of the label), looked up by label."""
    counts = train.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("train_rows"))
    total = F.sum("train_rows").over(Window.partitionBy())  # one row per label
    return counts.select("label", "train_rows", (total / (F.lit(2.0) * F.col("train_rows"))).alias("weight"))


# ----------------------------------------------------------------- profiles


def global_stats(flights: DataFrame, columns=DELAY_COLUMNS) -> DataFrame:
    """One row: mean, max and min of each column over its non-null values."""
    aggs = []
    for c in columns:
        n = c.lower()
        aggs += [F.avg(c).alias(f"{n}_mean"), F.max(c).cast("double").alias(f"{n}_max"), F.min(c).cast("double").alias(f"{n}_min")]
    return flights.agg(*aggs)


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per route with a global rank (busiest first, ties by codes)."""
    counts = flights.groupBy("ORIGIN", "DEST").agg(F.count(F.lit(1)).alias("flights"))
    return global_rank_routes(counts)


def global_rank_routes(counts: DataFrame) -> DataFrame:
    """``(ORIGIN, DEST, flights, rank)`` from per-route counts."""
    return global_rank(counts.select("ORIGIN", "DEST", "flights"), [F.desc("flights"), F.asc("ORIGIN"), F.asc("DEST")], "rank")


def route_means(flights: DataFrame, columns=DELAY_COLUMNS) -> DataFrame:
    """Flights and mean delays per route."""
    return flights.groupBy("ORIGIN", "DEST").agg(
        F.count(F.lit(1)).alias("flights"), *[F.avg(c).alias(f"mean_{c.lower()}") for c in columns]
    )


def period_means(flights: DataFrame, columns=PERIOD_DELAYS) -> DataFrame:
    """Means by (ORIGIN, QUARTER), (ORIGIN, MONTH) and (ORIGIN, DEST, MONTH), in one pass."""
    g = flights.groupingSets(
        [["ORIGIN", "QUARTER"], ["ORIGIN", "MONTH"], ["ORIGIN", "DEST", "MONTH"]], "ORIGIN", "DEST", "QUARTER", "MONTH"
    ).agg(F.grouping_id().alias("__g"), *[F.avg(c).alias(f"mean_{c.lower()}") for c in columns])
    # grouping_id bits, high to low: ORIGIN, DEST, QUARTER, MONTH (1 = not grouped)
    grouping = F.when(F.col("__g") == 0b0101, "origin_quarter").when(F.col("__g") == 0b0110, "origin_month").otherwise("route_month")
    return g.select(
        grouping.alias("grouping"),
        "ORIGIN",
        "DEST",
        F.coalesce("QUARTER", "MONTH").alias("period"),
        *[f"mean_{c.lower()}" for c in columns],
    )


def non_null_counts(flights: DataFrame, columns=PERIOD_DELAYS) -> DataFrame:
    """Non-null values of each column per origin and quarter."""
    return flights.groupBy("ORIGIN", "QUARTER").agg(*[F.count(c).alias(f"{c.lower()}_values") for c in columns])


def conditional_counts(flights: DataFrame) -> DataFrame:
    """Delayed, and delayed-and-diverted, flights per origin and month; nulls never count."""
    delayed = F.col("DEP_DEL15") == 1
    return flights.groupBy("ORIGIN", "MONTH").agg(
        F.count_if(F.coalesce(delayed, F.lit(False))).alias("delayed"),
        F.count_if(F.coalesce(delayed & (F.col("DIV_DISTANCE") > 1), F.lit(False))).alias("delayed_diverted"),
    )


def cause_means(flights: DataFrame) -> DataFrame:
    """Mean departure delay overall and beside weather and NAS cause flags, for
    all rows, per route and per route and quarter, in one pass."""
    flagged = condition_flags(flights)
    g = flagged.groupingSets([[], ["ORIGIN", "DEST"], ["ORIGIN", "DEST", "QUARTER"]], "ORIGIN", "DEST", "QUARTER").agg(
        F.grouping_id().alias("__g"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
        F.avg(F.when(F.col("weather_cause"), F.col("DEP_DELAY"))).alias("weather_mean"),
        F.avg(F.when(F.col("nas_cause"), F.col("DEP_DELAY"))).alias("nas_mean"),
    )
    grouping = F.when(F.col("__g") == 0b111, "all").when(F.col("__g") == 0b001, "route").otherwise("route_quarter")
    return g.select(grouping.alias("grouping"), "ORIGIN", "DEST", "QUARTER", "mean_dep_delay", "weather_mean", "nas_mean")


def null_profile(df: DataFrame) -> DataFrame:
    """``(column_name, nulls)`` for every column, from one aggregation pass."""
    names = df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    stacked = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("nulls")) for i, c in enumerate(names)])).alias("s")
    )
    return stacked.select("s.column_name", F.col("s.nulls").cast("long").alias("nulls"))
