"""Incremental versions of batch queries.

* Route delays: a stateful streaming aggregation (no watermark, so rows that
  arrive late still update their group). Each micro-batch writes only the
  groups it changed (update mode) to its own folder of an update log; the
  current table is the latest update of every group. Now and then the current
  table is written as a snapshot, so readers need only that and later updates.
* Word counts: parsed n-gram lines feed the same kind of aggregation and update
  log; unparseable lines go to an append-only quarantine through the
  exactly-once file sink.
* Post scoring: a naive Bayes model fitted once is saved, reloaded when the
  stream starts, and applied to each micro-batch of test posts; each batch's
  predictions are written to their own folder, so replaying a batch after a
  failure rewrites the same files instead of adding duplicates.
* Flight scoring: a saved forest is reloaded when the stream starts and scores
  flights two hours ahead; predictions are appended through the exactly-once
  file sink.

The micro-batch writers overwrite a folder derived from the batch id, which
makes a replayed batch idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import vectorizer_tokens
from weft.operators import flights as fl
from weft.operators import textfeatures as tf
from weft.operators.classify import NaiveBayesModel
from weft.operators.cooccurrence import ngram_words
from weft.operators.ensembles import assembler
from weft.sources.lines import scan_ngram_lines
from weft.sources.posts import clean_text


def table_files(spark: SparkSession, path: str) -> tuple[str, str]:
    """The folder and file pattern of a Parquet table, which can be one file or a folder of files."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    status = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hadoop_path)
    return (path, "*") if status.isDirectory() else (path.rsplit("/", 1)[0], path.rsplit("/", 1)[1])


def _source(spark: SparkSession, folder: str, file_glob: str, files_per_batch: int = 1000) -> DataFrame:
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    return (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


#: Updates after which the current table is written as a new snapshot.
SNAPSHOT_EVERY = 20


def _complete_folders(spark: SparkSession, path: str, prefix: str, after: int = -1) -> dict[int, str]:
    """Folders below ``path`` named prefix and a number above ``after``, without those whose writer never finished."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = {}
    for status in store.listStatus(root) if store.exists(root) else []:
        folder = status.getPath()
        number = folder.getName().removeprefix(prefix).split("-")[0]
        if folder.getName().startswith(prefix) and number.isdigit() and int(number) > after and store.exists(hadoop_path(folder, "_SUCCESS")):
            found[int(number)] = folder.toString()
    return found


def _log_updates(path: str, keys: list[str], snapshot_every: int = SNAPSHOT_EVERY):
    """Write a micro-batch's changed groups to ``path/batch=<id>`` (a replayed
    batch overwrites its own folder, so nothing is counted twice)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
        if (batch_id + 1) % snapshot_every == 0:
            write_snapshot(batch.sparkSession, path, keys)

    return write


def write_snapshot(spark: SparkSession, path: str, keys: list[str]) -> None:
    """Write the current table behind an update log, so that readers can skip the updates in it.

    Each snapshot gets a folder of its own, which counts only once it is whole:
    after a crash, readers go on with the one before. Nothing is deleted;
    updates and snapshots older than the newest snapshot can be, at any time
    when no reader still uses them.
    """
    last = max(_complete_folders(spark, path, "batch="))
    latest_values(spark, path, keys).write.parquet(f"{path}/_snapshots/upto-{last}-{uuid.uuid4().hex}")


def latest_values(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current table behind an update log: each key's row from its latest batch.

    Reads the newest snapshot, if there is one, and the updates after it.
    """
    snapshots = _complete_folders(spark, f"{path}/_snapshots", "upto-")
    newest = max(snapshots, default=-1)
    updates = _complete_folders(spark, path, "batch=", after=newest)
    parts = [spark.read.parquet(snapshots[newest]).withColumn("batch", F.lit(newest))] if snapshots else []
    if updates or not parts:
        parts.append(spark.read.option("basePath", path).parquet(*(updates.values() or [path])))
    log = parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


ROUTE_MONTH = ["ORIGIN", "DEST", "YEAR", "MONTH"]


def route_delay_counts(flights: DataFrame) -> DataFrame:
    """Per route and month: flights, delayed, cancelled and mean departure delay."""
    return flights.groupBy(*ROUTE_MONTH).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(F.col("DEP_DEL15") == 1, F.lit(False))).alias("delayed"),
        F.count_if(F.coalesce(F.col("CANCELLED") == 1, F.lit(False))).alias("cancelled"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
    )


def run_route_delays(spark: SparkSession, folder: str, file_glob: str, checkpoint: str, output: str) -> None:
    """Process every flight file available now, then stop; rerun to pick up new files."""
    counts = route_delay_counts(_source(spark, folder, file_glob))
    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_updates(output, ROUTE_MONTH))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_word_counts(spark: SparkSession, folder: str, file_glob: str, checkpoint: str, output: str, quarantine: str) -> None:
    """Keep weighted word totals of the n-gram lines current, quarantining bad lines."""
    scan = scan_ngram_lines(_source(spark, folder, file_glob))
    totals = (
        scan.valid.select(F.explode(ngram_words()).alias("word"), F.col("count"))
        .groupBy("word")
        .agg(F.sum("count").cast("long").alias("total"))
    )
    q1 = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint}/totals")
        .foreachBatch(_log_updates(output, ["word"]))
        .trigger(availableNow=True)
        .start()
    )
    q2 = (
        scan.quarantine.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


def fit_post_model(posts: DataFrame, model_dir: str) -> None:
    """Fit naive Bayes on the training posts and save it."""
    cleaned = posts.where(F.col("split") == "train").select("doc_id", "label", clean_text("text").alias("clean_text"))
    counts = tf.term_counts(cleaned, vectorizer_tokens("clean_text"))
    vocab_size = counts.select("term").distinct().count()
    NaiveBayesModel.fit(counts, cleaned.select("doc_id", "label"), vocab_size).save(model_dir)


def run_post_scoring(
    spark: SparkSession, folder: str, file_glob: str, model_dir: str, checkpoint: str, output: str, alpha: float = 1.0
) -> None:
    """Score arriving test posts with the saved model; one prediction per post."""
    model = NaiveBayesModel.load(spark, model_dir)
    vocab = model.terms.select("term").distinct()

    def score(batch: DataFrame, batch_id: int) -> None:
        test = batch.where(F.col("split") == "test").select("doc_id", "label", clean_text("text").alias("clean_text"))
        counts = tf.term_counts(test, vectorizer_tokens("clean_text")).join(vocab, "term", "left_semi")
        pred = model.predict(counts, test.select("doc_id", "label"), [alpha]).select("doc_id", "label", "prediction")
        pred.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")

    q = (
        _source(spark, folder, file_glob)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(score)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_predictions(spark: SparkSession, output: str) -> DataFrame:
    """The predictions written by every scored micro-batch."""
    return spark.read.parquet(output).select("doc_id", "label", "prediction")


SCORED_FLIGHT_SCHEMA = "utc timestamp, OP_CARRIER_AIRLINE_ID int, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, probability double, prediction double"


def score_flights(flights: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """The probability that each flight of the test year leaves 15 or more minutes late.

    Reads nothing that is unknown before departure, so cancelled and diverted
    flights are scored like others. Missing features count as 0.
    """
    features = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in fl.BOOSTED_FEATURES]
    rows = flights.where(fl.is_test()).select("utc", "OP_CARRIER_AIRLINE_ID", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", *features)
    scored = model.transform(assembler(fl.BOOSTED_FEATURES).transform(rows)).withColumn("probability", vector_to_array("probability")[1])
    return scored.select("utc", "OP_CARRIER_AIRLINE_ID", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST", "probability", (F.col("probability") > 0.5).cast("double").alias("prediction"))


def run_flight_scoring(spark: SparkSession, folder: str, file_glob: str, model_dir: str, checkpoint: str, output: str) -> None:
    """Append predictions for every flight file available now, then stop; rerun to pick up new files."""
    model = RandomForestClassificationModel.load(model_dir)
    q = (
        score_flights(_source(spark, folder, file_glob), model)
        .writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_scored_flights(spark: SparkSession, output: str) -> DataFrame:
    """The predictions of all completed micro-batches."""
    return spark.read.schema(SCORED_FLIGHT_SCHEMA).parquet(output)
