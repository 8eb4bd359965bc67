"""Intake of all raw line tables: typed tables, quarantines and a report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import fresh_dir, read_table
from weft.sources.lines import scan_document_lines, scan_feature_names, scan_ngram_lines, scan_specimen_lines


def run_raw_intake(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each source's valid rows to ``valid/<source>`` and rejected lines to ``rejected``.

    Both replace what an earlier run wrote. Returns how many lines of each source
    are valid and how many each reason rejects, counted on the written tables.
    """
    width = tables["feature_lines"].count()
    scans = {
        "ngram_lines": scan_ngram_lines(tables["ngram_lines"]),
        "doc_lines": scan_document_lines(tables["doc_lines"]),
        "specimen_lines": scan_specimen_lines(tables["specimen_lines"], width),
        "feature_lines": scan_feature_names(tables["feature_lines"]),
    }
    report = None
    for source, scan in scans.items():
        scan.valid.write.mode("overwrite").parquet(f"{out_dir}/valid/{source}")
        scan.quarantine.select("line", "reason").write.mode("overwrite").parquet(f"{out_dir}/rejected/source={source}")
        valid = spark.read.parquet(f"{out_dir}/valid/{source}").agg(F.lit("valid").alias("reason"), F.count("*").alias("lines"))
        rejected = spark.read.parquet(f"{out_dir}/rejected/source={source}").groupBy("reason").agg(F.count("*").alias("lines"))
        part = valid.unionByName(rejected).select(F.lit(source).alias("source"), "reason", "lines")
        report = part if report is None else report.unionByName(part)
    return report


def raw_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per source that are valid, and that each reason rejects."""
    names = ("ngram_lines", "doc_lines", "specimen_lines", "feature_lines")
    return run_raw_intake(spark, {name: read_table(spark, data_dir, name) for name in names}, fresh_dir(spark, "raw_intake"))
