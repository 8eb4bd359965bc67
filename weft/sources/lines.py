"""Typed scans of raw text-line tables.

Every scan returns ``(valid, quarantine)``. Parsing is done with built-in
string functions so the scan stays one code-generated stage with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.functions.text import WHITESPACE_RUN, drop_empty


class Scan(NamedTuple):
    """Valid rows and the quarantined lines with a reason.

    A reason is one word for what is wrong first: ``fields`` (too few or too
    many), or the name of the first field that does not fit.
    """

    valid: DataFrame
    quarantine: DataFrame

    def kept(self, folder: str) -> DataFrame:
        """The valid rows, after writing the others to ``folder/quarantine``."""
        self.quarantine.write.mode("overwrite").parquet(f"{folder}/quarantine")
        return self.valid


NGRAM_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("ngram", T.StringType(), False),
        T.StructField("count", T.LongType(), False),
        T.StructField("pages_count", T.LongType(), False),
        T.StructField("books_count", T.LongType(), False),
    ]
)

DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType(), False),
        T.StructField("doc_id", T.StringType(), False),
        T.StructField("text", T.StringType(), False),
    ]
)

_COUNT = r"^[0-9]{1,18}\z"


def _field(parts: Column, i: int) -> Column:
    return F.try_element_at(parts, F.lit(i))


def _split_valid(df: DataFrame, reason: Column, keep: list[Column], quarantine_cols: list[str], schema: T.StructType) -> Scan:
    tagged = df.withColumn("__reason", reason)
    valid = tagged.where(F.col("__reason").isNull()).select(*keep)
    valid = valid.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    bad = tagged.where(F.col("__reason").isNotNull()).select(*quarantine_cols, F.col("__reason").alias("reason"))
    return Scan(valid, bad)


def scan_ngram_lines(lines: DataFrame) -> Scan:
    """Parse ``ngram TAB count TAB pages_count TAB books_count`` lines.

    A line is valid when it has exactly four TAB-separated fields, a non-blank
    n-gram and three counts of 1 to 18 ASCII digits (so they fit a long). The
    n-gram keeps its case and inner spacing. Repeated lines stay separate rows.
    """
    parts = F.split(F.col("line"), "\t", -1)
    n = F.size(parts)
    reason = (
        F.when(n != 4, F.lit("fields"))
        .when(_field(parts, 1).rlike(r"^(?U)\s*\z"), F.lit("ngram"))
        .when(~(_field(parts, 2).rlike(_COUNT) & _field(parts, 3).rlike(_COUNT) & _field(parts, 4).rlike(_COUNT)), F.lit("number"))
    )
    keep = [
        F.col("source_file"),
        _field(parts, 1).alias("ngram"),
        _field(parts, 2).alias("count"),
        _field(parts, 3).alias("pages_count"),
        _field(parts, 4).alias("books_count"),
    ]
    return _split_valid(lines, reason, keep, ["source_file", "line"], NGRAM_SCHEMA)


def scan_document_lines(lines: DataFrame) -> Scan:
    """Parse ``doc_id TAB text`` lines: exactly one TAB and a non-empty id.

    Text is kept as stored (it may be empty). A doc_id may repeat on several
    valid lines; each stays its own row.
    """
    parts = F.split(F.col("line"), "\t", -1)
    n = F.size(parts)
    reason = (
        F.when(n != 2, F.lit("fields"))
        .when(_field(parts, 1) == "", F.lit("doc_id"))
    )
    keep = [F.col("line_no"), _field(parts, 1).alias("doc_id"), _field(parts, 2).alias("text")]
    return _split_valid(lines, reason, keep, ["line_no", "line"], DOCUMENT_SCHEMA)


def scan_feature_names(lines: DataFrame) -> Scan:
    """Parse ``index name junk`` lines into ``(feature_index, name)``.

    The line is split on runs of whitespace and must give exactly three tokens
    with an integer first token; the third token is dropped.
    """
    toks = drop_empty(F.split(F.col("line"), WHITESPACE_RUN, -1))
    n = F.size(toks)
    reason = (
        F.when(n != 3, F.lit("fields"))
        .when(~_field(toks, 1).rlike(r"^[+-]?[0-9]+\z") | _field(toks, 1).try_cast("int").isNull(), F.lit("index"))
    )
    schema = T.StructType([T.StructField("feature_index", T.IntegerType()), T.StructField("name", T.StringType())])
    keep = [_field(toks, 1).alias("feature_index"), _field(toks, 2).alias("name")]
    return _split_valid(lines, reason, keep, ["line_no", "line"], schema)


def scan_specimen_lines(lines: DataFrame, width: int | Column) -> Scan:
    """Parse ``label idx:val ...`` lines into a label and a dense 0/1 vector.

    ``width`` is the vector width W (the number of feature names). A line is
    valid when its first token is ``0`` or ``1`` and every other token is
    ``idx:val`` with an integer ``idx`` in ``[0, W)`` and a numeric ``val``.
    Position ``idx`` is 1.0 when any token names it; the value is ignored.
    """
    w = F.lit(width) if isinstance(width, int) else width
    toks = drop_empty(F.split(F.col("line"), WHITESPACE_RUN, -1))
    rest = F.slice(toks, 2, 1 << 30)
    pair_ok = r"^[+-]?[0-9]+:[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
    idx = F.transform(rest, lambda t: F.substring_index(t, ":", 1).try_cast("int"))
    reason = (
        F.when((F.size(toks) == 0) | ~_field(toks, 1).isin("0", "1"), F.lit("label"))
        .when(~F.forall(rest, lambda t: t.rlike(pair_ok)), F.lit("token"))
        .when(~F.forall(idx, lambda i: i.isNotNull() & (i >= 0) & (i < w)), F.lit("token"))
    )
    # Set a 1.0 at each named position. The index list is the aggregate's input,
    # so it is computed once per row; the lambdas only touch their own variables.
    features = F.aggregate(
        F.array_distinct(idx),
        F.array_repeat(F.lit(0.0), w),
        lambda acc, i: F.transform(acc, lambda x, j: F.when(j == i, F.lit(1.0)).otherwise(x)),
    )
    schema = T.StructType(
        [
            T.StructField("row_id", T.LongType()),
            T.StructField("label", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.DoubleType())),
        ]
    )
    keep = [F.col("row_id"), _field(toks, 1).alias("label"), features.alias("features")]
    return _split_valid(lines, reason, keep, ["row_id", "line"], schema)
