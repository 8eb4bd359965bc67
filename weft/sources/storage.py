"""Saving and reloading vocabularies and stripes.

Stripes can be written as text lines ``('term', {'a', 'b'})`` (a word with an
apostrophe goes in double quotes) and read back from either quote style.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCABULARY_SCHEMA = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("rank", T.IntegerType()),
        T.StructField("is_basis", T.BooleanType()),
    ]
)

STRIPE_SCHEMA = T.StructType([T.StructField("term", T.StringType()), T.StructField("neighbors", T.ArrayType(T.StringType()))])

# a quoted word in either style
_QUOTED = "'[^']*'|\"[^\"]*\""


def write_vocabulary(vocab: DataFrame, path: str) -> None:
    """Write (replacing any earlier copy) the vocabulary with its rank and basis flag."""
    vocab.select([F.col(f.name).cast(f.dataType) for f in VOCABULARY_SCHEMA.fields]).write.mode("overwrite").parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved vocabulary with its fixed schema."""
    return spark.read.schema(VOCABULARY_SCHEMA).parquet(path)


def _quote(word):
    return F.when(F.instr(word, "'") > 0, F.concat(F.lit('"'), word, F.lit('"'))).otherwise(F.concat(F.lit("'"), word, F.lit("'")))


def stripe_lines(stripes: DataFrame) -> DataFrame:
    """One ``value`` line per stripe: ``('term', {'w1', 'w2'})``."""
    words = F.array_join(F.transform("neighbors", _quote), ", ")
    return stripes.select(F.concat(F.lit("("), _quote(F.col("term")), F.lit(", {"), words, F.lit("})")).alias("value"))


def write_stripes_text(stripes: DataFrame, path: str) -> None:
    """Write stripes as text lines, replacing whatever the folder held before."""
    stripe_lines(stripes).write.mode("overwrite").text(path)


def parse_stripe_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """``(term, neighbors)`` from stripe text lines in either quote style; neighbours sorted."""
    quoted = F.regexp_extract_all(F.col(col), F.lit(_QUOTED), 0)
    words = F.transform(quoted, lambda q: F.substring(q, F.lit(2), F.length(q) - 2))
    return lines.select(
        F.element_at(words, 1).alias("term"), F.array_sort(F.slice(words, 2, 1 << 30)).alias("neighbors")
    ).where(F.col("term").isNotNull())


def read_stripes_text(spark: SparkSession, path: str) -> DataFrame:
    """Read stripe text lines back into ``(term, neighbors)``."""
    return parse_stripe_lines(spark.read.text(path))


def write_stripes(stripes: DataFrame, path: str) -> None:
    """Write stripes as Parquet, replacing earlier ones."""
    stripes.select([F.col(f.name).cast(f.dataType) for f in STRIPE_SCHEMA.fields]).write.mode("overwrite").parquet(path)


def read_stripes(spark: SparkSession, path: str) -> DataFrame:
    """Read stripes written by :func:`write_stripes`."""
    return spark.read.schema(STRIPE_SCHEMA).parquet(path)
