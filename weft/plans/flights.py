"""Queries over the flight table: preparation, splits, weights and delay profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.operators import flights as fl
from weft.operators import history, network
from weft.session import fresh_dir, read_table

SELECT_EXCLUDE = ("DEP_DEL15", "DEP_DELAY", "utc", "utc2H")


def flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw flight table."""
    return read_table(spark, data_dir, "flights")


def usable_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights for modelling: not cancelled or diverted, numeric nulls filled with 0."""
    return fl.usable_flights(flights_table(spark, data_dir))


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for recent delays over 15 minutes."""
    return fl.threshold_flags(flights_table(spark, data_dir))


def ordinal_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous-leg delays with their ordinal classes."""
    return fl.ordinal_bins(flights_table(spark, data_dir))


def condition_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """True-or-null cause flags beside each flight's delay."""
    return fl.condition_flags(flights_table(spark, data_dir))


def select_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """String and other feature columns of the flight table, in schema order."""
    rows = fl.select_by_type(flights_table(spark, data_dir).schema, SELECT_EXCLUDE)
    return spark.createDataFrame(rows, "column_name string, position int, kind string")


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the train (UTC year <= 2017) and test (2018) splits."""
    df = fl.with_split(fl.usable_flights(flights_table(spark, data_dir)))
    return df.groupBy("split", "YEAR", fl.utc_year(spark).alias("utc_year")).agg(F.count(F.lit(1)).alias("rows"))


def tree_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision-tree inputs: labelled rows, -1 for missing weather and delay states, binned legs."""
    return fl.tree_feature_rows(flights_table(spark, data_dir))


def global_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, maximum and minimum of the seven delay columns over all flights, in one row."""
    return fl.global_stats(flights_table(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights per (ORIGIN, DEST), ranked from busiest to quietest, ties by code."""
    return fl.route_counts(flights_table(spark, data_dir))


def period_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delays by origin and quarter, origin and month, and route and month."""
    return fl.period_means(flights_table(spark, data_dir))


def non_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null delay values per origin and quarter."""
    return fl.non_null_counts(flights_table(spark, data_dir))


def conditional_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed, and delayed-and-diverted, flights per origin and month."""
    return fl.conditional_counts(flights_table(spark, data_dir))


def cause_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean departure delay overall and beside weather and NAS causes, at three groupings."""
    return fl.cause_means(flights_table(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the flight table."""
    return fl.null_profile(flights_table(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable flights per split and label."""
    df = fl.with_split(fl.usable_flights(flights_table(spark, data_dir)))
    return df.groupBy("split", F.col("DEP_DEL15").alias("label")).agg(F.count(F.lit(1)).alias("rows"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balancing weights from the training years."""
    train = fl.usable_flights(flights_table(spark, data_dir)).where(fl.is_train())
    return fl.class_weights(train)


def run_delay_profile(spark: SparkSession, flights: DataFrame, out_dir: str) -> DataFrame:
    """Write every delay profile as its own table and return the per-route means."""
    fl.route_means(flights).write.mode("overwrite").parquet(f"{out_dir}/route_means")
    route_means = spark.read.parquet(f"{out_dir}/route_means")
    tables = {
        "global_stats": fl.global_stats(flights),
        # ranked from the written per-route table: one row per route, no second scan of flights
        "route_counts": fl.global_rank_routes(route_means),
        "period_means": fl.period_means(flights),
        "conditional_counts": fl.conditional_counts(flights),
        "cause_means": fl.cause_means(flights),
        "null_profile": fl.null_profile(flights),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return route_means


def flight_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay profiles overall, per route and per period, written for analysts."""
    return run_delay_profile(spark, flights_table(spark, data_dir), fresh_dir(spark, "delay_profile"))


def run_flight_history(spark: SparkSession, flights: DataFrame, path: str) -> DataFrame:
    """Write the recent-delay inputs of every flight, replacing earlier ones, and return them."""
    history.flight_history(flights).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flight_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent delays of each flight's aircraft and airport, as known two hours before departure."""
    return run_flight_history(spark, flights_table(spark, data_dir), fresh_dir(spark, "flight_history"))


# ------------------------------------------------------------- reference SQL

_DELAYS = fl.DELAY_COLUMNS
_PERIODS = fl.PERIOD_DELAYS

GLOBAL_STATS_SQL = "SELECT " + ", ".join(
    f"avg({c}) AS {c.lower()}_mean, CAST(max({c}) AS DOUBLE) AS {c.lower()}_max, CAST(min({c}) AS DOUBLE) AS {c.lower()}_min"
    for c in _DELAYS
) + " FROM flights"

ROUTE_COUNTS_SQL = """
SELECT ORIGIN, DEST, count(*) AS flights,
       CAST(row_number() OVER (ORDER BY count(*) DESC, ORIGIN, DEST) AS INTEGER) AS rank
FROM flights GROUP BY ORIGIN, DEST
"""

FLIGHT_DELAY_PROFILE_SQL = "SELECT ORIGIN, DEST, count(*) AS flights, " + ", ".join(
    f"avg({c}) AS mean_{c.lower()}" for c in _DELAYS
) + " FROM flights GROUP BY ORIGIN, DEST"

_MEANS = ", ".join(f"avg({c}) AS mean_{c.lower()}" for c in _PERIODS)
PERIOD_MEANS_SQL = f"""
SELECT 'origin_quarter' AS grouping, ORIGIN, CAST(NULL AS VARCHAR) AS DEST, QUARTER AS period, {_MEANS} FROM flights GROUP BY ORIGIN, QUARTER
UNION ALL
SELECT 'origin_month', ORIGIN, NULL, MONTH, {_MEANS} FROM flights GROUP BY ORIGIN, MONTH
UNION ALL
SELECT 'route_month', ORIGIN, DEST, MONTH, {_MEANS} FROM flights GROUP BY ORIGIN, DEST, MONTH
"""

NON_NULL_COUNTS_SQL = "SELECT ORIGIN, QUARTER, " + ", ".join(
    f"count({c}) AS {c.lower()}_values" for c in _PERIODS
) + " FROM flights GROUP BY ORIGIN, QUARTER"

CONDITIONAL_COUNTS_SQL = """
SELECT ORIGIN, MONTH, count(*) FILTER (WHERE DEP_DEL15 = 1) AS delayed,
       count(*) FILTER (WHERE DEP_DEL15 = 1 AND DIV_DISTANCE > 1) AS delayed_diverted
FROM flights GROUP BY ORIGIN, MONTH
"""

_FLAGGED = """
flagged AS (
  SELECT ORIGIN, DEST, QUARTER, DEP_DELAY,
         CASE WHEN DEP_DEL15 = 1 AND WEATHER_DELAY > 1 THEN TRUE END AS weather_cause,
         CASE WHEN DEP_DEL15 = 1 AND NAS_DELAY > 1 THEN TRUE END AS nas_cause,
         CASE WHEN DEP_DEL15 = 1 AND DIV_DISTANCE IS NOT NULL THEN TRUE END AS delayed_diverted
  FROM flights
)"""

CONDITION_FLAG_SQL = "WITH " + _FLAGGED + " SELECT * FROM flagged"

_CAUSE = "avg(DEP_DELAY) AS mean_dep_delay, avg(DEP_DELAY) FILTER (WHERE weather_cause) AS weather_mean, avg(DEP_DELAY) FILTER (WHERE nas_cause) AS nas_mean"
CAUSE_MEANS_SQL = "WITH " + _FLAGGED + f"""
SELECT 'all' AS grouping, CAST(NULL AS VARCHAR) AS ORIGIN, CAST(NULL AS VARCHAR) AS DEST, CAST(NULL AS INTEGER) AS QUARTER, {_CAUSE} FROM flagged
UNION ALL
SELECT 'route', ORIGIN, DEST, NULL, {_CAUSE} FROM flagged GROUP BY ORIGIN, DEST
UNION ALL
SELECT 'route_quarter', ORIGIN, DEST, QUARTER, {_CAUSE} FROM flagged GROUP BY ORIGIN, DEST, QUARTER
"""

THRESHOLD_FLAGS_SQL = "SELECT " + ", ".join(fl.RECENT_DELAYS) + ", " + ", ".join(
    f"CASE WHEN {c} > 15 THEN 1 ELSE 0 END AS {c}_binary" for c in fl.RECENT_DELAYS
) + " FROM flights"


def _bin_sql(c: str) -> str:
    return (
        f"CASE WHEN {c} < 0 THEN 0 WHEN {c} >= 0 AND {c} < 15 THEN 1 WHEN {c} >= 15 AND {c} < 30 THEN 2 "
        f"WHEN {c} >= 30 AND {c} < 44 THEN 3 WHEN {c} >= 45 THEN 4 ELSE -1 END"
    )


ORDINAL_BINS_SQL = "SELECT " + ", ".join(fl.PREVIOUS_LEG_DELAYS) + ", " + ", ".join(
    f"{_bin_sql(c)} AS {c}_binned" for c in fl.PREVIOUS_LEG_DELAYS
) + " FROM flights"

TREE_FEATURE_ROWS_SQL = "SELECT DEP_DEL15, " + ", ".join(fl.TREE_BASE) + ", " + ", ".join(
    f"CAST(coalesce({c}, -1) AS INTEGER) AS {c}" for c in fl.TREE_FILLED
) + ", " + ", ".join(f"{_bin_sql(c)} AS {c}_binned" for c in fl.PREVIOUS_LEG_DELAYS) + " FROM flights WHERE DEP_DEL15 IS NOT NULL"

_USABLE = "WITH usable AS (SELECT * FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0)"

USABLE_FLIGHTS_SQL = "SELECT " + ", ".join(
    c if c in ("utc2H", "OP_UNIQUE_CARRIER") else f"coalesce({c}, 0) AS {c}" for c in fl.MODEL_COLUMNS
) + " FROM flights WHERE CANCELLED = 0 AND DIVERTED = 0"

_SPLIT = "CASE WHEN year(utc2H AT TIME ZONE 'UTC') <= 2017 THEN 'train' WHEN year(utc2H AT TIME ZONE 'UTC') = 2018 THEN 'test' END"

TEMPORAL_SPLIT_SQL = _USABLE + f"""
SELECT {_SPLIT} AS split, YEAR, CAST(year(utc2H AT TIME ZONE 'UTC') AS INTEGER) AS utc_year, count(*) AS rows
FROM usable WHERE year(utc2H AT TIME ZONE 'UTC') <= 2018 GROUP BY ALL
"""

CLASS_BALANCE_SQL = _USABLE + f"""
SELECT {_SPLIT} AS split, coalesce(DEP_DEL15, 0) AS label, count(*) AS rows
FROM usable WHERE year(utc2H AT TIME ZONE 'UTC') <= 2018 GROUP BY ALL
"""

CLASS_WEIGHTS_SQL = _USABLE + """,
c AS (SELECT coalesce(DEP_DEL15, 0) AS label, count(*) AS train_rows FROM usable WHERE year(utc2H AT TIME ZONE 'UTC') <= 2017 GROUP BY 1)
SELECT label, train_rows, (SELECT sum(train_rows) FROM c) / (2.0 * train_rows) AS weight FROM c
"""

NULL_PROFILE_SQL = """
SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM (
  UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM flights) ON COLUMNS(*) INTO NAME column_name VALUE nulls
)
"""


FILL_MINUS_ONE = fl.WEATHER_2H + fl.DELAY_STATES


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with -1 for missing weather and delay-state values, 0 in other
    numeric columns and '0' in string columns (dates and timestamps stay)."""
    df = flights_table(spark, data_dir).fillna(-1, subset=list(FILL_MINUS_ONE))
    df = fl.fill_numeric_nulls(df, 0)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna("0", subset=strings)


def flight_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, mean departure delay and delayed share per origin and scheduled hour."""
    return flights_table(spark, data_dir).groupBy("ORIGIN", "dep_hour").agg(
        F.count("*").alias("flights"),
        F.avg("DEP_DELAY").alias("mean_dep_delay"),
        F.try_divide(F.count_if(F.col("DEP_DEL15") == 1).cast("double"), F.count("DEP_DEL15")).alias("delayed_share"),
    )


FLIGHT_DELAY_BY_HOUR_SQL = """
SELECT ORIGIN, dep_hour, count(*) AS flights, avg(DEP_DELAY) AS mean_dep_delay,
       count(*) FILTER (WHERE DEP_DEL15 = 1) / nullif(count(DEP_DEL15), 0) AS delayed_share
FROM flights GROUP BY ALL
"""


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centrality of every airport in the flight network."""
    return network.airport_pagerank(flights_table(spark, data_dir).select("ORIGIN", "DEST"))


def flight_detour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest way round every route that is delayed more often than average."""
    return network.detours(flights_table(spark, data_dir).select("ORIGIN", "DEST", "DEP_DEL15", "DISTANCE"))
