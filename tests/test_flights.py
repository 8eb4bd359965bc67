import pytest
from pyspark.sql import Row

from tests.conftest import assert_same_rows, duck, rows_of
from weft.functions.binning import interval_bin, threshold_flag
from weft.operators import flights as fl
from weft.plans import flights

CASES = [
    ("global_stats", flights.GLOBAL_STATS_SQL),
    ("route_counts", flights.ROUTE_COUNTS_SQL),
    ("period_means", flights.PERIOD_MEANS_SQL),
    ("non_null_counts", flights.NON_NULL_COUNTS_SQL),
    ("conditional_counts", flights.CONDITIONAL_COUNTS_SQL),
    ("cause_means", flights.CAUSE_MEANS_SQL),
    ("condition_flag", flights.CONDITION_FLAG_SQL),
    ("threshold_flags", flights.THRESHOLD_FLAGS_SQL),
    ("ordinal_bins", flights.ORDINAL_BINS_SQL),
    ("tree_feature_rows", flights.TREE_FEATURE_ROWS_SQL),
    ("usable_flights", flights.USABLE_FLIGHTS_SQL),
    ("temporal_split", flights.TEMPORAL_SPLIT_SQL),
    ("class_balance", flights.CLASS_BALANCE_SQL),
    ("class_weights", flights.CLASS_WEIGHTS_SQL),
    ("null_profile", flights.NULL_PROFILE_SQL),
    ("flight_delay_profile_job", flights.FLIGHT_DELAY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_flight_query_matches_sql(spark, medium, name, sql):
    got = rows_of(getattr(flights, name)(spark, medium))
    assert_same_rows(got, duck(sql, medium))


@pytest.mark.parametrize("name,sql", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_flight_query_on_odd_rows(spark, odd, name, sql):
    assert_same_rows(rows_of(getattr(flights, name)(spark, odd)), duck(sql, odd))


def test_bins_and_flags_edges(spark):
    vals = [None, -1.0, 0.0, 15.0, 30.0, 43.0, 44.0, 45.0, 16.0]
    df = spark.createDataFrame([Row(v=v) for v in vals], "v double")
    got = [(r.b, r.f) for r in df.select(interval_bin("v").alias("b"), threshold_flag("v").alias("f")).collect()]
    assert [b for b, _ in got] == [-1, 0, 1, 2, 3, 3, -1, 4, 2]
    assert [f for _, f in got] == [0, 0, 0, 0, 1, 1, 1, 1, 1]


def test_class_weights_from_counts(spark):
    df = spark.createDataFrame([Row(DEP_DEL15=0.0)] * 8 + [Row(DEP_DEL15=1.0)] * 2)
    got = {r.label: r.weight for r in fl.class_weights(df).collect()}
    assert got == {0.0: 0.625, 1.0: 2.5}


def test_select_by_type(spark, medium):
    rows = rows_of(flights.select_by_type(spark, medium))
    names = [r[0] for r in rows]
    assert "DEP_DEL15" not in names and "utc2H" not in names
    assert [r[1] for r in rows] == sorted(r[1] for r in rows)
    kinds = dict((r[0], r[2]) for r in rows)
    assert kinds["ORIGIN"] == "string" and kinds["FL_DATE"] == "other"


def test_fill_nulls_leaves_no_numeric_or_string_null(spark, odd):
    from pyspark.sql import functions as F

    df = flights.fill_nulls(spark, odd)
    kinds = dict(df.dtypes)
    checked = [c for c, t in kinds.items() if t not in ("date", "timestamp")]
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in checked]).first()
    assert all(row[c] == 0 for c in checked)
    assert df.count() == flights.flights_table(spark, odd).count()
    assert df.where(F.col("ORIGIN_TS_2H") == -1).count() == flights.flights_table(spark, odd).where("ORIGIN_TS_2H is null").count()


def test_delay_profile_side_tables(spark, medium, tmp_path):
    from weft.session import read_table

    out = str(tmp_path / "profile")
    flights.run_delay_profile(spark, read_table(spark, medium, "flights"), out)
    assert_same_rows(rows_of(spark.read.parquet(out + "/route_counts")), duck(flights.ROUTE_COUNTS_SQL, medium))
    assert_same_rows(rows_of(spark.read.parquet(out + "/cause_means")), duck(flights.CAUSE_MEANS_SQL, medium))
    assert_same_rows(rows_of(spark.read.parquet(out + "/null_profile")), duck(flights.NULL_PROFILE_SQL, medium))
