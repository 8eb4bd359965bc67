import os
import tempfile

import pyarrow.parquet as pq
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck, rows_of
from weft.plans import streams
from weft.plans.flight_models import save_forest
from weft.streaming import jobs


def _split_table(src: str, name: str, parts: int) -> str:
    """Copy a table into ``parts`` files of consecutive rows, to feed a stream."""
    folder = tempfile.mkdtemp(prefix="stream-src-")
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}-{i:03d}.parquet"))
    return folder


def test_route_delays_survive_restart(spark, medium):
    folder = _split_table(os.path.join(medium, "flights.parquet"), "flights", 4)
    staged = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    files = sorted(os.listdir(folder))
    for f in files[:2]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    jobs.run_route_delays(spark, staged, "flights-*.parquet", f"{work}/cp", f"{work}/out")
    for f in files[2:]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    jobs.run_route_delays(spark, staged, "flights-*.parquet", f"{work}/cp", f"{work}/out")
    got = rows_of(jobs.latest_values(spark, f"{work}/out", ["ORIGIN", "DEST", "YEAR", "MONTH"]))
    assert_same_rows(got, duck(streams.STREAMING_ROUTE_DELAYS_SQL, medium))
    # the second run wrote only the groups its files touched
    first, second = sorted(os.listdir(f"{work}/out"))[:2]
    assert spark.read.parquet(f"{work}/out/{second}").count() < len(got)


def test_snapshots_replace_the_updates_before_them(spark, tmp_path):
    log, keys = str(tmp_path / "log"), ["k"]
    write = jobs._log_updates(log, keys, snapshot_every=3)
    for batch in range(8):
        rows = [(batch % 4, batch), (100, batch)] if batch != 6 else []
        write(spark.createDataFrame(rows, "k long, v long"), batch)
        # a snapshot whose writer died is not read
        os.makedirs(f"{log}/_snapshots/upto-{batch + 50}-x", exist_ok=True)
        expected = {b % 4: b for b in range(batch + 1) if b != 6} | {100: 5 if batch == 6 else batch}
        assert dict(map(tuple, jobs.latest_values(spark, log, keys).collect())) == expected
    read = {f.split("/log/")[1].split("/part")[0].rsplit("-", 1)[0] for f in jobs.latest_values(spark, log, keys).inputFiles()}
    assert read <= {"_snapshots/upto-5", "batch=6", "batch=7"} and "_snapshots/upto-5" in read
    # batch 5 runs again after a crash
    write(spark.createDataFrame([(1, 5), (100, 5)], "k long, v long"), 5)
    assert dict(map(tuple, jobs.latest_values(spark, log, keys).collect())) == expected


def test_word_counts_survive_restart(spark, medium):
    folder = _split_table(os.path.join(medium, "ngram_lines.parquet"), "ngram_lines", 3)
    staged = tempfile.mkdtemp(prefix="stream-in-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    files = sorted(os.listdir(folder))
    os.link(os.path.join(folder, files[0]), os.path.join(staged, files[0]))
    jobs.run_word_counts(spark, staged, "ngram_lines-*.parquet", f"{work}/cp", f"{work}/out", f"{work}/bad")
    for f in files[1:]:
        os.link(os.path.join(folder, f), os.path.join(staged, f))
    jobs.run_word_counts(spark, staged, "ngram_lines-*.parquet", f"{work}/cp", f"{work}/out", f"{work}/bad")
    assert_same_rows(rows_of(jobs.latest_values(spark, f"{work}/out", ["word"])), duck(streams.STREAMING_WORD_COUNTS_SQL, medium))
    bad = spark.read.parquet(f"{work}/bad").count()
    good = duck("SELECT count(*) FROM (" + __import__("weft.plans.ngrams", fromlist=["x"]).NGRAM_SCAN_SQL + ")", medium)[0][0]
    total = duck("SELECT count(*) FROM ngram_lines", medium)[0][0]
    assert bad == total - good


def test_post_scoring_matches_batch(spark, medium):
    got = rows_of(streams.streaming_post_scoring(spark, medium))
    assert_same_rows(got, duck(streams.STREAMING_POST_SCORING_SQL, medium))
    assert len({r[0] for r in got}) == len(got)


def test_flight_scoring_equals_batch_after_restart(spark, medium, tmp_path):
    save_forest(spark, medium, f"{tmp_path}/model")
    folder = _split_table(os.path.join(medium, "flights.parquet"), "flights", 4)
    staged = tempfile.mkdtemp(prefix="stream-in-")
    run = [spark, staged, "*", f"{tmp_path}/model", f"{tmp_path}/checkpoint", f"{tmp_path}/out"]
    files = sorted(os.listdir(folder))
    for part in (files[:1], [], files[1:]):
        for f in part:
            os.link(os.path.join(folder, f), os.path.join(staged, f))
        jobs.run_flight_scoring(*run)
    flights = spark.read.parquet(f"{medium}/flights.parquet")
    # a flight's outcome must not matter
    blind = flights.withColumns({c: F.lit(None).cast("double") for c in ("DEP_DELAY", "DEP_DEL15", "CANCELLED", "DIVERTED")})
    batch = jobs.score_flights(blind, RandomForestClassificationModel.load(f"{tmp_path}/model"))
    assert_same_rows(rows_of(jobs.read_scored_flights(spark, f"{tmp_path}/out")), rows_of(batch))


def test_flight_scoring_of_one_file(spark, medium):
    got = streams.streaming_flight_scoring(spark, medium).collect()
    assert len(got) == duck("SELECT count(*) FROM flights WHERE year(utc2H) = 2018", medium)[0][0]
    assert all(r.prediction == float(r.probability > 0.5) for r in got)
