from weft.plans.intake import raw_intake_job, run_raw_intake


def test_report_covers_every_line(spark, odd):
    names = ("ngram_lines", "doc_lines", "specimen_lines", "feature_lines")
    lines = {n: spark.read.parquet(f"{odd}/{n}.parquet").count() for n in names}
    found = {n: 0 for n in names}
    for r in raw_intake_job(spark, odd).collect():
        found[r.source] += r.lines
    assert found == lines


def test_reasons_and_reruns(spark, tmp_path):
    tables = {
        "ngram_lines": spark.createDataFrame([("f", "a b\t1\t1\t1"), ("f", " \t1\t1\t1"), ("f", "a\tx\t1\t1"), ("f", "")], "source_file string, line string"),
        "doc_lines": spark.createDataFrame([(1, "d\ttext"), (2, "\ttext"), (3, "a\tb\tc"), (4, "a")], "line_no long, line string"),
        "specimen_lines": spark.createDataFrame([(1, "1 0:1"), (2, "2 0:1"), (3, ""), (4, "1 0=1"), (5, "1 99999999999:1")], "row_id long, line string"),
        "feature_lines": spark.createDataFrame([(1, "0 name junk"), (2, "x name junk"), (3, "0 name")], "line_no int, line string"),
    }
    expected = {
        ("ngram_lines", "valid", 1), ("ngram_lines", "ngram", 1), ("ngram_lines", "number", 1), ("ngram_lines", "fields", 1),
        ("doc_lines", "valid", 1), ("doc_lines", "doc_id", 1), ("doc_lines", "fields", 2),
        ("specimen_lines", "valid", 1), ("specimen_lines", "label", 2), ("specimen_lines", "token", 2),
        ("feature_lines", "valid", 1), ("feature_lines", "index", 1), ("feature_lines", "fields", 1),
    }
    for _ in range(2):
        assert {tuple(r) for r in run_raw_intake(spark, tables, str(tmp_path)).collect()} == expected
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert rejected.count() == 12 and set(rejected.columns) == {"line", "reason", "source"}
