import random

from tests.conftest import rows_of
from weft.operators import hot


def test_hot_rows_are_dealt_over_tasks(spark):
    rows = spark.range(60_000).selectExpr("id", "case when id % 3 = 0 then 'common' else concat('w', id % 500) end as word")
    table = spark.createDataFrame([("common", 1), *((f"w{i}", 2) for i in range(0, 500, 2))], "word string, x int")
    found = hot.hot_keys(rows, "word", least_rows=1000)
    assert rows_of(found) == [("common", 20)]
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = rows.join(table, "word", how)
        joined = hot.spread_join(rows, table, "word", found, how)
        assert joined.columns == plain.columns
        assert sorted(map(str, rows_of(joined))) == sorted(map(str, rows_of(plain)))
    assert hot.hot_keys(rows, "word") is None
