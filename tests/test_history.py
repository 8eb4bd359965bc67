import datetime
import random
from collections import defaultdict

import pytest

from tests.conftest import assert_same_rows, rows_of
from weft.operators.history import flight_history
from weft.plans.flights import flight_history_job

HOUR = datetime.timedelta(hours=1)


def brute_force(rows):
    """The history of every distinct flight, looking through all flights of its aircraft and airport."""
    flights = list(set(map(tuple, rows)))
    names = rows[0].__fields__
    flights = [dict(zip(names, f)) for f in flights]
    by_tail, by_origin = defaultdict(list), defaultdict(list)
    for f in flights:
        f["left"] = None if f["DEP_DELAY"] is None else f["utc"] + datetime.timedelta(minutes=f["DEP_DELAY"])
        if f["left"] is not None:
            by_tail[f["TAIL_NUM"]].append(f)
            by_origin[f["ORIGIN"]].append(f)
    out = []
    for f in flights:
        known = [g for g in by_tail[f["TAIL_NUM"]] if g is not f and g["left"] <= f["utc2H"]] if f["TAIL_NUM"] else []
        known = [g["DEP_DELAY"] for g in sorted(known, key=lambda g: (g["left"], g["utc"]), reverse=True)[:5]]
        near = [g["DEP_DELAY"] for g in by_origin[f["ORIGIN"]] if g is not f and f["utc"] - 4 * HOUR < g["left"] <= f["utc2H"]]
        keys = [f[c] for c in ("utc", "TAIL_NUM", "OP_CARRIER_AIRLINE_ID", "OP_CARRIER_FL_NUM", "ORIGIN", "DEST")]
        out.append((*keys, *(known + [None] * 5)[:5], sum(known) / len(known) if known else None, sum(near) / len(near) if near else None))
    return out


@pytest.mark.parametrize("scale", ["small", "medium", "odd"])
def test_history_equals_brute_force(spark, request, scale):
    folder = request.getfixturevalue(scale)
    rows = spark.read.parquet(f"{folder}/flights.parquet").collect()
    assert_same_rows(rows_of(flight_history_job(spark, folder)), brute_force(rows))


def test_ties_busy_airport_and_very_early_flights(spark):
    draw = random.Random(3)
    start = datetime.datetime(2017, 1, 30)
    rows = []
    for n in range(600):
        utc = start + draw.randrange(0, 120) * HOUR / 2 + draw.choice([0, 0, 700]) * HOUR
        delay = draw.choice([None, -150.0, -120.0, 0.0, 30.0, 60.0, 3000.0])
        rows.append((utc, utc - 2 * HOUR, draw.choice(["N1", "N1", "N2", None, f"N{n}"]), n, n, "HUB" if n % 3 else "X", "Y", delay))
    rows += rows[:40]
    schema = "utc timestamp, utc2H timestamp, TAIL_NUM string, OP_CARRIER_AIRLINE_ID int, OP_CARRIER_FL_NUM int, ORIGIN string, DEST string, DEP_DELAY double"
    table = spark.createDataFrame(rows, schema)

    def without_ties(found):
        # flights of one aircraft that left and were due at the same moments have no order
        return [(*r[:6], r[11], r[12]) if r[1] != "N1" else (*r[:6], r[12]) for r in found]

    assert_same_rows(without_ties(rows_of(flight_history(table))), without_ties(brute_force(table.collect())))
