import heapq
from collections import Counter, defaultdict

import numpy as np

from tests.conftest import assert_same_rows, duck, rows_of
from weft.operators.network import airport_pagerank, detours
from weft.plans import flights


def solved_pagerank(links):
    """The defining equations solved directly."""
    names = sorted({a for link in links for a in link})
    place, n = {a: i for i, a in enumerate(names)}, len(names)
    M = np.zeros((n, n))
    leaving = Counter(a for a, _ in links)
    for a, b in links:
        M[place[b], place[a]] += 1 / leaving[a]
    for a in names:
        if a not in leaving:
            M[:, place[a]] = 1 / n
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * M, np.full(n, 0.15 / n))))


def test_pagerank_solves_its_equations(spark, medium):
    small = [("a", "b"), ("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("b", "end"), ("a", "a")]
    whole = [tuple(r) for r in spark.read.parquet(f"{medium}/flights.parquet").select("ORIGIN", "DEST").collect()]
    for links in (small, whole):
        found = {r.airport: r.pagerank for r in airport_pagerank(spark.createDataFrame(links, "ORIGIN string, DEST string")).collect()}
        expected = solved_pagerank(links)
        assert found.keys() == expected.keys()
        assert all(abs(found[a] - expected[a]) < 1e-9 for a in found)
    assert airport_pagerank(spark.createDataFrame([], "ORIGIN string, DEST string")).count() == 0


def shortest(good, start):
    """Dijkstra's distances from one airport."""
    best, queue = {}, [(0.0, start)]
    while queue:
        d, a = heapq.heappop(queue)
        if a not in best:
            best[a] = d
            for b, step in good[a].items():
                heapq.heappush(queue, (d + step, b))
    return best


def test_detours_are_shortest(spark, small):
    table = spark.read.parquet(f"{small}/flights.parquet").select("ORIGIN", "DEST", "DEP_DEL15", "DISTANCE")
    seen, near = defaultdict(list), {}
    for a, b, late, distance in map(tuple, table.collect()):
        if a != b:
            seen[a, b].append(late)
            near[a, b] = min(distance, near.get((a, b), distance))
    known = {r: [x for x in v if x is not None] for r, v in seen.items()}
    overall = sum(map(sum, known.values())) / sum(map(len, known.values()))
    good = defaultdict(dict)
    for (a, b), v in known.items():
        if v and sum(v) / len(v) <= overall:
            good[a][b] = near[a, b]
    rows = detours(table).collect()
    assert {(r.ORIGIN, r.DEST) for r in rows} == {r for r, v in known.items() if v and sum(v) / len(v) > overall}
    for r in rows:
        assert r.detour_distance == shortest(good, r.ORIGIN).get(r.DEST)
        if r.path:
            assert (r.path[0], r.path[-1]) == (r.ORIGIN, r.DEST) and len(set(r.path)) == len(r.path) >= 3
            assert sum(good[a][b] for a, b in zip(r.path, r.path[1:])) == r.detour_distance


def test_hourly_delays_match_sql(spark, medium):
    assert_same_rows(rows_of(flights.flight_delay_by_hour(spark, medium)), duck(flights.FLIGHT_DELAY_BY_HOUR_SQL, medium))
