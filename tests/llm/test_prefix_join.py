import random

import numpy as np

from tests.llm.test_near_duplicates import brute_force, edited
from weft.llm.prefix_join import document_similar_groups, linked_sets, similar_groups


def groups_of(found):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}


def test_same_as_all_pairs(spark, small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    assert groups_of(document_similar_groups(spark, small)) == brute_force(docs, 4, 85)


def test_linked_sets_equal_all_pairs():
    draw = random.Random(1)
    for _ in range(60):
        bases = [draw.sample(range(400), draw.randrange(1, 60)) for _ in range(4)]
        sets = [{x if draw.random() > 0.06 else draw.randrange(900) for x in draw.choice(bases)} for _ in range(50)] + [set()]
        values = np.array([x for s in sets for x in sorted(s)], np.uint64)
        owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        first = linked_sets(values, owner, len(sets), 80)
        near = np.array([[a == b or bool(a & b) and 100 * len(a & b) >= 80 * len(a | b) for b in sets] for a in sets])
        for _ in sets:
            near = near @ near
        assert first.tolist() == near.argmax(axis=1).tolist()


def test_groups_of_several_tasks_and_common_passages(spark):
    # made-up words: near copies of one text, a chain of edits, and texts that share a passage
    draw = random.Random(5)
    words, passage = [f"w{i}" for i in range(120)], [f"p{i}" for i in range(40)]
    docs = [(i, edited(words, draw.randrange(9), draw)) for i in range(150)] + [(200 + i, " ".join(words)) for i in range(50)]
    chain = [f"c{i}" for i in range(200)]
    docs += [(300 + i, " ".join(chain[:i] + [f"d{j}" for j in range(i)] + chain[i:])) for i in range(0, 60, 2)]
    docs += [(400 + i, " ".join(passage + [f"own{i}.{j}" for j in range(draw.randrange(12))])) for i in range(150)]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, size int")
    expected = brute_force(docs, 3, 85)
    assert groups_of(similar_groups(table, 3, 85)) == expected
    assert groups_of(similar_groups(table, 3, 85, task_shingles=1500)) == expected


def test_odd_rows(spark):
    docs = [(5, "A b"), (4, "a B "), (3, "a b c"), (2, None), (1, ""), (0, " \n"), (None, "a b"), (None, "alone"), (7, "x y z"), (7, "x y q"), (8, "a b")]
    docs += [(10, " ".join(f"v{i}" for i in range(60_000))), (9, " ".join(f"v{i}" for i in range(59_000)))]
    found = similar_groups(spark.createDataFrame(docs, "doc_id long, text string"), 3, 85).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(5, 1, 4), (4, 1, 4), (3, 1, 3), (2, 0, 2), (1, 0, 1), (0, 0, 0), (None, 1, 4), (None, 1, None), (7, 1, 7), (7, 1, 7), (8, 1, 4)]
        + [(10, 59_998, 9), (9, 58_998, 9)],
        key=str,
    )
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
