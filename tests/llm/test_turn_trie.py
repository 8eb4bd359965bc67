import hashlib
import random
import re
from collections import defaultdict

from weft.llm.turn_trie import prefix_tree

# All turns here are made up for the tests.


def brute_force(turns, ids):
    """Every node of the tree from the plain definition."""
    said = defaultdict(list)
    for conv, turn, role, text in turns:
        said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(t[2:] for t in sorted(said[c])) for c in ids}
    members = defaultdict(list)
    for c, talk in talks.items():
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
    rows = []
    for node, convs in members.items():
        below = [p for p in members if p[: len(node)] == node]
        leaves = sum(not any(len(q) == len(p) + 1 and q[:-1] == p for q in members) for p in below)
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == node)
        kids = sum(len(q) == len(node) + 1 and q[:-1] == node for q in members)
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), kids, leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(spark, turns, ids):
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    return sorted(map(tuple, prefix_tree(table, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()), key=str)


def test_equals_plain_definition(spark):
    draw = random.Random(4)
    turns = [(c, t, draw.choice(["user", "assistant"]), draw.choice(["yes no", "", "a b c"])) for c in range(60) for t in range(draw.randrange(6))]
    turns += [(c, t, "user", f"word {min(t, c)}") for c in range(9000, 9003) for t in range(37)]
    turns += [(70, None, None, None), (70, 2, "user", "x"), (71, 0, "", ""), (71, 5, "user", "x")]
    ids = [*range(60), 70, 71, 80, 81, 9000, 9001, 9002]
    assert found(spark, turns, ids) == brute_force(turns, ids)


def test_empty_and_turnless(spark):
    assert found(spark, [], []) == []
    assert found(spark, [], [5, 3]) == brute_force([], [5, 3])
