import hashlib
import itertools
import random
import re

from weft.llm.digests import run_digests
from weft.llm.turn_repair import cheapest, repair_plans, repaired_turns

# All turns here are made up for the tests.


def all_repairs(initials, must_go, cut):
    """The best (cost, letters) of all repairs with up to two inserts in a row."""
    inserts = [[("I", 2, r) for r in roles] for n in range(3) for roles in itertools.product("ua", repeat=n)]
    options = [inserts]
    for initial, gone, short in zip(initials, must_go, cut):
        kept = [] if gone else [[("K", short, initial)], [("R", 2 + short, "u")], [("R", 2 + short, "a")]]
        options += [[[("D", 3, "")], *kept], inserts]
    found = []
    for choice in itertools.product(*options):
        steps = [s for part in choice for s in part]
        if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
            found.append((sum(s[1] for s in steps), "".join(s[0] for s in steps)))
    return min(found)


def test_cheapest_equals_all_repairs():
    for n in range(3):
        for initials in itertools.product("sua ", repeat=n):
            for marks in itertools.product("-gc", repeat=n):
                state = "".join(initials), [m == "g" for m in marks], [m == "c" for m in marks]
                assert cheapest(*state) == all_repairs(*state), state
    draw = random.Random(2)
    for _ in range(12):
        state = "".join(draw.choice("sua") for _ in range(3)), [draw.random() < 0.2 for _ in range(3)], [draw.random() < 0.3 for _ in range(3)]
        assert cheapest(*state) == all_repairs(*state), state


def test_long_conversations():
    assert cheapest("ua" * 2000, [False] * 4000, [False] * 4000) == (0, "K" * 4000)
    assert cheapest("u" * 801, [False] * 801, [True] * 801)[0] == 801 + 801 // 2 * 2 + 2


def test_plans_and_repaired_turns(spark):
    # a no-break space is not white space here, so it hides the exclamation mark
    turns = [
        (1, 0, "user", "Hi?", 0), (1, 1, "assistant", "Hello.", 0), (1, 1, "assistant", "Hello.", 0),
        (2, None, "system", "Be kind.", 0), (2, 3, "user", "Why", 0), (2, 7, "user", " \t", 0),
        (3, 5, None, None, 0),
        (4, 2, "assistant", "No.  ", 0), (4, 1, "tool", "x!\u00a0", 0),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, audit int")
    plans = repair_plans(table)
    assert sorted(map(tuple, plans.collect())) == [
        (1, 0, 0, 1, 0, 1, 3, "KKD"),
        (2, 3, 1, 0, 1, 1, 6, "KKDI"),
        (3, 0, 1, 0, 0, 0, 3, "D"),
        (4, 0, 0, 0, 1, 1, 3, "RK"),
    ]
    found = sorted(map(tuple, repaired_turns(table, plans).collect()))
    assert found == [
        (1, 0, "user", "Hi?"), (1, 1, "assistant", "Hello."),
        (2, 0, "system", "Be kind."), (2, 1, "user", "Why"), (2, 2, "assistant", ""),
        (4, 0, "user", "x!\u00a0"), (4, 1, "assistant", "No.  "),
    ]
    assert repaired_turns(table.limit(0), repair_plans(table.limit(0))).count() == 0


def test_digests_across_batches(spark):
    rows = spark.range(25_000).coalesce(1).selectExpr("id div 12000 as key", "cast(id as string) as piece")
    expected = [(k, hashlib.sha256(",".join(map(str, range(k * 12_000, min(25_000, (k + 1) * 12_000)))).encode()).hexdigest()) for k in range(3)]
    assert sorted(map(tuple, run_digests(rows, ["key"], "piece", ",").collect())) == expected
