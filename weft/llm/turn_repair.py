"""Cheapest repair of the turns of damaged conversations.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, from a user's to an assistant's. Turns can be kept, given another role
or deleted, and empty turns can be inserted, each at a cost. Among the cheapest
repairs the one whose letters (D, I, K, R, in order) are least in ASCII counts.

One integer states both: its high digits are the cost, its low digits the letters,
the first letter highest and zeros after the last one. So the least integer is the
best repair, and finding it is a walk from the last turn to the first over the four
states that a conversation can be in.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import ship_package

#: White space is ASCII white space only.
VISIBLE = r"[^\x20\x09-\x0D]"
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Letters as octal digits, in ASCII order; 0 fills the end.
D, I, K, R = 1, 2, 3, 4
_LETTERS = str.maketrans("1234", "DIKR")

START, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Where a user or an assistant turn leads, whichever may come next.
_NEXT = [USER, USER, ASSISTANT, USER]
_ROLES = {USER: "user", ASSISTANT: "assistant"}


def cheapest(initials: str, must_go: list[bool], cut: list[bool]) -> tuple[int, str]:
    """Cost and letters of the best repair of turns with these role initials.

    ``must_go`` marks turns that can only be deleted, ``cut`` those that cost
    extra unless deleted. Time grows with the square of the number of turns.
    """
    digits = 5 * len(initials) // 2 + 6  # at no more than 3 a turn there are no more letters
    unit, top = 1 << 3 * digits, 3 * (digits - 1)
    low = unit - 1

    def step(letter: int, cost: int, rest: int) -> int:
        return (rest & ~low) + cost * unit + (letter << top) + ((rest & low) >> 3)

    def with_inserts(best: list[int]) -> list[int]:
        user, assistant = min(best[USER], step(I, INSERT, best[ASSISTANT])), min(best[ASSISTANT], step(I, INSERT, best[USER]))
        return [min(best[START], step(I, INSERT, user)), min(best[SYSTEM], step(I, INSERT, user)), user, assistant]

    never = unit * (3 * len(initials) + 9)
    best = with_inserts([0, never, never, 0])
    for initial, gone, short in zip(reversed(initials), reversed(must_go), reversed(cut)):
        options = []
        for state in range(4):
            least = step(D, DELETE, best[state])
            if not gone:
                least = min(least, step(R, RETYPE + TRUNCATED * short, best[_NEXT[state]]))
                kept = _AFTER.get((state, initial))
                if kept is not None:
                    least = min(least, step(K, TRUNCATED * short, best[kept]))
            options.append(least)
        best = with_inserts(options)
    return best[START] >> 3 * digits, f"{best[START] & low:0{digits}o}".rstrip("0").translate(_LETTERS)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with an exact order: by turn, nulls first, then by role and text."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.md5("text"))


def repair_plans(turns: DataFrame) -> DataFrame:
    """How to repair each conversation of ``turns`` (conv_id, turn, role, text).

    Turns go by ``turn``, nulls first, and other columns are ignored; null roles
    and texts are empty. One row per conv_id: gaps in the turn numbers; how many
    turns are blank, a duplicate of an earlier one, or truncated (no closing
    punctuation), each counted once under the first that applies; illegal
    neighbours; cost and audit, the letters of the repair. A conversation is
    planned as a whole, from about 100 bytes a turn, without its texts.
    """
    ship_package(turns.sparkSession)
    last = F.regexp_extract("text", rf"({VISIBLE})[\x20\x09-\x0D]*\z", 1)
    fault = F.when(last == "", "b").when(last.isin(".", "!", "?"), "").otherwise("t")
    rows = _ordered(turns).select("conv_id", F.struct("turn", "role", "digest", fault.alias("fault")).alias("row"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_plan(rows) for rows in batch.column("rows").to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in list(zip(*found))[:6]] if found else [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *columns, pa.array([f[6] for f in found], pa.string())],
                names=["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"],
            )

    return grouped.mapInArrow(plan, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string")


def _plan(rows: list[dict]) -> tuple[int, int, int, int, int, int, str]:
    seen, faults = set(), []
    for row in rows:
        said = row["role"], row["digest"]
        faults.append("b" if row["fault"] == "b" else "d" if said in seen else row["fault"])
        seen.add(said)
    numbers = {row["turn"] for row in rows} - {None}
    initials = "".join(row["role"][:1] or " " for row in rows)
    cost, audit = cheapest(initials, [f in ("b", "d") for f in faults], [f == "t" for f in faults])
    illegal = sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the repair: conv_id, turn (from 0), role and text.

    The turns of a conversation stand together and in order. They stream past
    the plan, so a conversation of any length takes little memory.
    """
    ship_package(turns.sparkSession)
    rows = _ordered(turns).withColumn("audit", F.lit(None).cast("string"))
    heads = plans.select("conv_id", "audit").where("audit <> ''")
    stream = (
        rows.unionByName(heads, allowMissingColumns=True)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("audit").desc_nulls_last(), F.col("turn").asc_nulls_first(), "role", "digest")
        .select("conv_id", "role", "text", "audit")
    )

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state, n = None, "", 0, START, 0
        for batch in batches:
            out: list[tuple] = []

            def inserted() -> None:
                nonlocal at, state, n
                while at < len(audit) and audit[at] == "I":
                    state = _NEXT[state]
                    out.append((conv, n, _ROLES[state], ""))
                    at, n = at + 1, n + 1

            for key, role, text, plan in zip(*(c.to_pylist() for c in batch.columns)):
                if plan is not None:
                    conv, audit, at, state, n = key, plan, 0, START, 0
                    inserted()
                    continue
                letter = audit[at]
                at += 1
                if letter != "D":
                    state = _AFTER[state, role[:1]] if letter == "K" else _NEXT[state]
                    out.append((conv, n, role if letter == "K" else _ROLES[state], text))
                    n += 1
                inserted()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=["conv_id", "turn", "role", "text"])

    return stream.mapInArrow(apply, "conv_id long, turn long, role string, text string")
