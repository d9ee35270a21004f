"""Repairs the turns of conversations with as few edits as possible.

A sound conversation is empty, or it starts with at most one system turn and then
goes back and forth between user and assistant, ending with the assistant.  Each
turn is kept (K), given another role (R) or deleted (D), and empty turns may be
inserted (I).  A role or an insertion costs 2, a deletion 3, and every turn left that
breaks off costs 1 more.  Blank turns and repeated ones must go.

Edits are paths through a lattice of places between turns and the role that came last.
Two searches, one from each end, expand the cheapest place first.  They go on until no
path as cheap as the best can be open, then the least edit string of all places
they both reached wins.  Long conversations are searched in sections, from every role
that may come before to every role that may come after; the cheapest chain of sections
is the same answer, and memory doesn't grow with the square of the length.

Turns are ordered by ``turn``, nulls first, then role and text.  A conversation is worked on as
one row, so it has to fit in a task.

Cases: a null text is blank; a null role is never right.  Rows that repeat a role and text
count as duplicates.  An empty table gives an empty one.  Columns other than
``conv_id``, ``turn``, ``role`` and ``text`` are not read, and a null ``conv_id`` is a conversation of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import small_batches

SPACE = " \t\n\x0b\x0c\r"
SECTION = 512
ROLES = {"u": "user", "a": "assistant"}
#: The role that may follow each; "" is the start.  Only a kept turn can be the system's.
FOLLOWS = {"": "u", "s": "u", "u": "a", "a": "u"}
PRECEDES = {role: [before for before, after in FOLLOWS.items() if after == role] for role in FOLLOWS}
SOUND_ENDS = ("", "a")
SOUND_PAIRS = {"su", "ua", "au"}

Turn = tuple[str, bool, int]  # first letter of its role, whether it must go, and what leaving it costs
Edits = tuple[float, str]


def _steps(turns: list[Turn], at: int, last: str) -> Iterator[tuple[int, str, int, str]]:
    """Edits possible ``at`` a turn after a role: (next place, next role, cost, letter)."""
    follows = FOLLOWS[last]
    yield at, follows, 2, "I"
    if at < len(turns):
        role, must_go, left = turns[at]
        yield at + 1, last, 3, "D"
        if not must_go:
            yield at + 1, follows, 2 + left, "R"
            if role == follows or (role == "s" and last == ""):
                yield at + 1, role, left, "K"


def _steps_back(turns: list[Turn], at: int, last: str) -> Iterator[tuple[int, str, int, str]]:
    """The edits that lead to a place, as (place before, role before, cost, letter)."""
    role, must_go, left = turns[at - 1] if at else ("", True, 0)
    if at:
        yield at - 1, last, 3, "D"
    for before in PRECEDES[last]:
        yield at, before, 2, "I"
        if not must_go:
            yield at - 1, before, 2 + left, "R"
            if role == last:
                yield at - 1, before, left, "K"
    if last == "s" == role and not must_go:
        yield at - 1, "", left, "K"


def cheapest_edits(turns: list[Turn], start: str, ends: tuple[str, ...]) -> Edits:
    """Least cost, and the least edit string of that cost, from a role before the turns to one of ``ends`` after them."""
    known = {(0, start): (0, "")}, {(len(turns), end): (0, "") for end in ends}
    # At equal cost the place nearest the search's own end comes first: free edits always lead away from it.
    queues = [(0, 0, "", start)], [(0, 0, "", end) for end in ends]
    done, best = (set(), set()), min((0 for node in known[0] if node in known[1]), default=inf)
    while any(queues) and sum(q[0][0] if q else inf for q in queues) <= best:
        side = int(not queues[0] or (bool(queues[1]) and queues[1][0][0] < queues[0][0][0]))
        cost, gone, edits, last = heappop(queues[side])
        at = len(turns) - gone if side else gone
        if (at, last) in done[side]:
            continue
        done[side].add((at, last))
        for to, role, more, letter in (_steps_back if side else _steps)(turns, at, last):
            path = cost + more, letter + edits if side else edits + letter
            if path < known[side].get((to, role), (inf, "")):
                known[side][to, role] = path
                heappush(queues[side], (path[0], len(turns) - to if side else to, path[1], role))
                best = min(best, path[0] + known[1 - side].get((to, role), (inf, ""))[0])
    return min(((known[0][node][0] + known[1][node][0], known[0][node][1] + known[1][node][1]) for node in known[0].keys() & known[1].keys()), default=(inf, ""))


def edit(turns: list[Turn], section: int = SECTION) -> Edits:
    """Cheapest edits of a whole conversation."""
    reached: dict[str, Edits] = {"": (0, "")}
    for first in range(0, max(len(turns), 1), section):
        part = turns[first : first + section]
        if first + section >= len(turns):
            tails = {start: cheapest_edits(part, start, SOUND_ENDS) for start in reached}
            return min((reached[s][0] + cost, reached[s][1] + edits) for s, (cost, edits) in tails.items())
        ways = [(end, reached[s], cheapest_edits(part, s, (end,))) for s in reached for end in FOLLOWS]
        reached = {end: min((a[0] + b[0], a[1] + b[1]) for e, a, b in ways if e == end) for end in {e for e, _, b in ways if b[0] < inf}}


def apply_edits(rows: list[dict], edits: str) -> list[dict]:
    """The turns that the edits leave, as role and text."""
    out, last, left = [], "", iter(rows)
    for letter in edits:
        row = {"text": ""} if letter == "I" else next(left)
        if letter != "D":
            last = row["role"][0] if letter == "K" else FOLLOWS[last]
            out.append({"role": row["role"] if letter == "K" else ROLES[last], "text": row["text"]})
    return out


def repair(rows: list[dict], section: int = SECTION) -> dict:
    """Faults of one conversation's turns, given in order, and its repair."""
    seen, turns = set(), []
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    for row in rows:
        said, key = (row["text"] or "").rstrip(SPACE), (row["role"], row["text"])
        fault = "blank" if not said else "duplicate" if key in seen else "truncated" if said[-1] not in ".!?" else None
        seen.add(key)
        if fault:
            faults[fault] += 1
        turns.append(((row["role"] or " ")[0], fault in ("blank", "duplicate"), int(fault == "truncated")))
    numbers = {row["turn"] for row in rows} - {None}
    cost, edits = edit(turns, section)
    return faults | {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        "illegal": sum(a[0] + b[0] not in SOUND_PAIRS for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": edits, "turns": apply_edits(rows, edits),
    }


COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [repair(rows) for rows in batch.column("rows").to_pylist()]
        counts = [pa.array([f[c] for f in found], pa.int64()) for c in COUNTS]
        texts = [pa.array([f["audit"] for f in found], pa.string()), pa.array([f["turns"] for f in found], REPAIRED)]
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *counts, *texts], ["conv_id", *COUNTS, "audit", "turns"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Per conversation its faults, the cheapest edits as a string of letters, their cost, and the repaired ``turns``."""
    small_batches(turns.sparkSession)
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))).alias("rows"))
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    return rows.mapInArrow(_repair, f"conv_id {conv_id}, {counts}, audit string, turns array<struct<role: string, text: string>>")


def summarize_repairs(repaired: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and edits of every one of ``conversations``, with a checksum of the repaired turns.

    Conversations without a turn to repair have no faults and an empty result.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repaired.select(F.col("conv_id").alias("id"), *COUNTS, "audit", F.sha2(lines, 256).alias("repaired_sha256"))
    every = conversations.select("conv_id").distinct().join(found, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return every.select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
