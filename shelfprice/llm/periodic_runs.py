"""Finds passages that repeat the same words over and over, and keeps one round of each.

A run is a stretch of words with a smallest period ``p`` (words ``p`` apart are
equal) that covers at least ``min_rounds`` periods and ``min_words`` words, and
that no neighbouring word extends.

Each text gets a dictionary of its basic factors: the sequences of 1, 2, 4, 8 ...
words from each word on, named so that equal ones share a name.  A name for twice
the length comes from two names, and only sequences that repeat are looked at
again.  Where a sequence stands again within twice its length, its places form an
arithmetic progression whose step is a possible period.  The same names tell,
in one step for each length, how far that period holds to both sides.  Runs found on
several levels are merged.

Every document is worked on by itself, so nothing is shuffled.  Memory in a task
grows with its longest text: about 4 bytes for each word and level.

Cases: a null text has no words and gives an empty one.  Repeated rows each get
their result.  An empty table gives an empty one.  Columns other than ``doc_id``
and ``text`` are not read, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import small_batches
from shelfprice.llm.words import Words, join_words, mix, slices, words_of

MIN_WORDS = 24
MIN_ROUNDS = 3
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _factors(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, 4 ... words: the name of the sequence from each word on, and the distance to its next place (or 0).

    A name is the first place of the sequence in its text.  The levels end with the last on which one repeats.
    """
    n, length = len(words.hashes), 1
    room = words.room()
    at = np.arange(n)
    key = words.hashes ^ mix(words.text_of().astype(np.uint64) + np.uint64(1))  # texts share no sequence
    while len(at):
        order = np.argsort(key, kind="stable")
        place, key = at[order], key[order]
        again = np.append(False, key[1:] == key[:-1])
        name = np.arange(n + 1, dtype=np.int32)
        name[place] = place[np.maximum.accumulate(np.where(again, 0, np.arange(len(place))))]
        distance = np.zeros(n, np.int32)
        later = np.flatnonzero(again)
        distance[place[later - 1]] = place[later] - place[later - 1]
        yield name, distance
        repeats = np.zeros(n, bool)
        repeats[place[later]] = repeats[place[later - 1]] = True
        at = np.flatnonzero(repeats & (room >= 2 * length))
        at = at[repeats[at + length]]
        key = name[at].astype(np.int64) * n + name[at + length]
        length *= 2


def _agreement(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``left`` and ``right`` on are equal, or how many before them."""
    total = np.zeros(len(left), np.int64)
    for k in reversed(range(len(names))):
        step = 1 << k
        a, b = (left - total - step, right - total - step) if back else (left + total, right + total)
        total += step * ((a >= 0) & (names[k][a] == names[k][b]))
    return total


def runs_of(words: Words, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> np.ndarray:
    """Rows (start, end, period) of all runs, by start, then period; places count over all texts."""
    names, starts, periods = [], [], []
    for k, (name, distance) in enumerate(_factors(words)):
        names.append(name)
        close = (distance > 0) & (distance <= 2 << k)
        close[1:] &= distance[1:] != distance[:-1]  # one proposal for each stretch of equal steps
        starts.append(np.flatnonzero(close))
        periods.append(distance[starts[-1]].astype(np.int64))
    if not names:
        return np.zeros((0, 3), np.int64)
    left, period = np.concatenate(starts), np.concatenate(periods)
    begin = left - _agreement(names, left, left + period, back=True)
    end = left + period + _agreement(names, left, left + period, back=False)
    full = end - begin >= np.maximum(min_words, min_rounds * period)
    found = np.unique(np.column_stack([begin, period, end])[full], axis=0)
    return found[:, [0, 2, 1]]


def _collapse(min_words: int, min_rounds: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part.column("text"))
            start, end, period = runs_of(words, min_words, min_rounds).T
            text = np.searchsorted(words.first, start, "right") - 1
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(cover, start + period, 1)
            np.add.at(cover, end, -1)
            fields = [pa.array(x) for x in (start - words.first[text], end - start, period)]
            offsets = pa.array(np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32))
            runs = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            kept = join_words(words, np.cumsum(cover[:-1]) == 0)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts.astype(np.int64)), runs, kept], ["doc_id", "n_words", "runs", "text"])

    return run


def collapse_periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_rounds: int = MIN_ROUNDS) -> DataFrame:
    """Per document its number of words, its ``runs``, and ``text`` with one round of each run left.

    Runs are sorted by start, then period; ``start`` counts words from 0.  The words
    of ``text`` are joined by single spaces.  ``min_rounds`` is 2 or more.
    """
    if min_rounds < 2:
        raise ValueError("a run has at least two rounds")
    small_batches(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_collapse(min_words, min_rounds), f"doc_id {doc_id}, n_words long, runs {RUNS}, text string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most rounds, and checksums of all runs and of the text left.

    The run with most rounds is that of greatest ``length / period``, then smallest
    start, then smallest period; ``exponent_milli`` is that quotient in thousandths, rounded down.
    """
    most = F.array_max(F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("rounds"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return collapsed.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_most.start")).alias("start"), F.col("_most.length").alias("length"), (-F.col("_most.period")).alias("period"),
        F.expr("1000 * _most.length div -_most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    )
