"""Removes every passage of ``window`` words that also stands somewhere else in the corpus.

Repeats are found level by level.  Passages can only repeat where shorter
windows inside them do, so windows of about a quarter of the length are looked
up first; where they repeat, windows of twice the length are, and so on up to
``window``.  The search ends early when no candidate is left.

Below the last level, a few windows stand for all: of the windows inside each
passage, the one with the smallest hash.  Equal passages choose equal windows, so
none is missed, and about a tenth of all windows is looked up.  On the last
level every window that is left is looked up.

Windows meet by hash.  Each map step first merges the equal windows of its slice of text
into one row.  Those rows are written; an aggregation, combined before its shuffle,
finds the hashes that stand in more than one place, and a join takes them back to
their rows.  So a window that stands in a third of all documents is never gathered in
one task.  Texts without a candidate are finished with the first level.

Cases: null texts have no words.  Texts shorter than ``window`` stay whole.
Repeated rows count as separate places, so both lose what they share.  Very long texts are
searched whole.  Columns other than ``doc_id`` and ``text`` are ignored, whatever their
names.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import Scratch
from shelfprice.llm.words import Words, slices, windows, words_of

SHORTEST = 8


def levels(window: int) -> list[int]:
    """Window lengths, each at most twice the one before: 9, 18 and 35 for 35."""
    out = [window]
    while out[0] > 2 * SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def _over(values: np.ndarray, width: int, choose) -> np.ndarray:
    """``choose`` (minimum or maximum) over the ``width`` values from each one on; the last ones wrap."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = choose(out, np.roll(out, -step))
        have += step
    return out


class Passages:
    """Passages of ``window`` words that may repeat, and the shorter windows that stand for them on a level."""

    def __init__(self, words: Words, possible: np.ndarray, window: int, length: int):
        self.possible, self.width = possible, window - length + 1
        self.hashes = windows(words.hashes, length)
        self.least = _over(self.hashes, self.width, np.minimum)
        # A window stands for a passage if no passage around it has a smaller one.
        around = _over(np.where(possible, self.least, 0)[::-1], self.width, np.maximum)[::-1]
        self.chosen = np.flatnonzero((around == self.hashes) & (_over(possible[::-1], self.width, np.logical_or)[::-1]))

    def left(self, repeated: np.ndarray) -> np.ndarray:
        """Passages of which the window that stands for them repeats."""
        known = np.full(len(self.hashes), np.iinfo(np.uint64).max)
        known[repeated] = self.hashes[repeated]
        return self.possible & (_over(known, self.width, np.minimum) == self.least)


def _merged(hashes: np.ndarray, owner: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """One row for each distinct hash, with all its places as pairs of 64-bit numbers."""
    order = np.argsort(hashes, kind="stable")
    unique, first = np.unique(hashes[order], return_index=True)
    raw = np.column_stack([owner, place])[order].astype(np.int64).tobytes()
    offsets = np.append(first, len(order)).astype(np.int32) * 16
    places = pa.Array.from_buffers(pa.binary(), len(unique), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    return pa.RecordBatch.from_arrays([pa.array(unique.view(np.int64)), places], ["hash", "places"])


def _possible(words: Words, part: pa.RecordBatch, window: int) -> np.ndarray:
    """Where passages may start: by the flags of the level before, or wherever the text has room."""
    if "possible" not in part.schema.names:
        return words.room() >= window
    bits = [np.unpackbits(np.frombuffer(b, np.uint8), count=n) for b, n in zip(part.column("possible").to_pylist(), words.counts)]
    return np.concatenate([np.zeros(0, np.uint8), *bits]).astype(bool)


def _look_up(window: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part.column("text"))
            passages = Passages(words, _possible(words, part, window), window, length)
            text = words.text_of()[passages.chosen]
            yield _merged(passages.hashes[passages.chosen], np.asarray(part.column("row_key"))[text], passages.chosen - words.first[text])

    return run


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = np.frombuffer(b"".join(batch.column("places").to_pylist()), np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1].astype(np.int32))], ["owner", "place"])


def _repeated(texts: DataFrame, window: int, length: int, scratch: Scratch) -> DataFrame:
    """Per text (``owner``) the places of its looked-up windows that stand elsewhere too."""
    found = scratch.save(texts.mapInArrow(_look_up(window, length), "hash long, places binary"), f"windows-{length}")
    size = F.sum(F.octet_length("places")).alias("size")  # 16 bytes for each place
    again = scratch.save(found.groupBy("hash").agg(size).where("size > 16").select("hash"), f"repeated-{length}")
    found = found.join(again, "hash").select("places")
    return found.mapInArrow(_places, "owner long, place int").groupBy("owner").agg(F.collect_list("place").alias("found"))


def _flat_places(part: pa.RecordBatch, words: Words) -> np.ndarray:
    found = part.column("found")
    counts = np.array([len(x) if x else 0 for x in found.to_pylist()], np.int64)
    return np.asarray(found.flatten()).astype(np.int64) + np.repeat(words.first[:-1], counts)


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


_REPORT = ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"]


def _narrow(window: int, length: int, keep_text: bool):
    """Keeps text and flags of the documents with a passage left; gives the result of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part.column("text"))
            left = Passages(words, _possible(words, part, window), window, length).left(_flat_places(part, words))
            flags = [left[a:b] for a, b in zip(words.first[:-1], words.first[1:])]
            alive = [bool(x.any()) for x in flags]
            texts = part.column("text").to_pylist()
            digests = [None if a else _digest((t or "").encode().split()) for a, t in zip(alive, texts)]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([t if a or keep_text else None for a, t in zip(alive, texts)], pa.string()),
                 pa.array([np.packbits(x).tobytes() if a else None for a, x in zip(alive, flags)], pa.binary()), pa.array(words.counts.astype(np.int64)), pa.array(digests, pa.string())],
                ["doc_id", "text", "possible", "n_words", "kept_sha256"])

    return run


def _remove(window: int, keep_text: bool):
    """Removes the words that repeated passages cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = words_of(part.column("text"))
            cover = np.zeros(len(words.hashes) + 1, np.int64)
            at = _flat_places(part, words)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window, -1)
            keep = np.cumsum(cover[:-1]) == 0
            kept = [list(compress((t or "").encode().split(), keep[a:b])) for t, a, b in zip(part.column("text").to_pylist(), words.first[:-1], words.first[1:])]
            removed = words.counts - np.array([len(k) for k in kept], np.int64)
            texts = [b" ".join(k).decode() if keep_text else None for k in kept]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(removed), pa.array([_digest(k) for k in kept]), pa.array(texts, pa.string())], _REPORT)

    return run


def remove_repeated_passages(docs: DataFrame, window: int = 35, keep_text: bool = True) -> DataFrame:
    """Per document its words, how many are removed, and a checksum of the others joined by spaces.

    ``kept_text`` is the text that is left: the words joined by spaces, or the
    whole text as it was if nothing is removed; null without ``keep_text``.
    """
    scratch = Scratch(docs.sparkSession, "substring-dedup")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    report = f"doc_id {doc_id}, n_words long, n_removed long, kept_sha256 string, kept_text string"
    state = f"doc_id {doc_id}, text string, possible binary, n_words long, kept_sha256 string"
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    done, steps = [], levels(window)
    for k, length in enumerate(steps[:-1]):
        found = _repeated(texts.drop("doc_id"), window, length, scratch)
        joined = texts.join(found, F.col("row_key") == F.col("owner"), "left").drop("row_key", "owner")
        name = f"level-{length}"
        level = scratch.save(joined.mapInArrow(_narrow(window, length, keep_text), state).withColumn("row_key", F.monotonically_increasing_id()), name)
        scratch.drop(f"windows-{length}")
        scratch.drop(f"repeated-{length}")
        done.append(level.where("possible is null").selectExpr("doc_id", "n_words", "0L as n_removed", "kept_sha256", "text as kept_text"))
        texts = level.where("possible is not null").select("doc_id", "text", "possible", "row_key")
        if texts.isEmpty():
            break
    found = _repeated(texts.drop("doc_id"), window, window, scratch)
    joined = texts.join(found, F.col("row_key") == F.col("owner"), "left")
    out = joined.select("doc_id", "text", "found").mapInArrow(_remove(window, keep_text), report)
    for rows in done:
        out = out.union(rows)
    return out


def substring_dedup_report(spark, folder: str) -> DataFrame:
    """Passages of 35 words that repeat in the stored documents."""
    return remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), keep_text=False).drop("kept_text")
