"""Finds benchmark passages inside training documents and removes the documents that hold them.

Training text is indexed shard by shard: each shard (about one MB of text inside
a Spark task) sorts its word suffixes into a suffix array, and every suffix of
the benchmark is binary-searched in it.  A suffix that shares its first
``window`` words with a training suffix is a verbatim match; neighbouring
matches join into the longest ones, reported with their place.  Suffixes that
don't open with the first words of any benchmark suffix can't match and are
left out of the sort.

The benchmark goes to the tasks in blocks of about ``block_bytes`` of text, one
after another: between two blocks the rows are written and read back.  So the driver and
each task hold the index of one block, about 20 times its text, whatever the size of
the benchmark.  Documents are never shuffled.

Cases: a null text has no words.  A benchmark item of fewer than ``window``
words, but not none, is matched as one window of its own length.  Repeated
document rows are judged one by one; repeated items count once by their id.  An
item without an id is searched like any other, but isn't among the counted items.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import Scratch
from shelfprice.llm.words import ALNUM, LOWER, Words, slices, windows, words_of

SHARD_BYTES = 1 << 20
MATCH = "array<struct<item_id: string, item_word: int, doc_word: int, n_words: int>>"
BLOCK_BYTES = 1 << 23
_FILTER_BITS = 22


@dataclass
class Block:
    """Suffixes of some benchmark items, each distinct one once, with all its places."""

    ids: np.ndarray
    #: by number of words compared: sorted distinct keys
    keys: dict[int, np.ndarray]
    #: by number of words compared: for each key its first place in ``items`` and ``words``
    first: dict[int, np.ndarray]
    items: dict[int, np.ndarray]
    words: dict[int, np.ndarray]
    #: by number of leading words: which hashes of them open a suffix
    opens: dict[int, np.ndarray]


def _lead(n: int) -> int:
    return min(n, 3)


def _suffix_keys(words: Words, at: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` words from each position on, as byte strings that sort like word sequences; zeros fill up short ones."""
    hashes = np.append(words.hashes | np.uint64(1), np.zeros(n, np.uint64))
    room = words.room()[at]
    rows = np.empty((len(at), n), ">u8")
    for k in range(n):
        rows[:, k] = np.where(room > k, hashes[at + k], 0)
    return rows.view(f"S{8 * n}").ravel()


def _filter_place(leading: np.ndarray) -> np.ndarray:
    return (leading >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def index_items(ids: list[str], texts: list[str], window: int) -> Block:
    words = words_of(pa.array(texts, pa.string()), ALNUM, LOWER)
    block = Block(np.array(ids, object), {}, {}, {}, {}, {})
    if not len(words.hashes):
        return block
    item, room, counts = words.text_of(), words.room(), words.counts
    short = counts[item] < window
    for n in sorted({window, *counts[(counts > 0) & (counts < window)].tolist()}):
        at = np.flatnonzero((room >= n) & (~short if n == window else counts[item] == n))
        if not len(at):
            continue
        keys = _suffix_keys(words, at, n)
        order = np.argsort(keys, kind="stable")
        block.keys[n], first = np.unique(keys[order], return_index=True)
        block.first[n] = np.append(first, len(at))
        block.items[n] = item[at][order]
        block.words[n] = (at - words.first[item[at]])[order]
        opens = block.opens.setdefault(_lead(n), np.zeros(1 << _FILTER_BITS, bool))
        opens[_filter_place(windows(words.hashes | np.uint64(1), _lead(n))[at])] = True
    return block


def _ranges(lengths: np.ndarray) -> np.ndarray:
    """0 to n - 1 for each length n, one after the other."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def match_shard(words: Words, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hit flag of every word, and maximal matches as rows (text, item, item word, document word, words)."""
    hit = np.zeros(len(words.hashes) + 1, np.int64)
    found = []
    hashes, room = words.hashes | np.uint64(1), words.room()
    candidates = {m: opens[_filter_place(windows(hashes, m))] & (room >= m) for m, opens in block.opens.items()}
    for n, keys in block.keys.items():
        at = np.flatnonzero(candidates[_lead(n)] & (room >= n))
        suffixes = _suffix_keys(words, at, n)
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, keys, "left"), np.searchsorted(suffixes, keys, "right")
        key = np.repeat(np.arange(len(keys)), high - low)
        place = at[order[_ranges(high - low) + np.repeat(low, high - low)]]
        np.add.at(hit, place, 1)
        np.add.at(hit, place + n, -1)
        times = np.diff(block.first[n])[key]
        source = np.repeat(block.first[n][key], times) + _ranges(times)
        found.append(np.column_stack([np.repeat(place, times), block.items[n][source], block.words[n][source], np.full(len(source), n)]))
    rows = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    text = words.text_of()[rows[:, 0]] if len(rows) else np.zeros(0, np.int64)
    place, item, word, n = rows.T
    order = np.lexsort((place, place - word, item, text))
    text, place, item, word, n = text[order], place[order], item[order], word[order], n[order]
    runs_on = np.zeros(len(order), bool)
    runs_on[1:] = (np.diff(text) == 0) & (np.diff(item) == 0) & (np.diff(place) == 1) & (np.diff(word) == 1)
    start = np.flatnonzero(~runs_on)
    length = np.diff(np.append(start, len(order))) - 1 + n[start]
    matches = np.column_stack([text[start], item[start], word[start], place[start] - words.first[text[start]], length])
    return np.cumsum(hit[:-1]) > 0, matches


def _lists(rows: np.ndarray, n_texts: int, ids: np.ndarray) -> list[list[dict]]:
    out: list[list[dict]] = [[] for _ in range(n_texts)]
    for text, item, word, place, n in rows.tolist():
        out[text].append({"item_id": ids[item], "item_word": word, "doc_word": place, "n_words": n})
    return out


def _search(block: Block, last: bool):
    """A pass of one block over rows (doc_id, text, hits, matches); the last one gives the report."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SHARD_BYTES):
            words = words_of(part.column("text"), ALNUM, LOWER)
            hit, rows = match_shard(words, block)
            matches = _lists(rows, len(part), block.ids)
            flags = []
            for t, (before, known) in enumerate(zip(part.column("hits").to_pylist(), part.column("matches").to_pylist())):
                own = hit[words.first[t] : words.first[t + 1]]
                if before:
                    own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
                flags.append(own)
                matches[t] = (known or []) + matches[t]
            found = pa.array(matches, pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int32()), ("doc_word", pa.int32()), ("n_words", pa.int32())])))
            if not last:
                bits = pa.array([np.packbits(x).tobytes() if x.any() else None for x in flags], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), bits, found], ["doc_id", "text", "hits", "matches"])
                continue
            items = [sorted({m["item_id"] for m in ms} - {None}) for ms in matches]
            n_hit = np.array([x.sum() for x in flags], np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array(n_hit), pa.array([len(x) for x in items], pa.int64()),
                 pa.array([hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]), pa.array(n_hit > 0),
                 pa.array([max((m["n_words"] for m in ms), default=0) for ms in matches], pa.int64()), found],
                ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "longest_match", "matches"])

    return run


def _with_each_block(rows: DataFrame, items: DataFrame, window: int, block_bytes: int, step: Callable[[DataFrame, Block, bool], DataFrame]) -> DataFrame:
    """Takes ``rows`` through ``step`` for every block of the benchmark; the last argument says if it is the last one.

    A block has about ``block_bytes`` of text, or one longer item.
    """
    scratch = Scratch(items.sparkSession, "decontamination")
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = size // block_bytes + 1
    for k in range(n):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).collect()
        rows = step(rows, index_items([r[0] for r in own], [r[1] for r in own], window), k == n - 1)
        if k < n - 1:
            rows = scratch.save(rows, f"block-{k}")
        if 0 < k < n - 1:
            scratch.drop(f"block-{k - 1}")
    return rows


def find_benchmark_text(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: its words, hit words, matched items, and the longest verbatim matches with their places."""
    found = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hits"), F.lit(None).cast(MATCH).alias("matches"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    state = f"doc_id {doc_id}, text string, hits binary, matches {MATCH}"
    report = f"doc_id {doc_id}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, longest_match long, matches {MATCH}"
    return _with_each_block(found, items, window, block_bytes, lambda rows, block, last: rows.mapInArrow(_search(block, last), report if last else state))


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents, all columns as they are, that hold no benchmark passage."""

    def clean(block: Block):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text", SHARD_BYTES):
                words = words_of(part.column("text"), ALNUM, LOWER)
                hit, _ = match_shard(words, block)
                n_hit = np.diff(np.append(0, np.cumsum(hit))[words.first])
                yield part.filter(pa.array(n_hit == 0))

        return run

    return _with_each_block(docs, items, window, block_bytes, lambda rows, block, _: rows.mapInArrow(clean(block), docs.schema))


def contamination_report(spark, folder: str) -> DataFrame:
    """Benchmark passages in the stored documents."""
    return find_benchmark_text(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
