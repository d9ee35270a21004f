"""Packs tokenized documents into as few training sequences as possible.

Only the number of pieces of each length matters for packing, and a piece has
1 to ``capacity`` tokens, so the plan is made from a table of ``capacity``
counts, whatever the corpus.  Exact complements come first: for each length,
longest first, hash indexes of single, pair and triple sums give lengths that
fill the rest of a sequence exactly, used as often as the counts allow.  What is
left is packed best-fit, largest first.  Pieces then find their sequence by
their number among the pieces of their length.

Cases: a null text is an empty one; every document ends with token 0, so an
empty one still takes one token.  Repeated rows are packed each.  An empty
table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfprice.llm.numbering import number_within
from shelfprice.llm.scratch import Scratch
from shelfprice.llm.words import slices, words_of

END = 0
CACHED_WORDS = 2_000_000


class WordTokens:
    """Token ids of texts through a cache of words.

    The tokenizer drops white space and never joins text across it, so a text's
    ids are those of its words in turn.  The cache starts anew at CACHED_WORDS.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids, self.used = np.zeros(1 << 16, np.uint32), 0

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        flat = np.array([i for x in found for i in x], np.uint32)
        while self.used + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + len(flat)] = flat
        at = np.searchsorted(self.hashes, hashes)
        self.first = np.insert(self.first, at, self.used + np.cumsum(count) - count)
        self.count = np.insert(self.count, at, count)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.used += len(flat)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in turn, and where each text's ids begin."""
        words = words_of(texts)
        unique, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) + len(unique) > CACHED_WORDS:
            self.clear()
        at = np.searchsorted(self.hashes, unique)
        known = np.zeros(len(unique), bool)
        inside = at < len(self.hashes)
        known[inside] = self.hashes[at[inside]] == unique[inside]
        if not known.all():
            raw = words.data.tobytes()
            self._learn(unique[~known], [raw[words.start[w] : words.end[w]].decode() for w in example[~known]])
        slot = np.searchsorted(self.hashes, unique)[which]
        count = self.count[slot]
        ends = np.cumsum(count)
        place = np.repeat(self.first[slot] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)
        return self.ids[place], np.append(0, ends)[words.first]


_tokenizers: dict[str, WordTokens] = {}


def _cut(path: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:
            _tokenizers[path] = WordTokens(path)
        for part in slices(batches, "text"):
            ids, first = _tokenizers[path].encode(part.column("text"))
            rows = []
            for t in range(len(part)):
                own = np.append(ids[first[t] : first[t + 1]], np.uint32(END)).astype("<u4")
                for k, start in enumerate(range(0, len(own), capacity)):
                    piece = own[start : start + capacity]
                    rows.append((t, k, start, len(piece), zlib.crc32(piece.tobytes())))
            text, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def tokenize_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; only documents that are longer are cut."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, capacity), f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long")


class SumIndex:
    """Which available lengths, or pairs of them, add up to a given sum."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        lengths = np.flatnonzero(counts)
        self.pairs: dict[int, list[tuple[int, int]]] = {}
        for small in lengths[::-1].tolist():  # the pair with the longest piece comes last, where it is taken first
            for large in lengths[(lengths >= small) & (lengths < len(counts) - small)].tolist():
                self.pairs.setdefault(small + large, []).append((large, small))
        self.has_pair = np.zeros(len(counts), bool)
        self.has_pair[list(self.pairs)] = True

    def there(self, *lengths: int) -> bool:
        return all(self.counts[x] >= lengths.count(x) for x in lengths)

    def pair(self, total: int, *more: int) -> tuple[int, int] | None:
        found = self.pairs.get(total, [])
        while found and not self.there(*found[-1]):
            found.pop()
        self.has_pair[total] = bool(found)
        return next((x for x in reversed(found) if self.there(*x, *more)), None)

    def fill(self, length: int, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths that fill the gap beside ``length`` exactly."""
        if self.there(length, gap):
            return (gap,)
        if pair := self.pair(gap, length):
            return pair
        third = np.flatnonzero(self.counts[1:gap]) + 1
        for x in third[self.has_pair[gap - third]][::-1].tolist():
            if pair := self.pair(gap - x, length, x):
                return (x, *pair)
        return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, dict[int, int]]]:
    """Patterns (how many sequences, pieces of each length in one) that use up ``counts`` by length.

    ``len(counts) - 1`` is the capacity of a sequence.
    """
    counts, capacity = counts.copy(), len(counts) - 1
    plan: list[tuple[int, dict[int, int]]] = []

    def take(pattern: dict[int, int]) -> None:
        times = min(int(counts[x]) // n for x, n in pattern.items())
        for x, n in pattern.items():
            counts[x] -= times * n
        plan.append((times, pattern))

    if counts[capacity]:
        take({capacity: 1})
    index = SumIndex(counts)
    for length in range(capacity - 1, 0, -1):
        while counts[length] and (rest := index.fill(length, capacity - length)):
            lengths = (length, *rest)
            take({x: lengths.count(x) for x in lengths})
    while len(left := np.flatnonzero(counts)):
        pattern, gap = {int(left[-1]): 1}, capacity - int(left[-1])
        for x in left[::-1].tolist():
            n = min(gap // x, int(counts[x]) - pattern.get(x, 0))
            if n > 0:
                pattern[x] = pattern.get(x, 0) + n
                gap -= n * x
        take(pattern)
    return plan


def _place(plan: list[tuple[int, dict[int, int]]], capacity: int):
    """A pass that gives each piece its sequence and offset by its length and its number within that length."""
    used, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for times, pattern in plan:
        offset = 0
        for x, n in pattern.items():
            rows.append((x, used[x], sequence, n, offset))
            used[x] += times * n
            offset += n * x
        sequence += times
    table = np.array(rows, np.int64).reshape(-1, 5)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    first = np.searchsorted(table[:, 0], np.arange(capacity + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = np.asarray(batch.column("length")), np.asarray(batch.column("number"))
            row = np.zeros(len(length), np.int64)
            order = np.argsort(length, kind="stable")
            for x in np.unique(length).tolist():
                own = order[np.searchsorted(length[order], x) : np.searchsorted(length[order], x, "right")]
                row[own] = first[x] + np.searchsorted(table[first[x] : first[x + 1], 1], number[own], "right") - 1
            _, start, sequence, n, offset = table[row].T
            kept = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence + (number - start) // n), pa.array(offset + (number - start) % n * length)], ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Per piece of a document its sequence and its offset there."""
    pieces = Scratch(docs.sparkSession, "packing").save(tokenize_pieces(docs, tokenizer, capacity), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    numbered = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "number")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return numbered.mapInArrow(_place(plan_sequences(counts), capacity), f"doc_id {doc_id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packing_report(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The stored documents packed into sequences of 2048 tokens; the tokenizer file defaults to one in TOKENIZER_DIR."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
