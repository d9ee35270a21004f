"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop per word.

A column's UTF-8 bytes are one array.  A word is a run of word bytes inside
one text.  Its hash is a polynomial over random values of its bytes, taken from
prefix sums, so the cost is a few array passes whatever the number of words.
Hashes decide equality of words and word sequences here; different sequences
share a 64-bit hash with a probability of about 5e-20 a pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.int64).astype(np.uint64)

#: Everything but ASCII white space (tab to carriage return, and space).
SPACED = np.ones(256, bool)
SPACED[[9, 10, 11, 12, 13, 32]] = False

#: Digits, ASCII letters and all characters beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """Powers 0 to ``n - 1`` of an odd base, modulo 2**64; kept for the next slice."""
    if len(_tables.get(base, ())) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, np.uint64)
        steps[0] = 1
        _tables[base] = np.multiply.accumulate(steps)
    return _tables[base]


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


@dataclass
class Words:
    """Words of a few texts in reading order; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    data: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def room(self) -> np.ndarray:
        """Words from each word to the end of its text, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))


def slices(batches: Iterable[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``slice_bytes`` of text, to bound the memory of array passes."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64) + 16
        ends, at = np.cumsum(sizes), 0
        while at < len(sizes):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + slice_bytes, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each text; nulls are empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, word_bytes: np.ndarray = SPACED, fold: np.ndarray | None = None) -> Words:
    """Splits texts into runs of ``word_bytes`` and hashes each, after mapping bytes by ``fold``."""
    data, offsets = text_bytes(column)
    if fold is not None:
        data = fold[data]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:][offsets[1:] > 0] - 1
    ends[edges] = inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.take(_BYTE_VALUES, data, out=sums[1:], mode="clip")
    sums[1:] *= _powers(_BASE, len(data) + 1)[: len(data)]
    np.cumsum(sums, out=sums)
    hashes = mix((sums[end] - sums[start]) * _powers(_INVERSE, len(data) + 1)[start])
    return Words(hashes, np.searchsorted(start, offsets), start, end, data)


def windows(hashes: np.ndarray, n: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """Hash of the ``n`` words from each word on; the last ``n - 1`` wrap and mean nothing."""
    out, have, step = np.zeros_like(hashes), 0, hashes
    width, factor = 1, base % 2**64
    while n:
        if n & 1:
            out = out * np.uint64(factor) + np.roll(step, -have) if have else step.copy()
            have += width
        n >>= 1
        if n:
            step = step * np.uint64(factor) + np.roll(step, -width)
            width, factor = 2 * width, factor * factor % 2**64
    return mix(out)


def join_words(words: Words, keep: np.ndarray | None = None) -> pa.Array:
    """Per text its words, or those to ``keep``, joined by single spaces."""
    chosen = np.arange(len(words.hashes)) if keep is None else np.flatnonzero(keep)
    size = words.end[chosen] - words.start[chosen] + 1
    at = np.append(0, np.cumsum(size))
    out = words.data[np.minimum(np.arange(at[-1]) + np.repeat(words.start[chosen] - at[:-1], size), max(len(words.data) - 1, 0))]
    out[at[1:] - 1] = 32
    edges = at[np.searchsorted(chosen, words.first)]
    last = edges[1:][edges[1:] > edges[:-1]] - 1  # no space after the last word of a text
    offsets = edges - np.searchsorted(last, edges)
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.delete(out, last))]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers).cast(pa.string())
