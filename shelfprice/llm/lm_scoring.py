"""Scores documents with a stupid-backoff n-gram model of the whole corpus.

Each word counts as log10 of n-gram count over context count, for the longest
n-gram ending there that the corpus holds ``min_count`` times or more; each step
to a shorter one multiplies by 0.4.  A word that is rare itself counts as one
occurrence.  A document's score is the sum over its words.

Texts are dealt by hash into chunks.  A chunk sends each of its distinct n-grams
once, with its count, to the partition of the count table that the n-gram's hash
names, and the table sends the corpus-wide counts back.  Words and pairs come
first; longer n-grams are only looked up where all shorter ones in them repeat.  So a very common word
pair costs one entry for each chunk, not one for each time it is used.

Cases: a null text, or one without words, has score 0 and no mean.  Repeated rows
are counted and scored each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.words import Words, slices, windows, words_of

CHUNK_BYTES = 1 << 23
BACKOFF = 0.4
MIN_COUNT = 2


def _packed(values: np.ndarray) -> bytes:
    """64-bit values as the first bytes of all, then the second ones and so on: small values leave long runs of zeros."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(raw: bytes) -> np.ndarray:
    planes = pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


def _packed_steps(values: np.ndarray) -> bytes:
    """Sorted values, of which only the steps are kept."""
    return _packed(np.diff(values, prepend=np.zeros(1, values.dtype)))


def _counts(raw: bytes) -> np.ndarray:
    return _unpacked(raw).astype(np.int64)


def _grams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``n`` words that end at each word, and whether its text has so many."""
    back = np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)
    return np.roll(windows(words.hashes, n), n - 1), back >= n - 1


def _known_counts(words: Words, answers: pa.Table, upto: int, min_count: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For n = 1 to ``upto``: n-gram hashes, which of them are looked up, and their counts as far as ``answers`` has them.

    From three words on, an n-gram is only looked up if both shorter ones in it
    occur ``min_count`` times, without which it can't either.
    """
    found: dict[int, list[tuple[int, bytes]]] = {}
    for n, part, raw in zip(*(answers.column(c).to_pylist() for c in ("n", "part", "counts"))):
        found.setdefault(n, []).append((part, raw))
    counts = np.zeros(len(words.hashes), np.int64)
    for n in range(1, upto + 1):
        grams, asked = _grams(words, n)
        if n > 2:
            asked &= (counts >= min_count) & (np.roll(counts, 1) >= min_count)
        counts = np.zeros(len(grams), np.int64)
        if n in found:
            _, which = np.unique(grams[asked], return_inverse=True)
            counts[asked] = np.concatenate([_counts(raw) for _, raw in sorted(found[n])])[which]
        yield grams, asked, counts


_REQUEST = pa.schema([("n", pa.int32()), ("part", pa.int32()), ("chunk", pa.int32()), ("grams", pa.binary()), ("counts", pa.binary())])


def _count_chunk(lengths: range, parts: int, min_count: int):
    """Distinct n-grams of a chunk with their counts, cut by ranges of the hash."""

    def run(key: tuple, docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(docs.column("text").combine_chunks())
        rows: list[tuple] = []
        if 1 in lengths:  # the words themselves are counted under n = 0, as an n-gram of hash 0
            rows.append((0, 0, key[0].as_py(), _packed_steps(np.zeros(1, np.uint64)), _packed(np.array([len(words.hashes)]))))
        for n, (grams, asked, _) in enumerate(_known_counts(words, answers, lengths[-1], min_count), 1):
            if n in lengths:
                unique, counts = np.unique(grams[asked], return_counts=True)
                edges = np.searchsorted(unique, np.array([k * (2**64 // parts) for k in range(1, parts)], np.uint64))
                for part, (a, b) in enumerate(zip([0, *edges], [*edges, len(unique)])):
                    if b > a:
                        rows.append((n, part, key[0].as_py(), _packed_steps(unique[a:b]), _packed(counts[a:b])))
        return pa.Table.from_pylist([dict(zip(_REQUEST.names, r)) for r in rows], _REQUEST)

    return run


def _count_corpus(table: pa.Table) -> pa.Table:
    """Adds up the counts of one partition of the table and answers every chunk for its n-grams, in their order."""
    grams = [np.cumsum(_unpacked(x), dtype=np.uint64) for x in table.column("grams").to_pylist()]
    counts = np.concatenate([_counts(x) for x in table.column("counts").to_pylist()])
    unique, which = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(which, counts, len(unique)).astype(np.int64)[which]
    ends = np.cumsum([len(g) for g in grams])
    answers = [_packed(x) for x in np.split(total, ends[:-1])]
    return pa.table({"n": table.column("n"), "part": table.column("part"), "chunk": table.column("chunk"), "counts": pa.array(answers, pa.binary())})


def _score_chunk(order: int, min_count: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        words = words_of(docs.column("text").combine_chunks())
        total = max([_counts(raw)[0] for n, raw in zip(answers.column("n").to_pylist(), answers.column("counts").to_pylist()) if n == 0], default=1) or 1
        score = np.full(len(words.hashes), -np.log10(total))
        longest, used = np.ones(len(words.hashes), np.int64), np.ones(len(words.hashes), np.int64)
        context = np.full(len(words.hashes), total)
        for n, (_, _, counts) in enumerate(_known_counts(words, answers, order, min_count), 1):
            longest[_grams(words, n)[1]] = n
            seen = counts >= min_count
            score[seen] = np.log10(counts[seen] / context[seen])
            used[seen] = n
            context = np.roll(counts, 1)
        score += (longest - used) * np.log10(BACKOFF)
        sums = np.diff(np.append(0, np.cumsum(score))[words.first])
        n_words = words.counts
        mean = np.divide(sums, n_words, out=np.zeros(len(sums)), where=n_words > 0)
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": pa.array(n_words.astype(np.int64)), "score": pa.array(np.where(n_words > 0, sums, 0.0)), "mean_score": pa.array(mean, mask=n_words == 0)})

    return run


def score_documents(docs: DataFrame, order: int = 3, min_count: int = MIN_COUNT) -> DataFrame:
    """Per document its words, the sum of their log10 scores, and the mean."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    chunks = parts = size // CHUNK_BYTES + 1
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int").alias("chunk")
    dealt = docs.select("doc_id", "text", chunk).groupBy("chunk")
    answers = docs.sparkSession.createDataFrame([], "n int, part int, chunk int, counts binary")
    for lengths in [range(1, min(order, 2) + 1), *(range(n, n + 1) for n in range(3, order + 1))]:
        counts = dealt.cogroup(answers.groupBy("chunk")).applyInArrow(_count_chunk(lengths, parts, min_count), "n int, part int, chunk int, grams binary, counts binary")
        answers = answers.union(counts.groupBy("n", "part").applyInArrow(_count_corpus, "n int, part int, chunk int, counts binary"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(answers.groupBy("chunk")).applyInArrow(_score_chunk(order, min_count), f"doc_id {doc_id}, n_words long, score double, mean_score double")


def lm_score_report(spark, folder: str) -> DataFrame:
    """Trigram scores of the stored documents."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"))
