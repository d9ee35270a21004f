"""Groups documents whose SimHash fingerprints differ in at most two of 64 bits.

A fingerprint bit is set if more than half of the hashes of a text's three-word
shingles, repeats included, have it.  Documents with the same fingerprint are one
node from then on.

1. The Hamming distances of every fingerprint to sixteen reference fingerprints
   are computed once.  By the triangle inequality two fingerprints can't be
   closer than the largest difference between their distances to the same reference.
2. Fingerprints meet where they agree on six of their eight bytes, which two that
   differ in at most two bits always do.  At most 65,536 different fingerprints can
   agree on the same six bytes, however many documents are alike.
3. Those that meet are swept in the order of their first distance; pairs are
   discarded by the largest difference of distances, and the others are verified bit by bit.
   What is handed on is how fingerprints hang together, not the pairs.

Cases: capital A-Z count as small letters.  A text of one or two words has one
shingle, all its words; a text without words, or null, has fingerprint zero and is
grouped like any other.  Repeated rows are copies.  The group is the smallest
``doc_id`` in it; rows without ``doc_id`` are grouped but never name a group.
Columns other than ``doc_id`` and ``text`` are not read.  A task holds one text of any length at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.components import connect, joined, whole_groups
from shelfprice.llm.scratch import Scratch
from shelfprice.llm.words import LOWER, join_words, slices, words_of

SHINGLE = 3
SEED = 42
MOST_BITS = 2
BYTES = 8
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
PAIRS_AT_ONCE = 1 << 20


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each shingle of texts one after the other, and where each text begins."""
    words = words_of(column, fold=LOWER)
    n = np.where(words.counts >= SHINGLE, words.counts - SHINGLE + 1, np.minimum(words.counts, 1))
    first = np.append(0, np.cumsum(n))
    texts = join_words(words)
    size = words.end - words.start
    # Where words begin in the joined texts: one space follows each but the last of a text.
    before = np.cumsum(words.counts > 0) - 1
    ends = np.cumsum(size + 1) - 1 - before[words.text_of()]
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    last = np.minimum(at + SHINGLE, np.repeat(words.first[1:], n)) - 1
    data = texts.buffers()[2].to_pybytes() if len(at) else b""
    spans = zip((ends - size)[at].tolist(), ends[last].tolist())
    return np.fromiter((xxhash.xxh64_intdigest(data[a:b], SEED) for a, b in spans), np.uint64, len(at)), first


def fingerprints_of(column: pa.Array) -> np.ndarray:
    hashes, first = shingle_hashes(column)
    counts, out = np.diff(first), np.zeros(len(first) - 1, np.uint64)
    full = np.flatnonzero(counts)
    for bit in range(64 if len(full) else 0):
        ones = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), first[full])
        out[full] |= (2 * ones > counts[full].astype(np.uint64)).astype(np.uint64) << np.uint64(bit)
    return out


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(fingerprints_of(part.column("text")).view(np.int64))], ["doc_id", "bits"])


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint ``bits``, as a signed number."""
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(_fingerprint, f"doc_id {doc_id}, bits long")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = np.asarray(batch.column("bits")).view(np.uint64)
        far = np.bitwise_count(bits[:, None] ^ REFERENCES)
        yield pa.RecordBatch.from_arrays([batch.column("bits"), pa.array(far[:, 0].astype(np.int32)), pa.array([row.tobytes() for row in far], pa.binary())], ["bits", "far", "distances"])


def _meetings(measured: DataFrame) -> DataFrame:
    """A row for each choice of bytes that two linked fingerprints may agree on."""
    masks = [sum(255 << 8 * b for b in kept) for kept in combinations(range(BYTES), BYTES - MOST_BITS)]
    signed = [m - 2**64 if m >> 63 else m for m in masks]
    keys = F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "key")
    return measured.select(keys, "bits", "far", "distances")


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within groups that agree on a choice of bytes, each sorted by the distance to the first reference."""
    for table, group in whole_groups(batches, ["choice", "key"]):
        bits, far = table.column("bits").to_numpy(), table.column("far").to_numpy()
        distances = np.frombuffer(b"".join(table.column("distances").to_pylist()), np.int8).reshape(len(bits), -1)
        root, at, gap = np.arange(len(bits)), np.arange(len(bits)), 1
        while len(at := at[at < len(bits) - gap]):
            at = at[(group[at] == group[at + gap]) & (far[at + gap] - far[at] <= MOST_BITS)]
            for some in np.array_split(at, len(at) // PAIRS_AT_ONCE + 1):
                near = some[np.abs(distances[some] - distances[some + gap]).max(1, initial=0) <= MOST_BITS]
                near = near[np.bitwise_count((bits[near] ^ bits[near + gap]).view(np.uint64)) <= MOST_BITS]
                if len(near):
                    root = joined(root, near, near + gap)
            gap += 1
        linked = np.flatnonzero(root != np.arange(len(bits)))
        yield pa.RecordBatch.from_arrays([pa.array(bits[linked]), pa.array(bits[root[linked]])], ["a", "b"])


def group_by_fingerprint(docs: DataFrame) -> DataFrame:
    """Per document its ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id that links lead to."""
    scratch = Scratch(docs.sparkSession, "fingerprints")
    rows = scratch.save(fingerprint_documents(docs), "rows")
    known = scratch.save(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "known")
    measured = scratch.save(known.select("bits").mapInArrow(_measure, "bits long, far int, distances binary"), "distances")
    met = _meetings(measured).repartition("choice", "key").sortWithinPartitions("choice", "key", "far")
    links = met.mapInArrow(_link, "a long, b long")
    groups = scratch.save(connect(links, scratch, "links").join(known, F.col("node") == F.col("bits")).select("bits", "root", "first_id"), "groups")
    ids = groups.groupBy("root").agg(F.min("first_id").alias("least_id"))
    of_bits = known.join(groups.join(ids, "root").select("bits", "least_id"), "bits", "left")
    of_bits = scratch.save(of_bits.select("bits", F.coalesce("least_id", "first_id").alias("component_id")), "answers")
    return rows.join(of_bits, "bits").select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def fingerprint_report(spark, folder: str) -> DataFrame:
    """Groups of stored documents with nearly the same fingerprint."""
    return group_by_fingerprint(spark.read.parquet(f"{folder}/documents.parquet"))
