"""Groups documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Documents with the same words are one text.  Each text gets a MinHash
   signature, whose bands bring similar texts together in buckets.
2. Inside a bucket the pairs are compared a few signature values at a time.  As
   soon as the posterior probability that a pair reaches the threshold falls
   below ``tolerance``, the pair is dropped.  What a bucket hands on is not its
   pairs but which texts hang together, so its output grows with its members.
3. Texts that hang together are verified with their whole shingle sets, which
   gives the true links, their number for each text, and the final groups.

Large buckets and groups are dealt into blocks, and each task compares two
blocks, so no group has to fit in one task and no pair is left out.  With
the default bands a pair at exactly 0.8 is missed with a probability of 3e-6.

Cases: a text of fewer than five words, but not none, has one shingle, all its
words.  A text without words, or null, is like no other.  Repeated rows are
exact copies.  The group of a document is its smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.components import connect, joined, whole_groups
from shelfprice.llm.scratch import Scratch
from shelfprice.llm.words import Words, mix, slices, windows, words_of

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-6
BANDS, BAND_ROWS = 24, 4
STEP = 16
BUCKET_BLOCK = 2000
GROUP_BLOCK_SHINGLES = 1_000_000
PAIRS_AT_ONCE = 1 << 20
_HASHES = BANDS * BAND_ROWS
_FACTORS, _SHIFTS = np.random.default_rng(5).integers(1, 2**32, (2, _HASHES), dtype=np.uint32)
_FACTORS |= np.uint32(1)


def shingles_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts one after the other, and where each text begins."""
    counts = words.counts
    n = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    first = np.append(0, np.cumsum(n))
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], n)
    out = windows(words.hashes, SHINGLE)[at]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        if len(short):
            out[first[short]] = windows(words.hashes, size)[words.first[short]]
    return out, first


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """MinHash values of each text, which must all have a shingle."""
    out = np.empty((len(first) - 1, _HASHES), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(_HASHES):
        out[:, k] = np.minimum.reduceat(short * _FACTORS[k] + _SHIFTS[k], first[:-1])
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 1 << 19):
        words = words_of(part.column("text"))
        full = np.flatnonzero(words.counts)
        digest = np.zeros((2, len(part)), np.int64)
        signed: list[bytes | None] = [None] * len(part)
        last: list[bytes | None] = [None] * len(part)
        if len(full):
            place = (np.arange(len(words.hashes)) - np.repeat(words.first[:-1], words.counts)).astype(np.uint64)
            for k in (0, 1):
                digest[k, full] = np.add.reduceat(mix(words.hashes + mix(place + np.uint64(k << 40))), words.first[full]).view(np.int64)
            shingles, first = shingles_of(words)
            for t, row in zip(full, signatures(shingles, np.append(first[full], first[-1]))):
                signed[t], last[t] = row.tobytes(), row.astype(np.uint8).tobytes()
        arrays = [part.column("doc_id"), part.column("row_key"), pa.array(digest[0]), pa.array(digest[1]), pa.array(signed, pa.binary()), pa.array(last, pa.binary())]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "row_key", "d1", "d2", "signature", "values"])


def _band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(len(batch), BANDS, BAND_ROWS).astype(np.uint64)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (len(batch), 1))
            for r in range(BAND_ROWS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, r])
            yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(np.repeat(np.asarray(batch.column("node")), BANDS))], ["key", "node"])


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """By number of values compared: matches below which a pair is dropped.

    After m of n equal values and a flat prior, the similarity reaches t with the
    probability that at most m of n + 1 trials succeed at chance t.  Only a byte
    of each value is compared, which raises the chance of equality a little.
    """
    t = threshold + (1 - threshold) / 256
    out = np.zeros(_HASHES + 1, np.int64)
    for n in range(STEP, _HASHES + 1, STEP):
        chance = np.cumsum([comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m) for m in range(n + 1)])
        out[n] = int(np.searchsorted(chance, tolerance))
    return out


def pairs_within(group: np.ndarray, side: np.ndarray, crossed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of the same group, or where it is ``crossed`` those of different sides, a bounded number at a time."""
    left, right, held = [], [], 0
    for gap in range(1, len(group)):
        at = np.flatnonzero(group[:-gap] == group[gap:])
        if not len(at):
            break
        at = at[(side[at] != side[at + gap]) | ~crossed[at]]
        left.append(at)
        right.append(at + gap)
        held += len(at)
        if held >= PAIRS_AT_ONCE:
            yield np.concatenate(left), np.concatenate(right)
            left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def _sides(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table.column("side").to_numpy(), table.column("low").to_numpy() != table.column("high").to_numpy()


def _compare(least: np.ndarray):
    """Drops pairs of a bucket step by step and tells which of its texts hang together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["key", "low", "high"]):
            node = table.column("node").to_numpy()
            values = np.frombuffer(b"".join(table.column("values").to_pylist()), np.uint8).reshape(len(node), _HASHES)
            root = np.arange(len(node))
            for left, right in pairs_within(group, *_sides(table)):
                same = np.zeros(len(left), np.int64)
                for n in range(STEP, _HASHES + 1, STEP):
                    same += (values[left, n - STEP : n] == values[right, n - STEP : n]).sum(1)
                    alive = same >= least[n]
                    left, right, same = left[alive], right[alive], same[alive]
                root = joined(root, left, right)
            linked = np.flatnonzero(root != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]])], ["a", "b"])

    return run


def _blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Deals each group's nodes into ``blocks`` blocks and repeats a row for each pair of blocks it takes part in."""
    own = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    rows = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(blocks).cast("int") - 1)))
    rows = rows.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).withColumn("side", (F.col("own") > F.col("low")).cast("int"))
    return rows.drop("own", "other", blocks).repartition(group, "low", "high").sortWithinPartitions(group, "low", "high")


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text"):
        shingles, first = shingles_of(words_of(part.column("text")))
        sets = [np.unique(shingles[first[t] : first[t + 1]]) for t in range(len(part))]
        kept = ["group", "node", "copies"]
        yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array([len(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], [*kept, "size", "shingles"])


def exact_links(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray, crossed: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of the same group whose shingle sets reach the threshold, a bounded number at a time.

    Common shingles are counted through lists of the rows that hold each shingle.
    """
    size = np.array([len(s) for s in sets])
    ends = np.append(0, np.cumsum(size))
    edge = np.searchsorted(group, np.arange(group[-1] + 2))
    left, right, held = [], [], 0
    for low, high in zip(edge[:-1].tolist(), edge[1:].tolist()):
        _, word = np.unique(np.concatenate(sets[low:high]), return_inverse=True)
        n, at = high - low, ends[low : high + 1] - ends[low]
        holders = np.repeat(np.arange(n), size[low:high])[np.argsort(word, kind="stable")]
        start = np.append(0, np.cumsum(np.bincount(word)))
        for i in range(n - 1):
            words = word[at[i] : at[i + 1]]
            length = start[words + 1] - start[words]
            common = np.bincount(holders[np.arange(length.sum()) + np.repeat(start[words] - (np.cumsum(length) - length), length)], minlength=n)
            near = common >= threshold * (size[low + i] + size[low:high] - common) - 1e-9
            near[: i + 1] = False
            if crossed[low]:
                near &= side[low:high] != side[low + i]
            j = np.flatnonzero(near)
            left.append(np.full(len(j), low + i))
            right.append(low + j)
            held += len(j)
            if held >= PAIRS_AT_ONCE:
                yield np.concatenate(left), np.concatenate(right)
                left, right, held = [], [], 0
    if held:
        yield np.concatenate(left), np.concatenate(right)


def _verify(threshold: float):
    """True links of a group, as rows (a, b, links): how texts hang together, and how many documents each is linked to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, group in whole_groups(batches, ["group", "low", "high"]):
            node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for left, right in exact_links(sets, group, *_sides(table), threshold):
                np.add.at(links, left, copies[right])
                np.add.at(links, right, copies[left])
                root = joined(root, left, right)
            linked = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[root[linked]]), pa.array(links[linked])], ["a", "b", "links"])

    return run


def find_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> DataFrame:
    """Per document: ``group_id`` (smallest id in its group) and ``n_links`` (other documents as similar).

    ``row_key`` is ``xxhash64(doc_id, text)``, which tells rows with the same id
    apart; ``group_key`` names the group where ids are null or repeated.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    doc_id = docs.schema["doc_id"].dataType.simpleString()
    rows = scratch.save(keyed.mapInArrow(_sign, f"doc_id {doc_id}, row_key long, d1 long, d2 long, signature binary, values binary"), "rows")
    # One text for each digest, named by the key of its first document.
    first = F.min(F.struct("doc_id", "row_key", "signature", "values")).alias("x")
    texts = rows.where("signature is not null").groupBy("d1", "d2").agg(first, F.count("*").alias("copies"))
    texts = scratch.save(texts.selectExpr("d1", "d2", "copies", "x.doc_id as first_id", "x.row_key as node", "x.signature", "x.values"), "texts")

    buckets = scratch.save(texts.select("signature", "node").mapInArrow(_band, "key long, node long"), "buckets")
    shared = buckets.groupBy("key").count().where("count > 1").select("key", F.ceil(F.col("count") / BUCKET_BLOCK).alias("blocks"))
    members = buckets.join(scratch.save(shared, "shared"), "key").join(texts.select("node", "values"), "node")
    near = _blocks(members, "key", "blocks").mapInArrow(_compare(least_matches(threshold, tolerance)), "a long, b long")
    likely = scratch.save(connect(near, scratch, "likely").withColumnRenamed("root", "group"), "groups")

    members = likely.join(texts.select("node", "copies"), "node")
    sets = keyed.join(members, F.col("row_key") == F.col("node")).dropDuplicates(["node"]).select("group", "node", "copies", "text")
    sets = scratch.save(sets.mapInArrow(_shingle_sets, "group long, node long, copies long, size long, shingles binary"), "sets")
    sizes = sets.groupBy("group").agg(F.ceil(F.greatest(F.sum("size") / GROUP_BLOCK_SHINGLES, F.count("*") / BUCKET_BLOCK)).alias("blocks"))
    sets = sets.drop("size").join(scratch.save(sizes, "sizes"), "group")
    links = scratch.save(_blocks(sets, "group", "blocks").mapInArrow(_verify(threshold), "a long, b long, links long"), "links")

    groups = scratch.save(connect(links.select("a", "b"), scratch, "true").join(texts.select("node", "first_id"), "node"), "named")
    ids = groups.groupBy("root").agg(F.min("first_id").alias("group_id"))
    counts = links.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = groups.join(ids, "root").join(counts, "node").select("node", "root", "group_id", "links")
    texts = texts.select("d1", "d2", "node", "first_id", "copies").join(groups, "node", "left")
    texts = scratch.save(texts.selectExpr("d1", "d2", "coalesce(root, node) as group_key", "if(root is null, first_id, group_id) as group_id", "copies - 1 + coalesce(links, 0) as n_links"), "answers")
    found = rows.select("doc_id", "row_key", "d1", "d2", F.col("signature").isNotNull().alias("full")).join(texts, ["d1", "d2"], "left")
    return found.selectExpr("doc_id", "if(full, group_id, doc_id) as group_id", "if(full, n_links, 0L) as n_links", "row_key", "if(full, group_key, row_key) as group_key")


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One document of each group, all columns as they are: the one with the smallest id, once if its row is repeated."""
    found = find_near_duplicates(docs, threshold).groupBy("group_key").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
    kept = Scratch(docs.sparkSession, "one-of-each").save(found.select("first.row_key"), "kept")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def near_duplicate_report(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the stored documents."""
    return find_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "group_id", "n_links")
