"""Deals documents into shards of nearly equal bytes, keeping equal texts together.

Longest-processing-time scheduling: groups go, largest first, to the shard
with the fewest bytes so far, kept in a heap.  Groups of one size are
interchangeable, so the scheduler sees how many groups there are of each size,
and says how many of them each shard takes.  The sizes of n different groups add
up to n * n / 2 at least: 100 TB can't hold more than 14 million different ones.

Cases: a null text has no bytes and counts as equal to an empty one.  Repeated
rows are equal texts and share a shard, however many they are.  A very long text is a group like
any other; one larger than a shard leaves the shards uneven.  Extra columns are
ignored, whatever their names.  An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.numbering import number_within
from shelfprice.llm.scratch import Scratch


def _sure(loads: list[int], size: int, times: int) -> list[int]:
    """How many of ``times`` groups of one size each shard is sure to take, for loads in rising order.

    If groups could be cut, the least-loaded shards would fill up to one common
    level; whatever fits below it whole is taken.  Fewer groups than shards are left over.
    """
    total, level = 0, 0
    for k, load in enumerate(loads):
        if k and load >= level:
            break
        total += load
        level = (times * size + total) // (k + 1)
    return [max(0, level - load) // size for load in loads]


def schedule(counts: dict[int, int], shards: int) -> dict[int, dict[int, int]]:
    """For each group size, how many of its ``counts`` groups go to which shard.

    The result is that of placing one group after another, largest first, each on the
    least-loaded shard; ties go by shard number.
    """
    heap = [(0, s) for s in range(shards)]
    out: dict[int, dict[int, int]] = {}
    for size in sorted(counts, reverse=True):
        taken, left = {}, counts[size]
        if left > shards:
            heap.sort()
            for k, n in enumerate(_sure([load for load, _ in heap], size, left)):
                if n:
                    load, shard = heap[k]
                    heap[k], taken[shard] = (load + n * size, shard), n
                    left -= n
            heapq.heapify(heap)
        for _ in range(left):
            load, shard = heap[0]
            heapq.heapreplace(heap, (load + size, shard))
            taken[shard] = taken.get(shard, 0) + 1
        out[size] = taken
    return out


def _place_groups(groups: DataFrame, shards: int) -> DataFrame:
    """Shard of every group, from a written table of groups and their bytes."""
    sizes = groups.groupBy("bytes").count().toArrow().to_pydict()
    plan = schedule(dict(zip(sizes["bytes"], sizes["count"])), shards)
    runs = pa.table(
        {"bytes": pa.array(plan, pa.int64()), "shards": pa.array([list(t) for t in plan.values()], pa.list_(pa.int32())),
         "times": pa.array([list(t.values()) for t in plan.values()], pa.list_(pa.int64()))})
    runs = groups.sparkSession.createDataFrame(runs)
    # Groups of one size are numbered; the first ones go to the first shard of its list, and so on.
    upto = F.transform("times", lambda _, i: F.aggregate(F.slice("times", F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, n: a + n))
    numbered = number_within(groups, "bytes", ["group"], "number").join(runs.withColumn("upto", upto), "bytes")
    return numbered.select("group", F.get("shards", F.size(F.filter("upto", lambda n: n <= F.col("number")))).alias("shard"))


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Per document its size in bytes (8 more than its text), a checksum, its shard and its place there."""
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = scratch.save(docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.md5(text).alias("group")), "rows")
    groups = scratch.save(rows.groupBy("group").agg(F.sum("size").alias("bytes")), "groups")
    placed = scratch.save(_place_groups(groups, shards), "placed-groups")
    rows = scratch.save(rows.join(placed, "group").select("doc_id", "size", "text_crc32", "shard"), "placed")
    return number_within(rows, "shard", ["doc_id", "text_crc32", "size"], "slot")


def shard_report(spark, folder: str) -> DataFrame:
    """The stored documents dealt into 24 shards of nearly equal bytes."""
    rows = assign_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
