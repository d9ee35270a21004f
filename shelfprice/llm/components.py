"""Connected components, in arrays inside a task and over tables across tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.scratch import Scratch


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` items the smallest item that links lead to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        before = root.copy()
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        while not np.array_equal(root, up := root[root]):
            root = up
        if np.array_equal(root, before):
            return root


def joined(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Roots after more links."""
    own = np.arange(len(root))
    return roots(len(root), np.concatenate([left, own]), np.concatenate([right, root]))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rows sorted by ``keys`` in tables that never cut a group, with the number of each row's group there."""
    rest: list[pa.RecordBatch] = []

    def group_numbers(table: pa.Table) -> np.ndarray:
        change = np.zeros(len(table), bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change[1:] |= values[1:] != values[:-1]
        return np.cumsum(change)

    for batch in batches:
        if not len(batch):
            continue
        last = [batch.column(k)[len(batch) - 1] for k in keys]
        if rest and all(rest[0].column(k)[0] == x for k, x in zip(keys, last)):
            rest.append(batch)  # still the same group: it is joined up once, when it ends
            continue
        table = pa.Table.from_batches([*rest, batch]).combine_chunks()
        numbers = group_numbers(table)
        cut = int(np.searchsorted(numbers, numbers[-1]))
        if cut:
            yield table.slice(0, cut), numbers[:cut]
        rest = table.slice(cut).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest).combine_chunks()
        yield table, group_numbers(table)


def connect(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Component of every node of ``edges`` (a, b), as rows (node, root) with the smallest node as root.

    Each round hangs every node's neighbours on the smallest node around it, first
    the larger ones, then the smaller ones, until all components are stars.
    Nodes with very many neighbours are pre-aggregated, and joined to a written
    table so that their rows can be split over tasks.
    """

    def hang(edges: DataFrame, step: str, larger: bool) -> DataFrame:
        around = edges.union(edges.select("b", "a")) if larger else edges
        least = scratch.save(around.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), f"{step}-least")
        moved = around.join(least, "a").select("a", "b", "least")
        if larger:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = moved.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e")).select("e.a", "e.b")
        return scratch.save(moved.where("a > b").distinct(), step)

    def state(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    edges = scratch.save(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), f"{name}-0")
    before, k = state(edges), 0
    while before[0]:
        k += 1
        edges = hang(hang(edges, f"{name}-{k}-larger", True), f"{name}-{k}", False)
        if before == (now := state(edges)):
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(edges.select("b", "b").distinct())
