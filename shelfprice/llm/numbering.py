"""Gapless numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 50_000


def number_within(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """Adds ``name``: 0, 1, 2 ... within each value of ``group``.

    Each group is dealt by hash into parts of about PART_ROWS rows.  Rows are
    numbered inside a part, from the sum of the parts before it.  ``rows`` is
    read three times, so pass a written table.  Numbers follow no order across
    parts; equal rows may swap theirs.
    """
    parts = max(32, rows.count() // PART_ROWS)
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(group, "_part").count().select(group, "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_from"))
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order)) - 1
    return rows.withColumn("_own", own).join(offsets, [group, "_part"]).withColumn(name, F.col("_from") + F.col("_own")).drop("_part", "_from", "_own")
