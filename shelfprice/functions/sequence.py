"""Previous and next rows within a key, in ORD, without one task per key.

A plain ``Window.partitionBy(key).orderBy(ORD)`` sends every row of a key to
one task, so a single hot product (a featured tile on every page) becomes one
task holding a large share of all rows.  This scan splits each key by the UTC
day of ``observed_at``, the first field of ORD:

1. a window over the rows of one key and day finds neighbours inside the day;
2. a summary with the first row, the last row and the row count of each key
   and day, combined before its shuffle, carries neighbours across days.

Both steps deal rows by one struct of key and day, which also matches NULL keys, so
the rows themselves are shuffled once.  The plan is the same at every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.order import ORD


def with_neighbors(
    df: DataFrame,
    key: str | list[str],
    prev_cols: list[str] = (),
    next_cols: list[str] = (),
    rank: bool = False,
    order: list[str] = ORD,
) -> DataFrame:
    """Adds neighbour columns within ``key`` in ORD.

    ``_has_prev`` and ``_prev_<c>`` for ``prev_cols``; ``_has_next`` and
    ``_next_<c>`` for ``next_cols``; ``_seq`` (1-based position in ORD) when
    ``rank``.  ``df`` must hold the ORD columns, or those of another ``order``
    that starts with a timestamp.
    """
    keys = [key] if isinstance(key, str) else list(key)
    packed = [*order, *[c for c in dict.fromkeys([*prev_cols, *next_cols]) if c not in order]]
    others = [c for c in df.columns if c not in keys and c not in packed]
    day = F.date_trunc("day", order[0]).alias("_day")
    of = lambda row, cols: F.struct(*[row[c].alias(c) for c in cols or order[:1]])

    # Only the picked columns of a day's first and last row go on to the days beside it.
    days = df.select(*keys, day, F.struct(*packed).alias("_row")).groupBy(*keys, "_day").agg(
        of(F.max("_row"), prev_cols).alias("_last"), of(F.min("_row"), next_cols).alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    by_day = Window.partitionBy(*keys).orderBy("_day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumns(
        {
            "_day_prev": F.lag("_last").over(by_day),
            "_day_next": F.lead("_first").over(by_day),
            "_before": F.coalesce(F.sum("_n").over(earlier), F.lit(0)),
        }
    ).select(F.struct(*keys, "_day").alias("_cell"), "_day_prev", "_day_next", "_before")

    row = F.col("_row")
    own = Window.partitionBy("_cell").orderBy("_row")  # structs compare field by field, NULLs first
    rows = df.select(F.struct(*keys, day).alias("_cell"), F.struct(*packed).alias("_row"), *others).withColumns(
        {
            "_prev": F.lag(of(row, prev_cols)).over(own),
            "_next": F.lead(of(row, next_cols)).over(own),
            "_place": F.row_number().over(own),
        }
    )
    prev, following = F.coalesce("_prev", "_day_prev"), F.coalesce("_next", "_day_next")
    added = []
    if prev_cols:
        added += [prev.isNotNull().alias("_has_prev"), *[prev[c].alias(f"_prev_{c}") for c in prev_cols]]
    if next_cols:
        added += [following.isNotNull().alias("_has_next"), *[following[c].alias(f"_next_{c}") for c in next_cols]]
    if rank:
        added.append((F.col("_before") + F.col("_place")).cast("int").alias("_seq"))
    own_cols = [F.col("_cell")[c].alias(c) if c in keys else row[c].alias(c) if c in packed else F.col(c) for c in df.columns]
    return rows.join(days, "_cell").select(*own_cols, *added)


def with_previous(df: DataFrame, key: str | list[str], cols: list[str], order: list[str] = ORD) -> DataFrame:
    """Adds ``_has_prev`` and ``_prev_<c>``: the previous row of the key in ``order``."""
    return with_neighbors(df, key, prev_cols=cols, order=order)


def with_running_count(ranked: DataFrame, key: str, flag: Column, name: str) -> DataFrame:
    """Adds how many rows of the key, up to and including this one, have ``flag`` set.

    ``ranked`` comes from ``with_neighbors`` with ``rank``; keys are split by day as there.
    """
    rows = ranked.withColumns({"_flag": flag.cast("int"), "_day": F.date_trunc("day", "observed_at")})
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "_day").agg(F.sum("_flag").alias("_flags")).select(
        key, "_day", F.coalesce(F.sum("_flags").over(earlier), F.lit(0)).alias("_flags_before")
    )
    own = Window.partitionBy(key, "_day").orderBy("_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_flags", F.sum("_flag").over(own)).join(days, [key, "_day"])
    return rows.select(*ranked.columns, (F.col("_flags_before") + F.col("_flags")).cast("int").alias(name))
