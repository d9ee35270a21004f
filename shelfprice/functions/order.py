"""Row order within a product and the latest-row pick.

Within a product, rows are ordered by ORD: observed_at, run_id, page_id,
position, then price, then sale_price, NULLs first.  "Latest" and
"previous" always refer to this order, which makes every pick deterministic
even when two rows share a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORD = ["observed_at", "run_id", "page_id", "position", "price", "sale_price"]


def ord_asc() -> list[Column]:
    """Sort expressions for ORD ascending, NULLs first."""
    return [F.col(c).asc_nulls_first() for c in ORD]


def ord_desc() -> list[Column]:
    """Sort expressions for ORD descending (latest first), NULLs last."""
    return [F.col(c).desc_nulls_last() for c in ORD]


def ord_key() -> Column:
    """ORD as one comparable struct; struct comparison puts NULL fields first."""
    return F.struct(*[F.col(c) for c in ORD])


def last_in_ord(df: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """One row per key: the values of ``cols`` from the key's last row in ORD.

    Planned as a partial plus final aggregation of one struct per key, so a
    product with a huge number of rows is combined map-side before the
    shuffle and never lands whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    extra = [c for c in cols if c not in ORD and c not in keys]
    packed = F.struct(*[F.col(c) for c in ORD], *[F.col(c) for c in extra])
    picked = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return picked.select(*keys, *[F.col("_last")[c].alias(c) for c in cols if c not in keys])


def window_by(key: str | list[str]) -> Window:
    keys = [key] if isinstance(key, str) else list(key)
    return Window.partitionBy(*keys).orderBy(*ord_asc())
