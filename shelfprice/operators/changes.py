"""Change capture: which observations the change-only price log stores.

A price row is stored when it is its product's first row ever, or when its
(price, sale_price) differs from the product's previous row in ORD among the
stored rows and all observations, NULL equal to NULL.  Only consecutive
repeats are dropped, so prices A, B, A keep three rows, and an all-NULL
first row is stored.  The previous row comes from the segmented scan in
``functions.sequence``, so a product shown on every page is split by time
instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions.order import ORD, ord_asc
from shelfprice.functions.sequence import with_previous
from shelfprice.operators.catalog import name_id

HISTORY_COLS = ["product_id", "run_id", "observed_at", "page_id", "position", "price", "sale_price"]


def _differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def _reason(is_new: F.Column) -> F.Column:
    """Why a row is stored, from its neighbour columns; NULL if it isn't."""
    return (
        F.when(~F.col("_has_prev") & is_new, F.lit("new"))
        .when(~F.col("_has_prev"), F.lit("backfill"))
        .when(_differs("price", "_prev_price") | _differs("sale_price", "_prev_sale_price"), F.lit("changed"))
    )


def with_repeats(rows: DataFrame, within: list[str] = [], key: str = "name") -> DataFrame:
    """Adds ``repeats``: whether a row has the prices of the one just before it, of the same key and week.

    Rows are compared within a week, so a product shown on every page is split by time.
    A repeat has the prices of the last row before it that is none: whoever looks for changes
    finds the same ones without the repeats.  ``within`` names columns that already
    bring a week's rows of a key together.
    """
    ties = [c for c in ("category", "link") if c in rows.columns]
    of_week = Window.partitionBy(key, *(within or [F.date_trunc("week", "observed_at")])).orderBy(*ord_asc(), *ties)
    prices = F.struct("price", "sale_price")
    return rows.withColumn("repeats", F.lag(prices).over(of_week).eqNullSafe(prices))


def next_to(stored: DataFrame, observed: DataFrame) -> DataFrame:
    """The stored rows that can come right before an observation of their product.

    These are the last one before the product's first observation, and those between
    its first and last.  One aggregation, combined before its shuffle, finds both:
    earlier rows of a product share a group, of which the last row is left.
    """
    row = F.struct(*ORD)
    span = observed.groupBy("product_id").agg(F.min(row).alias("_from"), F.max(row).alias("_to"))
    rows = stored.select("product_id", row.alias("_row")).join(span, "product_id").where("_row <= _to")
    near = rows.groupBy("product_id", F.when(F.col("_row") >= F.col("_from"), F.col("_row")).alias("_place")).agg(F.max("_row").alias("_row"))
    return near.select("product_id", *[F.col("_row")[c].alias(c) for c in HISTORY_COLS[1:]])


def capture(stored: DataFrame, resolved: DataFrame) -> DataFrame:
    """Observations to store, with reason 'new', 'backfill' or 'changed'.

    ``stored`` holds history rows; ``resolved`` holds observations with
    ``product_id`` and ``is_new``.  Stored rows only serve as previous rows,
    and only those next to an observation are ordered with it.
    """
    observed = resolved.select(*HISTORY_COLS, "is_new")
    both = next_to(stored, observed).withColumn("is_new", F.lit(None).cast("boolean")).withColumn("_obs", F.lit(False)).unionByName(
        observed.withColumn("_obs", F.lit(True))
    )
    scanned = with_previous(both, "product_id", ["price", "sale_price"])
    kept = scanned.filter(F.col("_obs")).withColumn("reason", _reason(F.col("is_new"))).filter(F.col("reason").isNotNull())
    return kept.select(*HISTORY_COLS, "reason")


def capture_run(products: DataFrame, observations: DataFrame) -> DataFrame:
    """What one run's observations add to a store, given its current products.

    ``products`` has one row per name, with the latest stored price row.  Returns
    the rows to store, with their reason; a new product's first row also has
    ``product`` (name, category, link), as they were at first sight.
    """
    row, known = F.struct(*ORD), products.select(
        F.col("name").alias("_name"), F.col("product_id").alias("_id"), F.when(F.col("observed_at").isNotNull(), F.struct(*ORD)).alias("_latest")
    )
    rows = observations.withColumn("_row", row).join(known, F.col("name") == F.col("_name"), "left")
    of_name = Window.partitionBy("name")
    before = F.greatest(F.lag("_row").over(of_name.orderBy("_row")), F.when(F.col("_latest") < F.col("_row"), F.col("_latest")))
    first = F.min(F.struct("observed_at", "run_id", "page_id", "position", "category", "link")).over(of_name)
    rows = rows.withColumns({"_before": before, "_first": first}).withColumns(
        {"_has_prev": F.col("_before").isNotNull(), "_prev_price": F.col("_before.price"), "_prev_sale_price": F.col("_before.sale_price")}
    )
    rows = rows.withColumn("reason", _reason(F.col("_id").isNull())).filter(F.col("reason").isNotNull())
    return rows.withColumn("product_id", F.coalesce("_id", name_id(F.col("name")))).select(
        *HISTORY_COLS, "reason", F.when(F.col("reason") == "new", F.struct("name", "_first.category", "_first.link")).alias("product")
    )


def compact_history(resolved: DataFrame) -> DataFrame:
    """The change-only log rebuilt in one pass from observations alone.

    Idempotent: applied to its own output it changes nothing.
    """
    rows = with_repeats(resolved.select(*HISTORY_COLS), key="product_id").filter(~F.col("repeats"))
    scanned = with_previous(rows, "product_id", ["price", "sale_price"])
    keep = ~F.col("_has_prev") | _differs("price", "_prev_price") | _differs("sale_price", "_prev_sale_price")
    return scanned.filter(keep).select(*HISTORY_COLS)


def import_history(legacy_history: DataFrame, legacy_catalog: DataFrame, canonical: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Imported log rows with ids merged by name, and the rows with unknown ids.

    Exact duplicate rows count once.  ``canonical`` maps each imported id to
    the lowest id of its name.
    """
    distinct = legacy_history.distinct()
    mapped = distinct.join(canonical, "product_id")
    rows = mapped.select(F.col("canonical_id").alias("product_id"), *HISTORY_COLS[1:])
    unknown = legacy_history.join(legacy_catalog.select("product_id"), "product_id", "left_anti").distinct()
    return rows, unknown
