"""Buying advice learned from each product's price history.

From the change-only log, a sale starts where a row carries a sale price and
the product's previous row did not.  Per product the job learns how often
sales start (the mean gap between sale starts), how deep they usually are,
and on which weekday they usually start (of several, the first by name), then
predicts the next sale start, in whole gaps from the last one and never before
the day of the advice, and advises: buy now when a sale at least as deep as usual is on, wait when
the next sale is expected soon, otherwise buy when needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions import money as M
from shelfprice.functions.dates import utc_date
from shelfprice.functions.order import last_in_ord
from shelfprice.functions.sequence import with_previous

HISTORY_COLS = ["product_id", "run_id", "observed_at", "page_id", "position", "price", "sale_price"]


def best_time_to_buy(catalog: DataFrame, history: DataFrame, as_of, wait_days: int = 14) -> DataFrame:
    """Per catalog product with history: sale cadence, typical discount, next expected sale, advice."""
    rows = with_previous(history.select(*HISTORY_COLS), "product_id", ["sale_price"])
    starts = rows.filter(
        F.col("sale_price").isNotNull() & (~F.col("_has_prev") | F.col("_prev_sale_price").isNull())
    ).select("product_id", "observed_at")
    # The gaps between n starts add up to the time from the first to the last, so their mean needs no order.
    span = F.unix_micros(F.max("observed_at")) - F.unix_micros(F.min("observed_at"))
    gaps = F.count("observed_at") - 1
    cadence = starts.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sale_starts"),
        F.when(gaps > 0, span / gaps / 86_400_000_000.0).alias("avg_days_between_sales"),
        F.max("observed_at").alias("last_sale_start"),
        F.mode(F.date_format(utc_date("observed_at"), "EEEE"), deterministic=True).alias("usual_sale_weekday"),
    )
    depth = history.filter(F.col("sale_price").isNotNull()).groupBy("product_id").agg(
        F.avg(M.discount(F.col("price"), F.col("sale_price"))).alias("typical_discount")
    )
    latest = last_in_ord(history, "product_id", ["price", "sale_price"]).withColumn(
        "current_discount", M.discount(F.col("price"), F.col("sale_price"))
    )
    as_of_date = F.lit(dt.date.fromisoformat(str(as_of)))
    gap = F.col("avg_days_between_sales")
    gaps_passed = F.greatest(F.ceil(F.datediff(as_of_date, utc_date("last_sale_start")) / gap), F.lit(1))
    next_sale = F.when(
        gap > 0, F.timestamp_add("SECOND", F.ceil(gaps_passed * gap * 86400).cast("bigint"), F.col("last_sale_start"))
    )
    joined = (
        catalog.select("product_id", "name")
        .join(latest, "product_id")
        .join(cadence, "product_id", "left")
        .join(depth, "product_id", "left")
        .withColumn("expected_next_sale", utc_date(next_sale))
    )
    on_sale = F.col("sale_price").isNotNull()
    soon = F.col("expected_next_sale").isNotNull() & (
        F.datediff(F.col("expected_next_sale"), as_of_date) <= wait_days
    )
    advice = (
        F.when(on_sale & (F.col("current_discount") >= F.coalesce(F.col("typical_discount"), F.lit(0.0))), "buy now")
        .when(on_sale, "on sale, usually deeper")
        .when(soon, "wait for the next sale")
        .when(F.col("sale_starts").isNull(), "no sale seen")
        .otherwise("buy when needed")
    )
    return joined.select(
        "product_id", "name", "price", "sale_price",
        F.coalesce(F.col("sale_starts"), F.lit(0)).cast("bigint").alias("sale_starts"),
        F.round("avg_days_between_sales", 2).alias("avg_days_between_sales"),
        F.round("typical_discount", 2).alias("typical_discount"),
        "usual_sale_weekday", "expected_next_sale", advice.alias("advice"),
    )
