"""Per-product price step functions, chart points and sale periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions import money as M
from shelfprice.functions.dates import utc_date
from shelfprice.functions.sequence import with_neighbors, with_running_count

HISTORY_COLS = ["product_id", "run_id", "observed_at", "page_id", "position", "price", "sale_price"]


def _as_date(as_of: str | dt.date):
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def _until(history: DataFrame, as_of) -> DataFrame:
    return history.select(*HISTORY_COLS).filter(utc_date("observed_at") <= _as_date(as_of))


def price_timeline(history: DataFrame, as_of) -> DataFrame:
    """One step per stored row up to ``as_of``: step number, validity dates, effective price.

    A step is valid from the UTC date of its row to the next step's date, the
    last one to ``as_of``.  Same-day steps are kept (valid_from = valid_to).
    """
    rows = with_neighbors(_until(history, as_of), "product_id", next_cols=["observed_at"], rank=True)
    return rows.select(
        "product_id",
        F.col("_seq").alias("step"),
        utc_date("observed_at").alias("valid_from"),
        F.coalesce(utc_date("_next_observed_at"), _as_date(as_of)).alias("valid_to"),
        M.effective_price(F.col("price"), F.col("sale_price")).alias("effective_price"),
    )


def _labels(points: DataFrame) -> DataFrame:
    return points.select(
        "product_id", "point", "point_date", "effective_price",
        F.concat(F.lit("$"), F.col("effective_price").cast("string")).alias("price_label"),
        F.date_format("point_date", "MM-dd").alias("date_label"),
    )


def price_points(history: DataFrame, as_of) -> DataFrame:
    """Dated effective prices per product plus a closing point at ``as_of``.

    The closing point repeats the product's last effective price, even when a
    row already has that date.  Labels are '$' plus two decimals and MM-dd.
    """
    rows = with_neighbors(_until(history, as_of), "product_id", next_cols=["observed_at"], rank=True)
    eff = M.effective_price(F.col("price"), F.col("sale_price"))
    points = rows.select(
        "product_id", F.col("_seq").alias("point"), utc_date("observed_at").alias("point_date"),
        eff.alias("effective_price"), "_has_next",
    )
    closing = points.filter(~F.col("_has_next")).select(
        "product_id", (F.col("point") + 1).alias("point"), _as_date(as_of).alias("point_date"), "effective_price",
    )
    return _labels(points.drop("_has_next").unionByName(closing))


def sale_periods(history: DataFrame) -> DataFrame:
    """Each unbroken series of a product's rows with a sale price: its span, lowest price and deepest discount.

    A price change within a sale does not end it.  ``ended_at`` is the time of
    the product's next row without a sale price, NULL while the sale lasts.
    """
    rows = with_neighbors(
        history.select(*HISTORY_COLS), "product_id", prev_cols=["sale_price"], next_cols=["observed_at"], rank=True
    )
    on_sale = F.col("sale_price").isNotNull()
    periods = with_running_count(rows, "product_id", on_sale & F.col("_prev_sale_price").isNull(), "period")
    return periods.filter(on_sale).groupBy("product_id", "period").agg(
        F.min("observed_at").alias("started_at"),
        F.max_by("_next_observed_at", "_seq").alias("ended_at"),
        F.min("sale_price").alias("lowest_price"),
        F.max(M.discount_pct(F.col("price"), F.col("sale_price"))).alias("best_discount_pct"),
    )
