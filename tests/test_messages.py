"""Digests and alerts against texts worked out by hand.  Products and subscribers are made up."""

from pyspark.sql import functions as F
from shelfprice.operators import reports

KPIS = "percent_discounted int, percent_band string, average_discount int, average_band string"
HIT = "subscriber_id long, product_id string, name string, link string, effective_price decimal(12,2), target_price decimal(12,2)"
DEAL = "product_id string, name string, link string, price decimal(12,2), sale_price decimal(12,2), discount_pct int, _rank int"
CHANGE = (
    "product_id string, name string, link string, price decimal(12,2), sale_price decimal(12,2), discount_pct int, "
    "prev_price decimal(12,2), prev_sale_price decimal(12,2), prev_discount_pct int, gouge_type int"
)


def money(text):
    from decimal import Decimal

    return None if text is None else Decimal(text)


HEAD = '<html><body><p>Prices as of noon</p><p>Products on sale: <span class="green">50%</span></p><p>Average discount: <span class="n/a">n/a</span></p>'


def test_figures_of_no_history_are_null(spark):
    none = spark.createDataFrame([], "price decimal(12,2), sale_price decimal(12,2)")
    assert tuple(reports.kpi_bands(none).first()) == (None, None, None, None)


def test_runs_are_registered_once(spark):
    import datetime as dt

    from shelfprice.sources import cards

    at = lambda hour: dt.datetime(2024, 2, 1, hour)
    rows = spark.createDataFrame([(7, at(9)), (7, at(8)), (8, at(20))], "run_id long, observed_at timestamp")
    found = cards.register_runs(rows, "svc", "cron").orderBy("run_id").withColumn("observed_at", F.date_format("observed_at", "HH"))
    assert list(map(tuple, found.collect())) == [(7, "08", "svc", "cron"), (8, "20", "svc", "cron")]
