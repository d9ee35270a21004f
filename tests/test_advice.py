"""Buying advice and per-run reports on small histories with known answers."""

from datetime import date, datetime
from decimal import Decimal

from shelfprice.operators.advice import best_time_to_buy
from shelfprice.plans.legacy_reports import last_runs
from shelfprice.schemas import SCRAPE_RUNS

HISTORY = (
    "product_id string, run_id bigint, observed_at timestamp, page_id bigint, position int, "
    "price decimal(12,2), sale_price decimal(12,2)"
)


def _history(spark, *changes):
    rows = [("p", run, datetime(2024, 1, day, 12), 1, 0, Decimal(10), sale and Decimal(sale)) for run, (day, sale) in enumerate(changes, 1)]
    return spark.createDataFrame(rows, HISTORY)


def _advice(spark, history, as_of):
    row = best_time_to_buy(spark.createDataFrame([("p", "Lamp")], "product_id string, name string"), history, as_of).first()
    return row["expected_next_sale"], row["usual_sale_weekday"], row["advice"]


def test_the_expected_sale_is_never_past(spark):
    history = _history(spark, (1, 8), (5, None), (11, 8), (15, None), (21, 8), (25, None))
    # Sales start every ten days, on a Monday, a Thursday and a Sunday.
    assert _advice(spark, history, "2024-01-26") == (date(2024, 1, 31), "Monday", "wait for the next sale")
    assert _advice(spark, history, "2024-02-15") == (date(2024, 2, 20), "Monday", "wait for the next sale")


def test_one_sale_predicts_none(spark):
    assert _advice(spark, _history(spark, (1, 8), (5, None)), "2024-02-15") == (None, "Monday", "buy when needed")
    assert _advice(spark, _history(spark, (1, None)), "2024-02-15") == (None, None, "no sale seen")


def test_a_last_run_without_changes_counts(spark, scratch):
    runs = [(run, datetime(2024, 2, 9), "tester", "cron") for run in (77, 79, 80, 81)]
    spark.createDataFrame(runs, SCRAPE_RUNS).write.parquet(f"{scratch}/scrape_runs.parquet")
    assert [r["run_id"] for r in last_runs(spark, scratch).orderBy("run_id").collect()] == [79, 80]
