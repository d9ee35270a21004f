"""Report jobs over the imported store, read from a table folder.

The imported store is the legacy catalog (one row per product id) and the
legacy change-only price log, as given.  Its runs are the committed runs up
to the last imported one, whether or not that run changed any price.  Each function takes the session and
the folder holding the tables and returns the report as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import per_run, reports, timeline
from shelfprice.plans.outputs import written
from shelfprice.sources import tables

TIMELINE_AS_OF = "2024-02-15"
LAST_IMPORTED_RUN = 80


def legacy_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_legacy_catalog(spark, folder).rows


def legacy_history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_legacy_history(spark, folder).rows


def legacy_runs(spark: SparkSession, folder: str, last: int = LAST_IMPORTED_RUN) -> DataFrame:
    """Committed runs of the imported store."""
    return tables.read_scrape_runs(spark, folder).filter(F.col("run_id") <= F.lit(last))


def read_legacy_catalog(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Valid catalog rows; the others are written as a table of their own."""
    rows, rejects = tables.read_legacy_catalog(spark, folder)
    written(rejects, "legacy_catalog_rejects", rejects_path)
    return rows


def read_legacy_history(spark: SparkSession, folder: str, rejects_path: str | None = None) -> DataFrame:
    """Valid price rows; the others are written as a table of their own."""
    rows, rejects = tables.read_legacy_history(spark, folder)
    written(rejects, "legacy_history_rejects", rejects_path)
    return rows


def read_scrape_runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_scrape_runs(spark, folder)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_prices(legacy_history(spark, folder))


def current_prices(spark: SparkSession, folder: str) -> DataFrame:
    return reports.current_prices(legacy_catalog(spark, folder), legacy_history(spark, folder))


def with_pricing(spark: SparkSession, folder: str) -> DataFrame:
    return reports.with_pricing(legacy_history(spark, folder))


def flag_gouging(spark: SparkSession, folder: str) -> DataFrame:
    return reports.flag_gouging(legacy_history(spark, folder))


def top_deals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_deals(legacy_catalog(spark, folder), legacy_history(spark, folder))


def top_deals_limited(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_deals(legacy_catalog(spark, folder), legacy_history(spark, folder), limit=10)


def watchlist_hits(spark: SparkSession, folder: str) -> DataFrame:
    return reports.watchlist_hits(
        legacy_catalog(spark, folder), legacy_history(spark, folder), tables.read_table(spark, folder, "watchlist")
    )


def watchlist_hits_case_sensitive(spark: SparkSession, folder: str) -> DataFrame:
    return reports.watchlist_hits(
        legacy_catalog(spark, folder), legacy_history(spark, folder), tables.read_table(spark, folder, "watchlist"),
        case_sensitive=True,
    )


def last_runs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.last_runs(legacy_runs(spark, folder))


def recent_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_history(legacy_history(spark, folder), legacy_runs(spark, folder))


def price_changes_last_two_runs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_changes(
        legacy_catalog(spark, folder), legacy_history(spark, folder), legacy_runs(spark, folder), "last_two_runs"
    )


def price_changes_latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return reports.price_changes(
        legacy_catalog(spark, folder), legacy_history(spark, folder), legacy_runs(spark, folder), "latest_run"
    )


def percent_discounted(spark: SparkSession, folder: str) -> DataFrame:
    return reports.percent_discounted(legacy_history(spark, folder))


def average_discount(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_discount(legacy_history(spark, folder))


def kpi_bands(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_bands(legacy_history(spark, folder))


def shelf_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpi_bands(reports.latest_prices(legacy_history(spark, folder)))


def daily_sale_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sale_share(legacy_history(spark, folder))


def price_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.price_timeline(legacy_history(spark, folder), TIMELINE_AS_OF)


def price_points(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.price_points(legacy_history(spark, folder), TIMELINE_AS_OF)


def watchlist_hits_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return per_run.watchlist_hits_per_run(
        legacy_catalog(spark, folder), legacy_history(spark, folder),
        tables.read_table(spark, folder, "watchlist"), legacy_runs(spark, folder),
    )


def top_deals_per_run(spark: SparkSession, folder: str) -> DataFrame:
    return per_run.top_deals_per_run(legacy_catalog(spark, folder), legacy_history(spark, folder), legacy_runs(spark, folder))
