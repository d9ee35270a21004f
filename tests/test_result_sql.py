"""Jobs against the SQL statements of their results over the smallest table folder."""

import pytest

from shelfprice.plans import ingest_jobs as IJ
from shelfprice.plans import ingest_jobs_sql as IS
from shelfprice.plans import legacy_reports as L
from shelfprice.plans import legacy_reports_sql as LS
from shelfprice.plans import report_jobs as RJ
from shelfprice.plans import report_jobs_sql as RS
from tests.helpers import compare, duck

CASES = [
    (L.read_legacy_catalog, LS.READ_LEGACY_CATALOG_SQL),
    (L.latest_prices, LS.LATEST_PRICES_SQL),
    (L.current_prices, LS.CURRENT_PRICES_SQL),
    (L.with_pricing, LS.WITH_PRICING_SQL),
    (L.flag_gouging, LS.FLAG_GOUGING_SQL),
    (L.top_deals, LS.TOP_DEALS_SQL),
    (L.top_deals_limited, LS.TOP_DEALS_LIMITED_SQL),
    (L.watchlist_hits, LS.WATCHLIST_HITS_SQL),
    (L.watchlist_hits_case_sensitive, LS.WATCHLIST_HITS_CASE_SENSITIVE_SQL),
    (L.last_runs, LS.LAST_RUNS_SQL),
    (L.recent_history, LS.RECENT_HISTORY_SQL),
    (L.price_changes_last_two_runs, LS.PRICE_CHANGES_LAST_TWO_RUNS_SQL),
    (L.price_changes_latest_run, LS.PRICE_CHANGES_LATEST_RUN_SQL),
    (L.kpi_bands, LS.KPI_BANDS_SQL),
    (L.shelf_kpis, LS.SHELF_KPIS_SQL),
    (L.daily_sale_share, LS.DAILY_SALE_SHARE_SQL),
    (L.price_timeline, LS.PRICE_TIMELINE_SQL),
    (L.price_points, LS.PRICE_POINTS_SQL),
    (L.watchlist_hits_per_run, LS.WATCHLIST_HITS_PER_RUN_SQL),
    (L.top_deals_per_run, LS.TOP_DEALS_PER_RUN_SQL),
    (IJ.parse_card_prices, IS.PARSE_CARD_PRICES_SQL),
    (IJ.card_observations, IS.CARD_OBSERVATIONS_SQL),
    (IJ.card_rejects, IS.CARD_REJECTS_SQL),
    (IJ.uncommitted_runs, IS.UNCOMMITTED_RUNS_SQL),
    (IJ.late_pages, IS.LATE_PAGES_SQL),
    (IJ.catalog_products, IS.CATALOG_PRODUCTS_SQL),
    (IJ.new_products, IS.NEW_PRODUCTS_SQL),
    (IJ.compact_history, IS.COMPACT_HISTORY_SQL),
    (IJ.capture_changes, IS.CAPTURE_CHANGES_SQL),
    (IJ.import_legacy_store, IS.IMPORT_LEGACY_STORE_SQL),
    (IJ.ingest_run, IS.INGEST_RUN_SQL),
    (IJ.ingest_card_runs, IS.INGEST_CARD_RUNS_SQL),
    (RJ.extract_products, RS.EXTRACT_PRODUCTS_SQL),
    (RJ.in_stock_products, RS.IN_STOCK_PRODUCTS_SQL),
    (RJ.malformed_responses, RS.MALFORMED_RESPONSES_SQL),
    (RJ.change_lines, RS.CHANGE_LINES_SQL),
    (RJ.build_alerts, RS.BUILD_ALERTS_SQL),
]


@pytest.fixture(scope="module")
def con(tiny_dir):
    return duck(tiny_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tiny_dir, con, job, sql):
    assert compare(job(spark, tiny_dir), con, sql) is None


def test_odd_tables(spark, con):
    """The small copy with nulls, repeated rows and repeated keys."""
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    c = duck(odd)
    for job, sql in [(IJ.card_observations, IS.CARD_OBSERVATIONS_SQL), (L.top_deals, LS.TOP_DEALS_SQL),
                     (L.watchlist_hits, LS.WATCHLIST_HITS_SQL), (IJ.compact_history, IS.COMPACT_HISTORY_SQL),
                     (L.price_changes_latest_run, LS.PRICE_CHANGES_LATEST_RUN_SQL), (L.flag_gouging, LS.FLAG_GOUGING_SQL)]:
        assert compare(job(spark, odd), c, sql) is None, job.__name__
