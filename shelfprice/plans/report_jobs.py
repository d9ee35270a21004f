"""Message and API jobs: lines, digests, alerts, the outbox and stock lookups.

Messages are written to an outbox table; nothing is sent.  ``run_reports``
reports over the imported store, ``scrape_store_report`` ingests every
landed run first and reports as of the last committed run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfprice.operators import messages as MSG
from shelfprice.operators import reports
from shelfprice.plans import ingest_jobs, legacy_reports as L
from shelfprice.plans.outputs import written
from shelfprice.sources import api, tables

DIGEST_AS_OF = dt.datetime(2024, 2, 15, tzinfo=dt.timezone.utc)
MAX_ITEMS = 100


# -- API responses ------------------------------------------------------------
def _responses(spark, folder):
    return tables.read_table(spark, folder, "api_responses")


def extract_products(spark, folder):
    return api.extract_products(_responses(spark, folder)).drop("requested_ids")


def in_stock_products(spark, folder):
    return api.in_stock_products(api.extract_products(_responses(spark, folder)))


def failed_responses(spark, folder, path=None):
    """Responses that did not succeed, written as a table."""
    return written(api.failed_responses(_responses(spark, folder)), "failed_responses", path)


def malformed_responses(spark, folder, path=None):
    """Successful responses without a readable product list, written as a table."""
    return written(api.malformed_responses(_responses(spark, folder)), "malformed_responses", path)


def restocked_products(spark, folder):
    return api.restocked_products(_responses(spark, folder))


def stock_lookup(spark, folder):
    """In-stock wanted products; failed and unreadable responses are written apart."""
    responses = _responses(spark, folder)
    written(api.failed_responses(responses), "failed_responses")
    written(api.malformed_responses(responses), "malformed_responses")
    return api.in_stock_products(api.extract_products(responses))


# -- message lines over the imported store -----------------------------------
def watchlist_lines(spark, folder):
    return MSG.watchlist_lines(L.watchlist_hits(spark, folder))


def deal_lines(spark, folder):
    return MSG.deal_lines(L.top_deals(spark, folder))


def change_lines(spark, folder):
    return MSG.change_lines(L.price_changes_last_two_runs(spark, folder)).select("product_id", "line")


def _digest_parts(catalog, history, runs, watchlist, latest):
    hits = reports.watchlist_hits(catalog, latest, watchlist)
    deals = reports.top_deals(catalog, latest, limit=MAX_ITEMS, ranked=True)
    changes = reports.price_changes(catalog, history, runs, "last_two_runs")
    return (
        reports.kpi_bands(history),
        MSG.watchlist_lines(hits),
        MSG.deal_lines(deals),
        MSG.change_lines(changes),
    )


def store_messages(spark, folder, catalog, history, runs, as_of, dev=False, latest=None):
    """Digests and alerts for a store given by its catalog, history and runs.

    ``latest`` is each product's last row of the history, where the store keeps it: hits and deals need no other.
    """
    subscribers = tables.read_table(spark, folder, "subscribers")
    kpis, watch, deals, changes = _digest_parts(catalog, history, runs, tables.read_table(spark, folder, "watchlist"), history if latest is None else latest)
    digests = MSG.build_digests(subscribers, kpis, watch, deals, changes, as_of, dev=dev, max_items=MAX_ITEMS)
    alerts = MSG.build_alerts(watch, dev=dev, max_items=MAX_ITEMS)
    return digests, alerts


def _legacy(spark, folder):
    return L.legacy_catalog(spark, folder), L.legacy_history(spark, folder), L.legacy_runs(spark, folder)


def build_digests(spark, folder):
    digests, _ = store_messages(spark, folder, *_legacy(spark, folder), DIGEST_AS_OF)
    return written(digests, "outbox_digests")


def build_alerts(spark, folder):
    _, alerts = store_messages(spark, folder, *_legacy(spark, folder), DIGEST_AS_OF)
    return written(alerts, "outbox_alerts")


def run_reports(spark, folder):
    """The report stage over the imported store, written to the outbox."""
    catalog, history, runs = _legacy(spark, folder)
    digests, alerts = store_messages(spark, folder, catalog, history, runs, DIGEST_AS_OF)
    return written(MSG.outbox(digests, alerts), "outbox")


def scrape_store_report(spark, folder):
    """Ingests every landed run, then writes each subscriber's digest and alerts as of the last run."""
    store = ingest_jobs.full_store(spark, folder)
    runs = store.runs()
    as_of = runs.orderBy(F.col("run_id").desc()).select("observed_at").first()[0]
    as_of = as_of.replace(tzinfo=dt.timezone.utc) if as_of.tzinfo is None else as_of
    digests, alerts = store_messages(
        spark, folder, store.catalog(), store.history(), runs.withColumnRenamed("observed_at", "started_at"), as_of
    )
    return written(MSG.outbox(digests, alerts), "outbox")
