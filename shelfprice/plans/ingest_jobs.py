"""Jobs that read landed card and page rows, build the store and report on it.

Landed data: ``card_texts`` (card texts read by a browser, runs 81 onwards)
and ``listing_pages`` (raw page snapshots, the latest runs).  A run counts
once its marker is in ``scrape_runs``.  The full store is the imported
legacy store plus every committed card run, then every committed page run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas as S
from shelfprice.operators import catalog as C
from shelfprice.operators import changes as CH
from shelfprice.operators import reports, shelf, timeline
from shelfprice.plans.outputs import written
from shelfprice.plans.store import Store
from shelfprice.session import fresh_folder, named_folder
from shelfprice.sources import cards, html_cards, tables
from shelfprice.sources.paths import state_of

CAPTURE_RUN = 81
CHART_AS_OF = "2024-04-30"
REPORT_USER = "svc-scraper"
STORE_INPUTS = ["legacy_catalog", "legacy_history", "scrape_runs", "card_texts", "listing_pages"]


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_scrape_runs(spark, folder)


# -- card texts ---------------------------------------------------------------
def parse_card_prices(spark, folder):
    return cards.parse_card_prices(_t(spark, folder, "card_texts"))


def tag_category(spark, folder):
    return cards.tag_category(_t(spark, folder, "card_texts"))


def card_observations(spark, folder):
    return cards.card_observations(_t(spark, folder, "card_texts"), _runs(spark, folder))


def card_rejects(spark, folder, path=None):
    """Card rows of committed runs whose texts cannot be read, written as a table."""
    return written(cards.card_rejects(_t(spark, folder, "card_texts"), _runs(spark, folder)), "card_rejects", path)


def uncommitted_runs(spark, folder):
    return cards.uncommitted_runs(_t(spark, folder, "card_texts"), _t(spark, folder, "listing_pages"), _runs(spark, folder))


def late_pages(spark, folder):
    return cards.late_pages(_t(spark, folder, "card_texts"))


def register_runs(spark, folder):
    return cards.register_runs(_t(spark, folder, "card_texts"), REPORT_USER, "manual")


def approx_products_per_run(spark, folder):
    return cards.approx_products_per_run(_t(spark, folder, "card_texts"), _runs(spark, folder))


def approx_daily_sale_share(spark, folder):
    return cards.approx_daily_sale_share(card_observations(spark, folder))


def daily_name_sale_share(spark, folder):
    """Per-day shelf sale share by product name over clean card observations."""
    return reports.daily_sale_share(card_observations(spark, folder), key="name")


# -- listing pages ------------------------------------------------------------
def extract_cards(spark, folder):
    return html_cards.extract_cards(_t(spark, folder, "listing_pages"))


def card_counts(spark, folder):
    return html_cards.card_counts(_t(spark, folder, "listing_pages"))


def committed_page_cards(spark, folder) -> DataFrame:
    """Distinct page rows of committed runs turned into cards (runs filtered before parsing)."""
    pages = cards.committed(_t(spark, folder, "listing_pages"), _runs(spark, folder))
    return html_cards.extract_cards(pages)


def page_observations(spark, folder):
    return cards.observations_from(committed_page_cards(spark, folder))


def page_rejects(spark, folder, path=None):
    """Cards of committed page snapshots whose texts cannot be read, written as a table."""
    return written(cards.rejects_from(committed_page_cards(spark, folder)), "page_rejects", path)


# -- catalog and change capture -----------------------------------------------
def catalog_products(spark, folder):
    return C.catalog_products(tables.read_legacy_catalog(spark, folder).rows)


def resolve_products(spark, folder):
    resolved = C.resolve_products(card_observations(spark, folder), catalog_products(spark, folder))
    return resolved.select(
        "run_id", "observed_at", "page_id", "position", "name", "product_id", "is_new", "price", "sale_price"
    )


def new_products(spark, folder):
    return C.new_products(card_observations(spark, folder), catalog_products(spark, folder))


def compact_history(spark, folder):
    return CH.compact_history(resolve_products(spark, folder))


def imported_history(spark, folder) -> DataFrame:
    legacy_catalog = tables.read_legacy_catalog(spark, folder).rows
    rows, _ = CH.import_history(
        tables.read_legacy_history(spark, folder).rows, legacy_catalog, C.canonical_ids(legacy_catalog)
    )
    return rows


def capture_changes(spark, folder, run_id: int = CAPTURE_RUN):
    resolved = resolve_products(spark, folder).filter(F.col("run_id") == F.lit(run_id))
    return CH.capture(imported_history(spark, folder), resolved)


# -- the store ----------------------------------------------------------------
def imported_store(spark: SparkSession, folder: str) -> Store:
    """A new store holding the imported legacy catalog and log."""
    store = Store(spark, fresh_folder(spark, "store"))
    import_into(store, spark, folder)
    return store


def import_into(store: Store, spark, folder) -> None:
    store.import_legacy(
        tables.read_legacy_catalog(spark, folder).rows, tables.read_legacy_history(spark, folder).rows, _runs(spark, folder)
    )


def card_run_markers(spark, folder) -> DataFrame:
    """Markers of committed runs up to the last run with card rows."""
    last = _t(spark, folder, "card_texts").agg(F.max("run_id")).scalar()
    return _runs(spark, folder).filter(F.col("run_id") <= last).select(
        "run_id", F.col("started_at").alias("observed_at"), "username", "execution_context"
    )


def page_run_markers(spark, folder) -> DataFrame:
    return _runs(spark, folder).select(
        "run_id", F.col("started_at").alias("observed_at"), "username", "execution_context"
    )


def ingest_cards_into(store: Store, spark, folder, **kw) -> DataFrame:
    """Ingests all committed card runs.

    Observations and rejects each read the landed rows: the few rejects are picked out
    before copies are removed, which takes less than keeping all distinct rows for both.
    """
    landed, runs = _t(spark, folder, "card_texts"), _runs(spark, folder)
    return store.ingest(cards.marked_observations(landed, runs), cards.card_rejects(landed, runs), card_run_markers(spark, folder), **kw)


def ingest_pages_into(store: Store, spark, folder) -> DataFrame:
    """Ingests all committed page-snapshot runs; each page's HTML is parsed once for
    observations, rejects and card counts."""
    pages = cards.committed(_t(spark, folder, "listing_pages"), _runs(spark, folder))
    extracted = html_cards.extracted_cards(pages).persist()
    try:
        page_cards = html_cards.extract_cards(pages, extracted)
        counts = html_cards.card_counts(pages, extracted)
        # Equal names side by side compress better in the shuffle that follows.
        observations = cards.observations_from(page_cards).sortWithinPartitions("name", "observed_at")
        return store.ingest(
            observations, cards.rejects_from(page_cards), page_run_markers(spark, folder), counts
        )
    finally:
        extracted.unpersist()


def _named_store(spark: SparkSession, folder: str, name: str, inputs: list[str]) -> Store:
    """A store whose name follows from the files of its input, so that later jobs find it again."""
    return Store(spark, named_folder(spark, f"{name}-{state_of(spark, [f'{folder}/{t}.parquet' for t in inputs])}"))


def full_store(spark: SparkSession, folder: str) -> Store:
    """The store with every landed run.

    An existing store is opened and only runs it lacks are ingested, so a build
    that was interrupted goes on with the first stage that isn't committed.
    """
    store = _named_store(spark, folder, "price-store", STORE_INPUTS)
    latest = store.latest_run()
    if latest is None:
        import_into(store, spark, folder)
    if latest is None or latest < _runs(spark, folder).agg(F.max("run_id")).first()[0]:
        ingest_cards_into(store, spark, folder)
        ingest_pages_into(store, spark, folder)
    return store


def monitor_store(spark: SparkSession, folder: str) -> Store:
    """The store that the scheduled job keeps, filled with the imported log and the card runs when first opened."""
    store = _named_store(spark, folder, "monitor-store", [*STORE_INPUTS, "watchlist", "subscribers"])
    if store.latest_run() is None:
        import_into(store, spark, folder)
    ingest_cards_into(store, spark, folder)
    return store


def _ingested(spark, folder) -> tuple[DataFrame, F.Column]:
    """Rows that landed runs added to the full store, and whether a row's run landed as card texts."""
    last_card_run = _t(spark, folder, "card_texts").agg(F.max("run_id")).first()[0]
    return full_store(spark, folder).history().filter(F.col("reason") != "imported"), F.col("run_id") <= F.lit(last_card_run)


def import_legacy_store(spark, folder):
    return imported_store(spark, folder).history().filter(F.col("reason") == "imported").select(*CH.HISTORY_COLS)


def ingest_run(spark, folder, run_id: int = CAPTURE_RUN):
    """Sinks one card run into a freshly imported store; ingesting it again writes nothing."""
    store = imported_store(spark, folder)
    obs = card_observations(spark, folder).filter(F.col("run_id") == F.lit(run_id))
    markers = card_run_markers(spark, folder).filter(F.col("run_id") == F.lit(run_id))
    rejects = cards.card_rejects(_t(spark, folder, "card_texts").filter(F.col("run_id") == F.lit(run_id)), markers)
    return store.ingest_one(run_id, obs, rejects, markers)


def ingest_card_runs(spark, folder):
    """Price rows that all committed card runs added to the store."""
    rows, of_cards = _ingested(spark, folder)
    return rows.filter(of_cards)


def ingest_page_runs(spark, folder):
    """Price rows that all committed page-snapshot runs added to the store."""
    rows, of_cards = _ingested(spark, folder)
    return rows.filter(~of_cards)


def store_history(spark, folder):
    return full_store(spark, folder).history().select(*CH.HISTORY_COLS)


def catalog_upsert(spark, folder):
    return full_store(spark, folder).catalog()


def latest_snapshot_upsert(spark, folder):
    return full_store(spark, folder).snapshot()


def _marker(spark, row, schema) -> DataFrame:
    """One run's marker as literals, which Spark plans without a task for Python rows."""
    return spark.range(0, 1, 1, 1).select(*[F.lit(row[f.name]).cast(f.dataType).alias(f.name) for f in schema])


def ingest_run_sequence(spark, folder, store: Store | None = None, stop_after: int | None = None):
    """Ingests committed card runs one at a time in run order, each against the store the previous left.

    Goes on in ``store`` with the first run it lacks, or in a newly imported one;
    ``stop_after`` is the last run to ingest.  Clean observations and rejects of
    the runs to come are written once into the store's own tables, partitioned by
    run; they stay invisible until each run's marker is written, and each step
    reads only its own run's partition.
    """
    store = store or imported_store(spark, folder)
    markers = card_run_markers(spark, folder).filter(F.col("run_id") > F.lit(store.latest_run()))
    if stop_after is not None:
        markers = markers.filter(F.col("run_id") <= F.lit(stop_after))
    todo = markers.orderBy("run_id").collect()
    if todo:
        landed = _t(spark, folder, "card_texts").filter(F.col("run_id").between(todo[0]["run_id"], todo[-1]["run_id"]))
        store.stage(cards.card_observations(landed, _runs(spark, folder)), cards.card_rejects(landed, _runs(spark, folder)))
        obs_table, rej_table = store.read("observations", S.OBSERVATIONS), store.read("rejects")
    for row in todo:
        of_run = F.col("run_id") == F.lit(row["run_id"])
        store.ingest_one(
            row["run_id"], obs_table.filter(of_run), rej_table.filter(of_run), _marker(spark, row, markers.schema), staged=True
        )
    return store.history().filter(F.col("reason") != "imported").select(*CH.HISTORY_COLS, "reason")


# -- reports over the full store ----------------------------------------------
def top_deals_current(spark, folder):
    store = full_store(spark, folder)
    return reports.top_deals(store.catalog(), store.history())


def watchlist_hits_current(spark, folder):
    store = full_store(spark, folder)
    return reports.watchlist_hits(store.catalog(), store.history(), _t(spark, folder, "watchlist"))


def price_changes_current(spark, folder):
    store = full_store(spark, folder)
    return reports.price_changes(
        store.catalog(), store.history(), store.runs().withColumnRenamed("observed_at", "started_at"), "latest_run"
    )


def kpi_bands_current(spark, folder):
    return reports.kpi_bands(full_store(spark, folder).history())


def daily_sale_trend(spark, folder, path=None):
    """Daily share of products on sale, written as a table for charts."""
    return written(reports.daily_sale_share(full_store(spark, folder).history()), "daily_sale_trend", path)


def price_chart_series(spark, folder, path=None):
    """Chart points of every product, written as a table."""
    return written(timeline.price_points(full_store(spark, folder).history(), CHART_AS_OF), "price_chart_series", path)


def best_time_to_buy(spark, folder):
    """Buying advice per product over the full store, as of the end of the span."""
    from shelfprice.operators.advice import best_time_to_buy as advise

    store = full_store(spark, folder)
    return advise(store.catalog(), store.history(), CHART_AS_OF)


def category_sale_share(spark, folder):
    """Per day and category share of products on sale over the full store."""
    store = full_store(spark, folder)
    return reports.category_sale_share(store.catalog(), store.history())


def price_range(spark, folder):
    """Per product lowest, highest and current effective price over the full store."""
    store = full_store(spark, folder)
    return reports.price_range(store.catalog(), store.history())


def real_savings(spark, folder):
    """What each current sale saves against the price before it began, over the full store."""
    store = full_store(spark, folder)
    return reports.real_savings(store.catalog(), store.history())


def sale_periods(spark, folder):
    """When each product was on sale, for how long and how deep, over the full store."""
    return timeline.sale_periods(full_store(spark, folder).history())


def off_shelf_products(spark, folder):
    """Stored products that the shop's latest run no longer shows."""
    store = full_store(spark, folder)
    seen = store.cards_of_runs("observations").unionByName(store.cards_of_runs("rejects"))
    return shelf.off_shelf_products(store.catalog(), store.snapshot(), seen)


def renamed_products(spark, folder):
    """Stored products that probably go on under a new name, and how many subscribers still watch the old one."""
    store = full_store(spark, folder)
    seen = store.cards_of_runs("observations").unionByName(store.cards_of_runs("rejects"))
    return shelf.renamed_products(store.catalog(), store.history(), seen, _t(spark, folder, "watchlist"))


def unmatched_watchlist(spark, folder):
    """Watchlist entries that no stored product can ever meet, with the products probably meant."""
    return shelf.unmatched_watchlist(full_store(spark, folder).catalog(), _t(spark, folder, "watchlist"))
