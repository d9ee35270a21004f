"""Tables that jobs write at a path of the caller's."""

from shelfprice import schemas as S
from shelfprice.plans import ingest_jobs as IJ
from shelfprice.plans import legacy_reports as L
from shelfprice.plans import report_jobs as RJ


def test_written_tables_read_back(spark, tiny_dir, small_dir, scratch):
    rejects = [(job, small_dir) for job in (IJ.card_rejects, IJ.page_rejects, RJ.failed_responses, RJ.malformed_responses)]
    for job, folder in [*rejects, (IJ.daily_sale_trend, tiny_dir)]:
        path = f"{scratch}/{job.__name__}"
        rows = job(spark, folder, path).collect()
        assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, rows)) != []


def test_invalid_catalog_rows_are_kept_apart(spark, scratch):
    rows = [("7", "Lamp", "home", None, 1), ("x7", "Odd id", "home", None, 1), ("8", None, "home", None, 1)]
    spark.createDataFrame(rows, S.LEGACY_CATALOG).write.parquet(f"{scratch}/legacy_catalog.parquet")
    assert [r["name"] for r in L.read_legacy_catalog(spark, scratch, f"{scratch}/rejects").collect()] == ["Lamp"]
    assert sorted(r["product_id"] for r in spark.read.parquet(f"{scratch}/rejects").collect()) == ["8", "x7"]


def test_full_store_report_writes_all_messages(spark, tiny_dir):
    sent = RJ.scrape_store_report(spark, tiny_dir)
    store = IJ.full_store(spark, tiny_dir)
    hits = IJ.reports.watchlist_hits(store.catalog(), store.history(), spark.read.parquet(f"{tiny_dir}/watchlist.parquet"))
    people = lambda df: sorted(r["subscriber_id"] for r in df.select("subscriber_id").collect())
    assert people(sent.where("channel = 'email'")) == people(spark.read.parquet(f"{tiny_dir}/subscribers.parquet"))
    assert people(sent.where("channel = 'sms'")) == people(hits.select("subscriber_id").distinct())
