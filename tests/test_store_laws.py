"""Laws of the full store and the approximate counts, checked by brute force."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import changes as CH
from shelfprice.plans import ingest_jobs as IJ
from shelfprice.session import SCAN_SIZE, small_scans
from shelfprice.sources import tables
from shelfprice.sources.cards import marked_observations
from tests.helpers import duck


def _ord(r):
    def n(v):
        return (0, 0) if v is None else (1, v)

    return (r["observed_at"], r["run_id"], r["page_id"], r["position"], n(r["price"]), n(r["sale_price"]))


def test_page_runs_follow_the_change_rule(spark, tiny_dir):
    """Page-run rows equal the change rule applied in Python over stored rows and page observations."""
    store, card_rows, page_rows = IJ.full_store(spark, tiny_dir), IJ.ingest_card_runs(spark, tiny_dir), IJ.ingest_page_runs(spark, tiny_dir)
    stored = [r.asDict() for r in IJ.imported_history(spark, tiny_dir).collect()]
    stored += [r.asDict() for r in card_rows.collect()]
    catalog = {r["name"]: r["product_id"] for r in store.catalog().collect()}
    obs = [r.asDict() for r in IJ.page_observations(spark, tiny_dir).collect()]
    card_names = {r["name"] for r in IJ.card_observations(spark, tiny_dir).select("name").distinct().collect()}
    legacy = {r["name"] for r in IJ.catalog_products(spark, tiny_dir).select("name").collect()}
    import hashlib

    rows = defaultdict(list)
    for r in stored:
        rows[r["product_id"]].append((r, False))
    for o in obs:
        pid = catalog.get(o["name"]) or hashlib.md5(o["name"].encode("utf-8")).hexdigest()
        o = dict(o, product_id=pid)
        rows[pid].append((o, True))
    want = []
    for pid, items in rows.items():
        items.sort(key=lambda x: _ord(x[0]))
        prev = None
        for r, is_obs in items:
            if is_obs:
                if prev is None:
                    reason = "new" if (r["name"] not in legacy and r["name"] not in card_names) else "backfill"
                    want.append((pid, r["run_id"], r["position"], r["price"], r["sale_price"], reason))
                elif (r["price"], r["sale_price"]) != (prev["price"], prev["sale_price"]):
                    want.append((pid, r["run_id"], r["position"], r["price"], r["sale_price"], "changed"))
            prev = r
    got = [(r["product_id"], r["run_id"], r["position"], r["price"], r["sale_price"], r["reason"]) for r in page_rows.collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_store_history_is_the_union(spark, tiny_dir):
    store, card_rows, page_rows = IJ.full_store(spark, tiny_dir), IJ.ingest_card_runs(spark, tiny_dir), IJ.ingest_page_runs(spark, tiny_dir)
    history = IJ.store_history(spark, tiny_dir)
    parts = IJ.import_legacy_store(spark, tiny_dir).unionByName(card_rows.drop("reason")).unionByName(page_rows.drop("reason"))
    assert sorted(history.collect()) == sorted(parts.collect())
    snapshot = sorted(IJ.latest_snapshot_upsert(spark, tiny_dir).collect())
    from shelfprice.operators.reports import latest_prices

    assert snapshot == sorted(latest_prices(history).collect())


@pytest.mark.parametrize("sf", ["sf0.01"])
def test_approximate_counts_within_five_percent(spark, small_dir, sf):
    con = duck(small_dir)
    exact = dict(con.sql(
        "SELECT run_id, count(DISTINCT name) FROM card_texts WHERE run_id IN (SELECT run_id FROM scrape_runs) GROUP BY 1"
    ).fetchall())
    approx = {r["run_id"]: r["products"] for r in IJ.approx_products_per_run(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    daily = IJ.approx_daily_sale_share(spark, small_dir).collect()
    exact_daily = {r["sale_date"]: (r["products"], r["on_sale"]) for r in IJ.daily_name_sale_share(spark, small_dir).collect()}
    assert {r["sale_date"] for r in daily} == set(exact_daily)
    for r in daily:
        p, s = exact_daily[r["sale_date"]]
        assert abs(r["products"] - p) <= 0.05 * p and abs(r["on_sale"] - s) <= 0.05 * max(s, 1)


def test_products_of_a_failed_run_stay_hidden(spark, tiny_dir):
    """A run fails before its marker is written; the next one brings the same new product, at a path given as a URI."""
    local = IJ.imported_store(spark, tiny_dir)
    store = type(local)(spark, f"file://{local.root}")
    assert store.latest_run() == local.latest_run() and store.catalog().count() == local.catalog().count() > 0
    seen = IJ.card_observations(spark, tiny_dir).limit(1).withColumn("name", F.lit("Made-up lamp for this test"))
    last = store.latest_run()
    of_run = lambda run: seen.withColumn("run_id", F.lit(run).cast("bigint"))
    added = CH.capture_run(store.products(), of_run(last + 1))
    store._write_partition(added, "history", "run_id", last + 1)
    store._update_products(store.manifest(), IJ.C.new_products(of_run(last + 1), store.catalog()), added, last + 1)
    assert store.catalog().filter("name like 'Made-up%'").count() == 0
    assert store.history().filter(F.col("run_id") == last + 1).count() == 0
    marker = store.runs().limit(1).withColumn("run_id", F.lit(last + 2).cast("bigint"))
    store.ingest_one(last + 2, of_run(last + 2), None, marker)
    assert [r["first_run_id"] for r in store.catalog().filter("name like 'Made-up%'").collect()] == [last + 2]


def test_stored_run_ids_are_bigint(spark, tiny_dir):
    for job in (IJ.ingest_card_runs, IJ.ingest_page_runs, IJ.latest_snapshot_upsert):
        assert dict(job(spark, tiny_dir).dtypes)["run_id"] == "bigint"


def test_a_stopped_sequence_goes_on_in_its_store(spark, tiny_dir):
    store = IJ.imported_store(spark, tiny_dir)
    IJ.ingest_run_sequence(spark, tiny_dir, store, stop_after=82)
    again = type(store)(spark, store.root)
    assert again.latest_run() == 82
    rows = IJ.ingest_run_sequence(spark, tiny_dir, again, stop_after=84)
    batch = IJ.ingest_card_runs(spark, tiny_dir).filter("run_id <= 84").select(*rows.columns)
    assert sorted(rows.collect(), key=str) == sorted(batch.collect(), key=str) != []
    assert again.latest_run() == 84


def test_a_batch_that_fails_before_its_commit_leaves_no_run(spark, tiny_dir, monkeypatch):
    store = IJ.imported_store(spark, tiny_dir)
    before = (store.latest_run(), store.history().count(), store.catalog().count())

    def fail(*_):
        raise OSError("made up for this test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_commit", fail)
        with pytest.raises(OSError):
            IJ.ingest_cards_into(store, spark, tiny_dir)
    assert before == (store.latest_run(), store.history().count(), store.catalog().count())
    IJ.ingest_cards_into(store, spark, tiny_dir)
    rows = store.history().filter("reason <> 'imported'")
    assert sorted(rows.collect(), key=str) == sorted(IJ.ingest_card_runs(spark, tiny_dir).select(*rows.columns).collect(), key=str)
    assert store.catalog().count() == store.catalog().select("name").distinct().count()


def test_a_run_rewrites_only_buckets_with_changes(spark, tiny_dir):
    """One product changes its price: the others keep their files, and the new run's work reads no older run."""
    store = IJ.imported_store(spark, tiny_dir)
    before, last = store.manifest(), store.latest_run()
    known = store.products().where("price > 1").orderBy("product_id").limit(1)
    seen = known.selectExpr(
        f"{last + 1}L as run_id", "observed_at + interval 1 day as observed_at", "page_id", "position", "name", "category", "link",
        "cast(price + 1 as decimal(12,2)) as price", "sale_price",
    )
    marker = store.runs().limit(1).withColumn("run_id", F.lit(last + 1).cast("bigint"))
    assert [r["reason"] for r in store.ingest_one(last + 1, seen, None, marker).collect()] == ["changed"]
    after = store.manifest()
    assert len(before) > 2 and [b for b in after if after[b] != before[b]] == [b for b in after if after[b] == last + 1] and list(after.values()).count(last + 1) == 1
    assert store.snapshot().where(F.col("run_id") == last + 1).count() == 1
    assert store.catalog().count() == store.products().count() == IJ.catalog_products(spark, tiny_dir).count()


def test_a_stored_row_between_two_equal_observations_counts(spark):
    """A lamp made up for this test costs 5, then 7 by the imported log, then 5 again; only the last is a change."""
    at = "timestamp'2024-01-0{} 08:00:00' as observed_at, {} as page_id, 0 as position, cast({} as decimal(12,2)) as price, cast(null as decimal(12,2)) as sale_price"
    catalog = spark.sql("select '1' as product_id, 'Made-up lamp' as name, '' as category, 'l' as link, 1L as first_run_id")
    log = spark.sql(f"select '1' as product_id, 1L as run_id, {at.format(1, '1L', 5)} union all select '1', 1L, {at.format(3, '1L', 7)}")
    runs = spark.sql("select id as run_id, timestamp'2024-01-01' as started_at, 'u' as username, 'cron' as execution_context from range(1, 5)")
    seen = " union all ".join(f"select {run}L as run_id, 'Made-up lamp' as name, '' as category, 'l' as link, {at.format(day, '1L', 5)}" for run, day in [(2, 2), (3, 4), (4, 5)])
    observations = spark.sql(seen)
    marked = CH.with_repeats(observations)
    assert sorted((r["run_id"], r["repeats"]) for r in marked.select("run_id", F.coalesce("repeats", F.lit(False)).alias("repeats")).collect()) == [(2, False), (3, True), (4, True)]
    store = IJ.Store(spark, IJ.fresh_folder(spark, "store"))
    store.import_legacy(catalog, log, runs.filter("run_id = 1"))
    added = store.ingest(observations, None, runs.withColumnRenamed("started_at", "observed_at"))
    assert [(r["run_id"], r["reason"]) for r in added.collect()] == [(3, "changed")]


def test_messages_get_the_latest_prices_with_their_run(spark):
    """A lamp made up for this test costs 5, then 4; messages see the new price before the run is committed."""
    row = "select {0}L as run_id, timestamp'2024-01-0{0} 08:00:00' as observed_at, 1L as page_id, 0 as position, {1}, cast({2} as decimal(12,2)) as price, cast(null as decimal(12,2)) as sale_price"
    catalog = spark.sql("select '1' as product_id, 'Made-up lamp' as name, '' as category, 'l' as link, 1L as first_run_id")
    runs = spark.sql("select id as run_id, timestamp'2024-01-01' as started_at, 'u' as username, 'cron' as execution_context from range(1, 3)")
    store = IJ.Store(spark, IJ.fresh_folder(spark, "store"))
    store.import_legacy(catalog, spark.sql(row.format(1, "'1' as product_id", 5)), runs.filter("run_id = 1"))
    seen = []

    def messages(catalog, latest, history, runs):
        seen.extend([catalog.count(), history.count(), [(r["run_id"], int(r["price"])) for r in latest.collect()]])
        return spark.sql("select 1L as subscriber_id, 'sms' as channel, 's' as subject, 'b' as body")

    observed = spark.sql(row.format(2, "'Made-up lamp' as name, '' as category, 'l' as link", 4))
    store.ingest_one(2, observed, None, runs.filter("run_id = 2").withColumnRenamed("started_at", "observed_at"), messages=messages)
    assert seen == [1, 2, [(2, 4)]]


def test_store_build_sorts_cards_before_their_shuffle(spark, tiny_dir):
    """Sorted by name first, since equal names and links side by side take half the space in a shuffle."""
    cards = tables.read_table(spark, tiny_dir, "card_texts")
    plan = marked_observations(cards, tables.read_scrape_runs(spark, tiny_dir))._jdf.queryExecution().optimizedPlan().toString()
    dealt, sort = plan.index("RepartitionByExpression"), plan.rindex("Sort [name")
    assert dealt < sort


def test_small_scans_hold_only_meanwhile(spark):
    with small_scans(spark):
        assert spark.conf.get(SCAN_SIZE) == "16m"
    assert spark.conf.get(SCAN_SIZE, None) is None
    spark.conf.set(SCAN_SIZE, "32m")
    try:
        with small_scans(spark):
            assert spark.conf.get(SCAN_SIZE) == "32m"
        assert spark.conf.get(SCAN_SIZE) == "32m"
    finally:
        spark.conf.unset(SCAN_SIZE)
