"""Change capture and reports on the hand fixture."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfprice.operators import catalog as C
from shelfprice.operators import changes as CH
from shelfprice.operators import reports, timeline
from tests import fixture


@pytest.fixture(scope="module")
def store(spark):
    obs = fixture.observations(spark)
    resolved = C.resolve_products(obs, fixture.empty_catalog(spark))
    history = CH.compact_history(resolved).cache()
    catalog = C.new_products(obs, fixture.empty_catalog(spark)).cache()
    return catalog, history


def _by_name(df, catalog, *cols):
    named = df.join(catalog.select("product_id", F.col("name").alias("_n")), "product_id")
    return {r["_n"]: tuple(r[c] for c in cols) for r in named.collect()}


def test_compaction_keeps_changes_only(store):
    catalog, history = store
    assert history.count() == 14
    counts = {r["_n"]: r["count"] for r in history.join(catalog.select("product_id", F.col("name").alias("_n")), "product_id").groupBy("_n").count().collect()}
    assert counts == {"alpha": 2, "bravo": 3, "charlie": 2, "delta": 1, "echo": 1, "foxtrot": 1, "golf": 1, "hotel": 3}


def test_compaction_is_idempotent(store, spark):
    _, history = store
    again = CH.compact_history(history)
    assert sorted(again.collect()) == sorted(history.collect())


def test_compaction_ignores_input_order_and_partitioning(spark, store):
    _, history = store
    obs = fixture.observations(spark)
    shuffled = C.resolve_products(obs.repartition(5).orderBy(F.rand(7)), fixture.empty_catalog(spark))
    assert sorted(CH.compact_history(shuffled).collect()) == sorted(history.collect())


def test_top_deals(store):
    catalog, history = store
    deals = reports.top_deals(catalog, history).collect()
    got = [(r["name"], r["discount_pct"]) for r in deals]
    ab = sorted(["alpha", "bravo"], key=lambda n: [r["product_id"] for r in deals if r["name"] == n][0])
    assert got == [(ab[0], 30), (ab[1], 30), ("delta", 26)]
    assert [r["name"] for r in reports.top_deals(catalog, history, limit=1).collect()] == [ab[0]]


def test_watchlist_hits(spark, store):
    catalog, history = store
    hits = reports.watchlist_hits(catalog, history, fixture.watchlist(spark)).collect()
    assert sorted((r["name"], r["effective_price"]) for r in hits) == [("alpha", D("14.00")), ("hotel", D("15.00"))]
    exact = reports.watchlist_hits(catalog, history, fixture.watchlist(spark), case_sensitive=True).collect()
    assert [r["name"] for r in exact] == ["alpha"]


def test_price_changes_both_scopes(spark, store):
    catalog, history = store
    runs = fixture.runs(spark)
    two = _by_name(reports.price_changes(catalog, history, runs, "last_two_runs"), catalog, "gouge_type")
    assert two == {"bravo": (1,), "charlie": (2,), "hotel": (None,)}
    latest = _by_name(reports.price_changes(catalog, history, runs, "latest_run"), catalog, "gouge_type")
    assert latest == {"bravo": (1,), "charlie": (2,), "hotel": (None,), "alpha": (None,)}


def test_kpis(store):
    _, history = store
    row = reports.kpi_bands(history).first()
    assert (row["percent_discounted"], row["average_discount"]) == (43, 26)
    assert (row["percent_band"], row["average_band"]) == ("orange", "orange")


def test_kpis_on_empty_history(spark, store):
    _, history = store
    row = reports.kpi_bands(history.limit(0)).first()
    assert row["percent_discounted"] is None and row["percent_band"] is None


def test_daily_sale_share(store):
    _, history = store
    got = [(r["products"], r["on_sale"], str(r["sale_pct"])) for r in reports.daily_sale_share(history).collect()]
    assert got == [(6, 2, "33.33"), (3, 1, "33.33"), (5, 3, "60.00")]


def test_price_points(store):
    catalog, history = store
    points = timeline.price_points(history, "2024-01-05")
    assert points.count() == 22
    alpha = _by_name(points, catalog, "point")
    rows = sorted(
        (r["point_date"], r["effective_price"], r["date_label"])
        for r in points.join(catalog.filter(F.col("name") == "alpha"), "product_id").collect()
    )
    assert rows == [
        (dt.date(2024, 1, 1), D("20.00"), "01-01"),
        (dt.date(2024, 1, 3), D("14.00"), "01-03"),
        (dt.date(2024, 1, 5), D("14.00"), "01-05"),
    ]
    assert alpha


def test_price_timeline_steps(store):
    catalog, history = store
    tl = timeline.price_timeline(history, "2024-01-05").join(catalog.filter(F.col("name") == "hotel"), "product_id")
    got = sorted((r["step"], r["valid_from"], r["valid_to"]) for r in tl.collect())
    assert got == [
        (1, dt.date(2024, 1, 1), dt.date(2024, 1, 2)),
        (2, dt.date(2024, 1, 2), dt.date(2024, 1, 3)),
        (3, dt.date(2024, 1, 3), dt.date(2024, 1, 5)),
    ]


def test_capture_against_store(spark, store):
    """Run 3 against runs 1-2 as stored: same rows as the one-pass compaction."""
    catalog, history = store
    obs = fixture.observations(spark)
    resolved = C.resolve_products(obs, fixture.empty_catalog(spark))
    stored = history.filter(F.col("run_id") <= 2)
    got = CH.capture(stored, resolved.filter(F.col("run_id") == 3))
    want = history.filter(F.col("run_id") == 3)
    assert sorted(got.drop("reason").collect()) == sorted(want.collect())
    reasons = dict((r["product_id"], r["reason"]) for r in got.collect())
    names = dict((r["product_id"], r["name"]) for r in catalog.collect())
    assert {names[k]: v for k, v in reasons.items()}["echo"] == "new"


def test_repeated_new_name_in_one_run_is_one_product(spark):
    obs = fixture.observations(spark)
    twice = obs.unionByName(obs.filter(F.col("name") == "echo").withColumn("position", F.lit(99)))
    resolved = C.resolve_products(twice, fixture.empty_catalog(spark))
    assert resolved.filter(F.col("name") == "echo").select("product_id").distinct().count() == 1
    assert C.new_products(twice, fixture.empty_catalog(spark)).filter(F.col("name") == "echo").count() == 1


def test_repeats_are_dropped_before_rows_are_put_in_order(spark, monkeypatch):
    """Of ten equal prices made up for this test, all in one week, only the first is compared across days."""
    rows = spark.range(10).selectExpr(
        "'p' as product_id", "id as run_id", "timestamp'2024-01-01' + make_interval(0, 0, 0, 0, cast(id * 12 as int)) as observed_at", "id as page_id",
        "0 as position", "cast(5 as decimal(12,2)) as price", "cast(null as decimal(12,2)) as sale_price",
    )
    compared, scan = [], CH.with_previous
    monkeypatch.setattr(CH, "with_previous", lambda df, *rest: compared.append(df.count()) or scan(df, *rest))
    assert [r["run_id"] for r in CH.compact_history(rows).collect()] == [0]
    assert compared == [1]
