"""Physical plan checks: Python stays out of the relational operators."""

import pytest

from shelfprice.plans import ingest_jobs as IJ
from shelfprice.plans import legacy_reports as L
from shelfprice.sources import cards

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [L.top_deals, L.watchlist_hits, L.price_changes_latest_run, L.kpi_bands, L.daily_sale_share, L.price_points,
     L.top_deals_per_run, IJ.card_observations, IJ.compact_history, IJ.capture_changes],
    ids=lambda j: j.__name__,
)
def test_no_python_in_relational_plans(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_parsing_is_the_one_python_stage(spark, tiny_dir):
    plan = _plan(IJ.page_observations(spark, tiny_dir))
    assert "MapInArrow" in plan
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython"))


def test_scans_are_pruned_and_filtered(spark, tiny_dir):
    plan = L.recent_history(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(product_id)" in plan
    # The catalog scan reads only the columns the report and the validation need.
    deals = _plan(L.top_deals(spark, tiny_dir))
    assert "ReadSchema: struct<product_id:string,name:string,link:string,first_run_id:bigint>" in deals


def test_card_copies_are_removed_after_the_shuffle(spark, tiny_dir):
    # Leaves come last: nothing may collect all of a task's landed rows before they are dealt out.
    plan = _plan(IJ.card_observations(spark, tiny_dir))
    assert plan.rindex("Aggregate") < plan.rindex("Exchange hashpartitioning(run_id")


def test_tasks_hold_a_bounded_number_of_cards(spark, tiny_dir, monkeypatch):
    """Spark would pack these few rows into one task; cards are dealt out by their number instead."""
    landed, runs = IJ._t(spark, tiny_dir, "card_texts"), IJ._runs(spark, tiny_dir)
    monkeypatch.setattr(cards, "TASK_ROWS", landed.count() // 20)
    for found in (cards.card_observations(landed, runs), cards.marked_observations(landed, runs)):
        assert found.rdd.getNumPartitions() >= 20


def test_pages_reach_python_in_small_batches(spark, tiny_dir):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(size)
    IJ.page_rejects(spark, tiny_dir)
    assert spark.conf.get(size) == "4m"


def test_card_ingest_keeps_no_copy_of_all_cards(spark, tiny_dir):
    class Planned:
        def ingest(self, observations, rejects, markers):
            return _plan(observations) + _plan(rejects)

    assert "InMemoryTableScan" not in IJ.ingest_cards_into(Planned(), spark, tiny_dir)


def _without_broadcasts(spark, job, *args) -> str:
    """The plan of a job whose catalog is too large to send to every task."""
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")
    try:
        return _plan(job(spark, *args))
    finally:
        spark.conf.set(size, before)


def test_observations_are_reduced_by_name_before_they_meet_the_catalog(spark, tiny_dir):
    plan = _without_broadcasts(spark, IJ.new_products, tiny_dir)
    assert plan.index("LeftAnti") < plan.index("Aggregate")


def test_observations_are_not_sorted_to_find_their_products(spark, tiny_dir):
    plan = _without_broadcasts(spark, IJ.resolve_products, tiny_dir)
    assert "ShuffledHashJoin" in plan[:plan.index("LeftOuter")]
