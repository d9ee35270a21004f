"""The neighbour scan, split by day, gives what one window for each key gives."""

from pyspark.sql import functions as F

from shelfprice.functions.order import window_by
from shelfprice.functions.sequence import with_neighbors
from shelfprice.plans import ingest_jobs as IJ


def test_scan_matches_a_plain_window(spark, tiny_dir):
    rows = IJ.resolve_products(spark, tiny_dir).select(
        "product_id", "run_id", "observed_at", "page_id", "position", "price", "sale_price"
    )
    rows = rows.unionByName(rows.limit(5).withColumn("product_id", F.lit(None).cast("string")))
    found = with_neighbors(rows, "product_id", prev_cols=["price", "run_id"], next_cols=["observed_at"], rank=True)
    w = window_by("product_id")
    plain = rows.select(
        "*",
        F.lag("run_id").over(w).isNotNull().alias("_has_prev"), F.lag("price").over(w).alias("_prev_price"), F.lag("run_id").over(w).alias("_prev_run_id"),
        F.lead("run_id").over(w).isNotNull().alias("_has_next"), F.lead("observed_at").over(w).alias("_next_observed_at"), F.row_number().over(w).alias("_seq"),
    )
    assert sorted(found.collect(), key=str) == sorted(plain.collect(), key=str)


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_scan_shuffles_rows_once(spark):
    """One shuffle for the rows, and three for the days: to sum them up, to put them in order, to bring them back."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows = spark.range(9).select((F.col("id") % 3).alias("key"), F.timestamp_seconds("id").alias("at"))
        assert _shuffles(with_neighbors(rows, "key", prev_cols=["at"], order=["at"])) == 4
    finally:
        spark.conf.set(limit, before)
