"""Keeps what every store location has in stock, from product API responses as they arrive.

The table has one row per location and product id: its last check by request time,
then by response id.  That is a maximum over all checks, so neither the order
of arrival nor the size of a batch changes it, and a response that arrives late
never replaces a newer check.  Each batch first reduces its own checks to one a
product, then rewrites only the buckets with a product it brought.

Failed and unreadable responses change no stock; they are kept at ``rejects/batch_id=B``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice import schemas as S
from shelfprice.sources import api
from shelfprice.sources.buckets import Buckets, Commits

PLACE = ["location_id", "id"]
CHECK = ["requested_at", "response_id", "in_stock", "quantity", "title", "offer", "price"]
STOCK = (
    "place struct<location_id: int, id: bigint>, requested_at timestamp, response_id bigint, "
    "in_stock boolean, quantity int, title string, offer string, price string"
)
REJECTS = "response_id bigint, status int, body string, batch_id bigint"
BUCKETS = 8


class StockTable:
    """The stock table in buckets at ``stock``, rejects, and commit files that name the buckets' current files."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root = spark, root
        self.stock = Buckets(spark, os.path.join(root, "stock"), STOCK, "place", buckets)
        self.commits = Commits(os.path.join(root, "commits"), self.stock)

    def add(self, responses: DataFrame, batch_id: int) -> None:
        """Takes in a batch of responses; a repeated batch replaces what it wrote."""
        last = lambda: [F.max(F.struct(*CHECK)).alias("_last")]
        failed = api.failed_responses(responses)
        unreadable = api.malformed_responses(responses).select("response_id", F.lit(200).alias("status"), "body")
        failed.unionByName(unreadable).write.mode("overwrite").parquet(os.path.join(self.root, "rejects", f"batch_id={batch_id}"))
        checks = api.stock_checks(responses).groupBy(F.struct(*PLACE).alias("place")).agg(*last()).select("place", "_last.*").persist()
        try:
            files = self.stock.merge(self.commits.manifest(), checks, batch_id, last, ["_last.*"])
        finally:
            checks.unpersist()
        self.commits.publish(batch_id, files)

    def current(self) -> DataFrame:
        """Every product checked at a location, as of the last committed batch."""
        rows = self.stock.read(self.commits.manifest())
        return rows.select("place.*", F.col("requested_at").alias("checked_at"), *CHECK[2:])

    def rejects(self) -> DataFrame:
        """Responses of committed batches that told nothing about stock."""
        last = self.commits.last()
        if last < 0:
            return self.spark.createDataFrame([], REJECTS).drop("batch_id")
        return self.spark.read.schema(REJECTS).parquet(os.path.join(self.root, "rejects")).filter(F.col("batch_id") <= last).drop("batch_id")


def run_stock_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, max_files: int | None = None, file_glob: str | None = None) -> StockTable:
    """Streams every response landed so far into the stock table at ``root``, and returns it."""
    reader = spark.readStream.schema(S.API_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    table = StockTable(spark, root)
    query = reader.parquet(landing).writeStream.foreachBatch(table.add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return table
