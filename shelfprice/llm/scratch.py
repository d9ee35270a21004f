"""Intermediate tables in the session's shared folder.

Jobs that read a result more than once, or that join a pre-aggregated table
back to its input, first write it as Parquet.  That cuts the lineage (a lost
executor costs one stage, not the job) and lets adaptive execution split hot
join keys, which it can't do for a side that is still partitioned from an
aggregation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfprice.session import small_batches, work_root


class Scratch:
    """Tables of one job run, below a new folder of its own."""

    def __init__(self, spark: SparkSession, job: str):
        small_batches(spark)
        self.spark = spark
        self.root = f"{work_root(spark).rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Writes a table and returns it as read from its files."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Deletes a table that this run wrote and no longer reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
