"""Tables of current rows by key, dealt into buckets of which a change rewrites only those it touches.

A manifest names for every bucket the version that wrote it last; the files are
at ``version=V/bucket=B`` below the table's folder.  Whoever keeps the manifest decides
what readers see, so a version that breaks off stays invisible and can be written again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.sources.paths import names_in, publish_text, read_text

Manifest = dict[int, int]


class Buckets:
    """A bucketed table; ``count`` is chosen so that one bucket fits in a task, and then stays."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, key: str, count: int):
        self.spark, self.folder, self.schema, self.key, self.count = spark, folder, schema, key, count

    def bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.count)).cast("int").alias("bucket")

    def read(self, manifest: Manifest) -> DataFrame:
        paths = [os.path.join(self.folder, f"version={version}", f"bucket={bucket}") for bucket, version in manifest.items()]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, manifest: Manifest, rows: DataFrame, version: int, aggregates: Callable[[], list[F.Column]], columns: list[str]) -> Manifest:
        """Adds rows, reduces each key to one row by ``aggregates`` and ``columns``, and returns the new manifest."""
        # At most one row for each bucket comes to the driver.
        touched = [r[0] for r in rows.select(self.bucket()).distinct().collect()]
        if not touched:
            return manifest
        prior = self.read({b: v for b, v in manifest.items() if b in touched})
        # Rows are reduced by key before they meet in their bucket, so no task holds all rows of a bucket.
        merged = prior.unionByName(rows, True).groupBy(self.key).agg(*aggregates()).select("*", self.bucket()).hint("rebalance", "bucket")
        path = os.path.join(self.folder, f"version={version}")
        merged.select("bucket", self.key, *columns).write.mode("overwrite").partitionBy("bucket").parquet(path)
        return manifest | {b: version for b in touched}


class Commits:
    """Manifests of one bucketed table, a file ``V.json`` for each version; the newest one counts."""

    def __init__(self, folder: str, table: Buckets):
        self.folder, self.table = folder, table

    def _file(self, version: int) -> str:
        return os.path.join(self.folder, f"{version}.json")

    def last(self) -> int:
        """The newest committed version, or -1."""
        names = names_in(self.table.spark, self.folder)
        return max((int(n.removesuffix(".json")) for n in names if not n.startswith(".")), default=-1)

    def manifest(self) -> Manifest:
        last = self.last()
        if last < 0:
            return {}
        commit = json.loads(read_text(self.table.spark, self._file(last)))
        self.table.count = commit["buckets"]
        return {int(bucket): version for bucket, version in commit["state"].items()}

    def publish(self, version: int, files: Manifest) -> None:
        publish_text(self.table.spark, self._file(version), json.dumps({"buckets": self.table.count, "state": files}))
