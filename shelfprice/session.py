"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "2000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
SCAN_SIZE = "spark.sql.files.maxPartitionBytes"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "shelfprice") -> SparkSession:
    """A session with the settings every job here relies on.

    UTC session time (dates are UTC dates of timestamps), AQE with skew-join
    splitting, and no UI.  On a cluster pass the cluster master and a shuffle
    partition count sized to the data instead of the local default.
    """
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder where jobs write tables: the session's checkpoint dir.

    On a cluster this must be a shared file system path set through
    ``spark.checkpoint.dir``.  Only a local session without the setting gets
    a fresh folder of its own, which is then registered as checkpoint dir.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running store jobs")
        root = tempfile.mkdtemp(prefix="shelfprice-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one job run."""
    return named_folder(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def named_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the work root that later jobs find again by its name."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, name)


def small_batches(spark: SparkSession) -> None:
    """Hands rows to Python a few MB at a time, unless the session sets its own sizes.

    Spark's default of 10,000 rows takes tens of MB of texts, several times over,
    in each task, and executors keep that memory for good.
    """
    for name, value in BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def small_scans(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Reads files in tasks of at most this size meanwhile, unless the session sets its own.

    Rows of texts take many times their compressed size in memory, so a task that sorts
    what it reads would spill at Spark's default of 128 MB.
    """
    if spark.conf.get(SCAN_SIZE, None) is not None:
        yield
        return
    spark.conf.set(SCAN_SIZE, size)
    try:
        yield
    finally:
        spark.conf.unset(SCAN_SIZE)
