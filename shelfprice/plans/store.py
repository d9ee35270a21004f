"""The price store on Parquet: change-only history, current products, raw observations,
rejects, messages and run markers.

Layout under one root folder (a shared file system path on a cluster)::

    history/run_id=N/            stored price rows with the reason they were kept
    products/version=N/bucket=B/ catalog and latest price rows of a bucket of products, as run N left them
    observations/run_id=N/       clean observations of each ingested run; ``repeats`` marks those that can't be changes
    rejects/run_id=N/            card rows whose texts could not be parsed
    outbox/run_id=N/             messages written for the store as it stood after run N
    history_rejects/             imported log rows with unknown product ids
    card_counts/run_id=N/        cards found per page (page-snapshot runs)
    commits/N.json               one file for each ingest: the markers of its runs, N the newest, and the
                                 manifest: for every bucket of products the run that wrote it last

Re-running a run rewrites its own folders only.  An ingest's commit file appears
last and at once: either all of its runs are committed or none, and readers see
only rows of committed runs.  Runs not newer than the store's latest run are
refused, so a replay writes nothing.

A run is ingested against the current products alone.  The manifest names their files,
so the work doesn't grow with the number of earlier runs, and only buckets with a
changed product are written again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfprice import schemas as S
from shelfprice.functions.order import ORD
from shelfprice.operators import catalog as C
from shelfprice.operators import changes as CH
from shelfprice.session import small_scans
from shelfprice.sources.buckets import Buckets, Manifest
from shelfprice.sources.paths import names_in, publish_text, read_text

HISTORY_COLS = CH.HISTORY_COLS
CHANGE_COLS = HISTORY_COLS + ["reason"]
MARKER_COLS = ["run_id", "observed_at", "username", "execution_context"]
SEEN = StructType([f for f in S.OBSERVATIONS if f.name in ("run_id", "name")])
OUTBOX = StructType([S.OBSERVATIONS["run_id"], *S.OUTBOX])
WRITTEN = StructType([*S.CHANGES]).add("product", StructType([f for f in S.LEGACY_CATALOG if f.name in ("name", "category", "link")]))
MARKED = StructType([*S.OBSERVATIONS]).add("repeats", "boolean")
COMMIT = StructType([StructField("runs", ArrayType(S.RUNS))])
BUCKETS = 8


class Store:
    """A store rooted at one folder.

    ``buckets`` is how many parts a new store deals its products into; choose it so that
    one part fits in a task.  An existing store keeps its own number.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = buckets

    def path(self, table: str) -> str:
        return os.path.join(self.root, table)

    def exists(self, table: str) -> bool:
        return bool(names_in(self.spark, self.path(table)))

    def _write(self, df: DataFrame, table: str, partition: str | None, mode: str = "overwrite", arranged: bool = False) -> None:
        if partition and not arranged:
            # Rebalance on the partition column: AQE packs each run into few
            # files and still splits a run too large for one task.
            df = df.hint("rebalance", partition)
        w = df.write.mode(mode).option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
        if partition:
            w = w.partitionBy(partition)
        w.parquet(self.path(table))

    def read(self, table: str, schema=None) -> DataFrame:
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(self.path(table))

    # -- committed views -------------------------------------------------
    def runs(self) -> DataFrame:
        """Markers of committed runs."""
        commits = self.spark.read.schema(COMMIT).json(self.path("commits"))
        return commits.select(F.inline("runs")).select(*MARKER_COLS)

    def latest_run(self) -> int | None:
        """The newest committed run, read from the names of the commit files without a Spark job."""
        return max((int(n.removesuffix(".json")) for n in names_in(self.spark, self.path("commits")) if not n.startswith(".")), default=None)

    def _commit(self, markers: DataFrame, upto: int, files: Manifest) -> None:
        """Makes runs visible, all at once, with the manifest of current product files."""
        lines = [r[0] for r in markers.select(F.to_json(F.struct(*MARKER_COLS))).collect()]
        commit = {"buckets": self.buckets, "products": files, "runs": [json.loads(line) for line in lines]}
        publish_text(self.spark, self._commit_file(upto), json.dumps(commit))

    def _commit_file(self, run: int) -> str:
        return os.path.join(self.path("commits"), f"{run}.json")

    def history(self) -> DataFrame:
        """Stored price rows of committed runs, with the reason each was kept."""
        rows = self.read("history", S.CHANGES)
        return rows.join(self.runs().select("run_id"), "run_id", "left_semi").select(*CHANGE_COLS)

    def _of_committed_runs(self, table: str, schema: StructType) -> DataFrame:
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.read(table, schema).join(self.runs().select("run_id"), "run_id", "left_semi").select(*schema.names)

    def cards_of_runs(self, table: str) -> DataFrame:
        """Run and name of the cards of committed runs in ``observations`` or ``rejects``."""
        return self._of_committed_runs(table, SEEN)

    def outbox(self) -> DataFrame:
        """Messages of committed runs."""
        return self._of_committed_runs("outbox", OUTBOX)

    def manifest(self, run: int | None = None) -> Manifest:
        """For every bucket of products the run that wrote it last, as of a committed run (default: the latest)."""
        run = self.latest_run() if run is None else run
        if run is None:
            return {}
        commit = json.loads(read_text(self.spark, self._commit_file(run)))
        self.buckets = commit["buckets"]
        return {int(bucket): wrote for bucket, wrote in commit["products"].items()}

    def _current(self) -> Buckets:
        return Buckets(self.spark, self.path("products"), S.PRODUCTS, "product_id", self.buckets)

    def products(self) -> DataFrame:
        """Every product with its latest stored price row, as of the latest committed run."""
        return self._current().read(self.manifest())

    def catalog(self) -> DataFrame:
        """Imported products, and those first seen in a committed run."""
        return self.products().select(*C.CATALOG_COLS)

    def snapshot(self) -> DataFrame:
        """Latest stored row per product as of the latest committed run."""
        return self.products().where("observed_at is not null").select(*HISTORY_COLS)

    # -- writes ----------------------------------------------------------
    def import_legacy(self, legacy_catalog: DataFrame, legacy_history: DataFrame, runs: DataFrame) -> None:
        """Imports a legacy catalog and log: one product per name, ids merged, markers copied."""
        products = C.catalog_products(legacy_catalog)
        canonical = C.canonical_ids(legacy_catalog)
        rows, unknown = CH.import_history(legacy_history, legacy_catalog, canonical)
        rows = rows.withColumn("reason", F.lit("imported"))
        self._write(rows.select(*CHANGE_COLS), "history", "run_id")
        self._write(unknown, "history_rejects", None)
        last = legacy_history.agg(F.max("run_id")).first()[0]
        files = self._update_products({}, products, self.read("history", S.CHANGES), last)
        markers = runs.filter(F.col("run_id") <= F.lit(last)).select(
            "run_id", F.col("started_at").alias("observed_at"), "username", "execution_context"
        )
        self._commit(markers, last, files)

    def partition_path(self, table: str, column: str, value: int) -> str:
        return os.path.join(self.path(table), f"{column}={value}")

    def _write_partition(self, df: DataFrame, table: str, column: str, value: int) -> None:
        """Overwrites one partition folder; re-running the same run rewrites only it."""
        df.drop(column).write.mode("overwrite").parquet(self.partition_path(table, column, value))

    def stage(self, observations: DataFrame, rejects: DataFrame) -> None:
        """Writes observations and rejects of runs to come; they stay invisible until the runs are committed."""
        self._write(observations, "observations", "run_id")
        self._write(rejects, "rejects", "run_id")

    def ingest_one(
        self,
        run_id: int,
        observations: DataFrame,
        rejects: DataFrame | None,
        marker: DataFrame,
        staged: bool = False,
        messages: Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Ingests one run against the latest-price snapshot; returns the rows written.

        Each table gets the run's own partition folder, so the write never
        overwrites a path its plan reads.  A run not newer than the store's
        latest run writes nothing.  ``staged`` says the run's observations and
        rejects already sit in the store's own tables (written ahead, invisible
        until the run marker exists).  ``messages`` takes the catalog, latest
        prices, history and run markers as they stand with this run; what it returns goes to the outbox.
        """
        latest = self.latest_run()
        if latest is not None and run_id <= latest:
            return self.spark.createDataFrame([], S.CHANGES)
        files = self.manifest(latest)
        products = self._current().read(files)
        self._write_partition(CH.capture_run(products, observations), "history", "run_id", run_id)
        if not staged:
            self._write_partition(observations, "observations", "run_id", run_id)
            if rejects is not None:
                self._write_partition(rejects, "rejects", "run_id", run_id)
        written = self.spark.read.schema(WRITTEN).parquet(self.partition_path("history", "run_id", run_id)).withColumn(
            "run_id", F.lit(run_id).cast("bigint")
        )
        fresh = written.where("reason = 'new'").select("product_id", "product.*", F.col("run_id").alias("first_run_id"))
        files = self._update_products(files, fresh, written, run_id)
        if messages is not None:
            current = self._current().read(files)
            sent = messages(
                current.select(*C.CATALOG_COLS),
                current.where("observed_at is not null").select(*HISTORY_COLS),
                self.history().unionByName(written.select(*CHANGE_COLS)),
                self.runs().unionByName(marker.select(*MARKER_COLS)),
            )
            self._write_partition(sent, "outbox", "run_id", run_id)
        self._commit(marker, run_id, files)
        return written.select(*CHANGE_COLS)

    def _telling(self, observations: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
        """The observations that can be changes or first sights: all but repeats.

        Where stored rows of a product are as late as the observations, one may lie between
        a repeat and the row before it, so all of that product's observations count.
        """
        since = observations.agg(F.min("observed_at")).scalar()
        late = history.filter(F.col("observed_at") >= since).join(catalog, "product_id").select("name", F.lit(True).alias("_late")).distinct()
        if late.isEmpty():
            return observations.filter(~F.col("repeats"))
        return observations.join(late, "name", "left").filter(~F.col("repeats") | F.col("_late")).drop("_late")

    def _update_products(self, files: Manifest, fresh: DataFrame, changes: DataFrame, run: int) -> Manifest:
        """Merges new products and stored price rows into the current products; returns the manifest after ``run``."""
        rows = fresh.select(*C.CATALOG_COLS).unionByName(changes.select(*HISTORY_COLS), True)
        reduce = lambda: [
            F.max(F.when(F.col("first_run_id").isNotNull(), F.struct("name", "category", "link", "first_run_id"))).alias("_product"),
            F.max(F.when(F.col("observed_at").isNotNull(), F.struct(*ORD))).alias("_latest"),
        ]
        return self._current().merge(files, rows, run, reduce, ["_product.*", "_latest.*"])

    def ingest(
        self,
        observations: DataFrame,
        rejects: DataFrame | None,
        run_markers: DataFrame,
        card_counts: DataFrame | None = None,
    ) -> DataFrame:
        """Ingests committed runs newer than the store's latest run; returns the rows written.

        ``observations`` are clean observations (with category and link), with
        ``repeats`` if that is known, and are written in the partitions they come in;
        ``run_markers`` the markers of the runs to ingest.  Older or replayed
        runs are dropped first, so ingesting twice writes nothing.
        """
        latest = self.latest_run()
        fresh_runs = run_markers if latest is None else run_markers.filter(F.col("run_id") > F.lit(latest))
        fresh_runs = fresh_runs.select(*MARKER_COLS)
        # The marker list is tiny; collecting run ids is the only driver-side step.
        run_ids = sorted(r[0] for r in fresh_runs.select("run_id").distinct().collect())
        if not run_ids:
            return self.spark.createDataFrame([], S.CHANGES)
        keep = F.col("run_id").isin(run_ids)
        # Raw observations are written first (invisible until the run markers
        # exist) and every later step reads them back instead of recomputing.
        marked = observations if "repeats" in observations.columns else CH.with_repeats(observations)
        with small_scans(self.spark):
            self._write(marked.filter(keep), "observations", "run_id", arranged=True)
        obs = self.read("observations", MARKED).filter(keep)
        if rejects is not None:
            self._write(rejects.filter(keep), "rejects", "run_id")
        files = self.manifest(latest)
        catalog = self._current().read(files)
        history = self.history().select(*HISTORY_COLS)
        telling = self._telling(obs, history, catalog)
        resolved = C.resolve_products(telling, catalog.select("product_id", "name"))
        changes = CH.capture(history, resolved)
        fresh_products = C.new_products(telling, catalog.select("name"))

        # Materialise each run's output before writing under paths its plan reads.
        changes = changes.checkpoint(eager=True)
        fresh_products = fresh_products.checkpoint(eager=True)
        self._write(changes.select(*CHANGE_COLS), "history", "run_id")
        if card_counts is not None:
            self._write(card_counts.filter(keep), "card_counts", "run_id")
        last = run_ids[-1]
        files = self._update_products(files, fresh_products, changes, last)
        self._commit(fresh_runs, last, files)
        return self.read("history", S.CHANGES).filter(keep).select(*CHANGE_COLS)
