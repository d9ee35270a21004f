"""Typed scans of the stored tables, with validation into reject outputs.

Every scan applies an explicit schema, so a file with drifting types fails
loudly instead of silently changing the data model.  Validating readers
return a ``Checked`` pair: the rows that pass and the rows set apart.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice import schemas as S

TABLE_SCHEMAS: dict[str, StructType] = {
    "scrape_runs": S.SCRAPE_RUNS,
    "legacy_catalog": S.LEGACY_CATALOG,
    "legacy_history": S.HISTORY,
    "card_texts": S.CARD_TEXTS,
    "listing_pages": S.LISTING_PAGES,
    "watchlist": S.WATCHLIST,
    "subscribers": S.SUBSCRIBERS,
    "api_responses": S.API_RESPONSES,
}


class Checked(NamedTuple):
    """Rows that passed validation and the rows set apart."""

    rows: DataFrame
    rejects: DataFrame


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Scan ``<folder>/<table>.parquet`` with the table's fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(folder, table))


def split_valid(df: DataFrame, valid: Column) -> Checked:
    """Split a frame on a predicate; NULL counts as invalid."""
    ok = F.coalesce(valid, F.lit(False))
    return Checked(df.filter(ok), df.filter(~ok))


def read_legacy_catalog(spark: SparkSession, folder: str) -> Checked:
    """Imported catalog; rows without id, name or first run, or with a non-numeric id, are rejected."""
    df = read_table(spark, folder, "legacy_catalog")
    valid = (
        F.col("product_id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("first_run_id").isNotNull()
        & F.col("product_id").rlike(r"^[0-9]+$")
    )
    return split_valid(df, valid)


def read_legacy_history(spark: SparkSession, folder: str) -> Checked:
    """Imported change-only price log; rows without product, run or time are rejected."""
    df = read_table(spark, folder, "legacy_history")
    valid = F.col("product_id").isNotNull() & F.col("run_id").isNotNull() & F.col("observed_at").isNotNull()
    return split_valid(df, valid)


def read_scrape_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Committed run markers: a run id present here is a committed run."""
    return read_table(spark, folder, "scrape_runs")


def committed_runs_upto(spark: SparkSession, folder: str, last_run: int | None) -> DataFrame:
    """Committed runs with run_id <= last_run (all when None)."""
    runs = read_scrape_runs(spark, folder)
    return runs if last_run is None else runs.filter(F.col("run_id") <= F.lit(last_run))
