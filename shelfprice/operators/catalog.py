"""Product identity: one product per exact name.

Imported catalogs keep their ids (the lowest id wins for a name listed
twice); a name first seen in a scrape gets the lowercase hex MD5 of its UTF-8
bytes, so equal names always get equal ids, on any run and any retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOG_COLS = ["product_id", "name", "category", "link", "first_run_id"]


def name_id(name) -> F.Column:
    """Product id of a scraped name: lowercase hex MD5 of the UTF-8 name."""
    return F.md5(name)


def catalog_products(legacy_catalog: DataFrame) -> DataFrame:
    """One row per exact name: the numerically lowest id and its row, other ids listed.

    The pick is a partial aggregation of one struct per name; ``duplicate_ids``
    holds the name's other ids in ascending numeric order.
    """
    num = F.col("product_id").cast("decimal(38,0)")
    row = F.struct(num.alias("_num"), F.col("product_id"), F.col("category"), F.col("link"), F.col("first_run_id"))
    grouped = legacy_catalog.groupBy("name").agg(
        F.min(row).alias("_first"),
        F.array_sort(F.collect_list(F.struct(num.alias("_num"), F.col("product_id")))).alias("_ids"),
    )
    return grouped.select(
        "name",
        F.col("_first.product_id").alias("product_id"),
        F.col("_first.category").alias("category"),
        F.col("_first.link").alias("link"),
        F.col("_first.first_run_id").alias("first_run_id"),
        F.transform(F.slice(F.col("_ids"), 2, F.greatest(F.size("_ids") - 1, F.lit(0))), lambda x: x["product_id"]).alias(
            "duplicate_ids"
        ),
    )


def canonical_ids(legacy_catalog: DataFrame) -> DataFrame:
    """(product_id, canonical_id): every imported id mapped to its name's lowest id."""
    products = catalog_products(legacy_catalog).select("name", F.col("product_id").alias("canonical_id"))
    return legacy_catalog.select("product_id", "name").join(products, "name").select("product_id", "canonical_id")


def resolve_products(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attaches product_id by exact name and flags names not in the catalog.

    ``catalog`` has one row per name (as ``catalog_products`` gives), which a task keeps
    at hand while observations pass by.  They aren't sorted, so a product shown on every
    page takes no more memory than others.
    """
    known = catalog.select(F.col("name").alias("_cname"), F.col("product_id").alias("_cid")).hint("shuffle_hash")
    joined = observations.join(known, observations["name"] == known["_cname"], "left")
    return joined.select(
        "run_id", "observed_at", "page_id", "position", "name",
        F.coalesce(F.col("_cid"), name_id(F.col("name"))).alias("product_id"),
        F.col("_cid").isNull().alias("is_new"),
        "price", "sale_price",
        *[c for c in observations.columns if c in ("category", "link")],
    )


def first_sightings(observations: DataFrame) -> DataFrame:
    """Per name, category, link and run of its first row (observed_at, run_id, page_id, position)."""
    row = F.struct("observed_at", "run_id", "page_id", "position", "category", "link")
    first = observations.groupBy("name").agg(F.min(row).alias("_f"))
    return first.select(
        name_id(F.col("name")).alias("product_id"),
        "name",
        F.col("_f.category").alias("category"),
        F.col("_f.link").alias("link"),
        F.col("_f.run_id").alias("first_run_id"),
    )


def new_products(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog rows for names not in the catalog, fixed at first sight and never updated.

    Observations are reduced to one row per name before they meet the catalog, so no
    task holds all rows of a product shown on every page.
    """
    return first_sightings(observations).join(catalog.select("name"), "name", "left_anti").select(*CATALOG_COLS)


def catalog_upsert(catalog: DataFrame, observations: DataFrame) -> DataFrame:
    """The catalog plus a row for each observed name not in it; existing rows never change."""
    return catalog.select(*CATALOG_COLS).unionByName(new_products(observations, catalog))
