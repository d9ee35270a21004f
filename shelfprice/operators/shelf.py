"""What the shop shows against what is stored: products gone or renamed, watched names without a product.

Listing pages and browser-read cards space names differently, so names are
compared here with each run of white space as one space and none outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def evenly_spaced(name: Column) -> Column:
    """The name with single spaces; no-break spaces count as white space."""
    return F.trim(F.regexp_replace(name, r"(?U)\s+", " "))


def off_shelf_products(catalog: DataFrame, snapshot: DataFrame, seen: DataFrame) -> DataFrame:
    """Catalog products without a card in the latest run that showed any.

    ``seen`` holds run_id and name of every card.  ``missed_runs`` counts the
    runs with cards since the product was last seen, all of them if it never was.
    """
    named = seen.filter(F.col("name").isNotNull())
    newest_first = Window.orderBy(F.col("run_id").desc())  # one row per run
    shown = named.select("run_id").distinct().select(
        F.col("run_id").alias("last_seen_run_id"), (F.row_number().over(newest_first) - 1).alias("_later")
    )
    last_seen = named.groupBy(evenly_spaced(F.col("name")).alias("_spaced")).agg(F.max("run_id").alias("last_seen_run_id"))
    runs = shown.agg(F.count(F.lit(1))).scalar()
    return (
        catalog.select("product_id", "name", evenly_spaced(F.col("name")).alias("_spaced"))
        .join(last_seen, "_spaced", "left")
        .join(shown, "last_seen_run_id", "left")
        .withColumn("missed_runs", F.coalesce("_later", runs).cast("bigint"))
        .filter(F.col("missed_runs") > 0)
        .join(snapshot.select("product_id", "price", "sale_price"), "product_id", "left")
        .select("product_id", "name", "last_seen_run_id", "missed_runs", "price", "sale_price")
    )


def unmatched_watchlist(catalog: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Watched names that equal no product name ignoring case, so that they never alert.

    ``suggestions`` lists the products whose names differ only in case and white space.
    """
    watched = watchlist.select("subscriber_id", "name").distinct().withColumn("_key", F.lower("name"))
    unmatched = watched.join(catalog.select(F.lower("name").alias("_key")), "_key", "left_anti")
    alike = F.lower(evenly_spaced(F.col("name"))).alias("_alike")
    meant = catalog.groupBy(alike).agg(F.array_sort(F.collect_set("name")).alias("_names"))
    return unmatched.select("subscriber_id", "name", alike).join(meant, "_alike", "left").select(
        "subscriber_id", "name", F.coalesce("_names", F.array().cast("array<string>")).alias("suggestions")
    )


def _words(name: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(name), r"(?U)\s+"), lambda word: word != ""))


def _containing(products: DataFrame) -> DataFrame:
    """Pairs of different products (``small``, ``large``) where ``large`` has every word of ``small``.

    A product meets only those with the rarest of its words, so words that
    many names share bring together no more than they must.
    """
    held = products.select(F.struct(*products.columns).alias("large"), F.explode("words").alias("word"))
    rarity = held.groupBy("word").agg(F.count(F.lit(1)).alias("names"))
    rarest = held.join(rarity, "word").groupBy(F.col("large.product_id").alias("product_id")).agg(F.min(F.struct("names", "word"))["word"].alias("word"))
    small = products.select("product_id", F.struct(*products.columns).alias("small")).join(rarest, "product_id").select("small", "word")
    inside = F.size(F.array_except("small.words", "large.words")) == 0
    return small.join(held, "word").filter(inside & (F.col("small.product_id") != F.col("large.product_id"))).select("small", "large")


def renamed_products(catalog: DataFrame, history: DataFrame, seen: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Products that ended before another began whose name has the same words, or some more or fewer.

    ``seen`` holds run_id and name of every card.  Of several successors the one
    seen first counts.  ``watchers`` is how many subscribers wait for the old name.
    """
    runs = [F.min("run_id").alias("_first"), F.max("run_id").alias("_last")]
    shown = seen.groupBy("name").agg(*runs)
    stored = history.groupBy("product_id").agg(F.min("run_id").alias("_from"), F.max("run_id").alias("_to"))
    products = catalog.join(shown, "name", "left").join(stored, "product_id", "left").select(
        "product_id", "name", _words(F.col("name")).alias("words"),
        F.least("first_run_id", "_first", "_from").alias("first_run_id"), F.greatest("first_run_id", "_last", "_to").alias("last_run_id"),
    )
    # Read by several joins; one row per product.
    pairs = _containing(products.filter(F.size("words") > 0).checkpoint())
    both = F.explode(F.array(F.struct(F.col("small").alias("old"), F.col("large").alias("new")), F.struct(F.col("large").alias("old"), F.col("small").alias("new"))))
    after = pairs.select(both.alias("_pair")).select("_pair.*").filter("new.first_run_id > old.last_run_id")
    new = F.struct("new.first_run_id", "new.product_id", "new.name")
    renamed = after.groupBy("old.product_id", "old.name", "old.last_run_id").agg(F.min(new).alias("_new"))
    watchers = watchlist.groupBy(F.lower("name").alias("_key")).agg(F.count_distinct("subscriber_id").alias("_watchers"))
    return renamed.join(watchers, F.lower(renamed["name"]) == F.col("_key"), "left").select(
        "product_id", "name", "last_run_id", F.col("_new.product_id").alias("new_product_id"), F.col("_new.name").alias("new_name"),
        F.col("_new.first_run_id").alias("new_run_id"), F.coalesce("_watchers", F.lit(0)).cast("bigint").alias("watchers"),
    )
