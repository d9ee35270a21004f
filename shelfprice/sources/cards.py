"""Card texts as landed by the browser: parsing, cleaning and landing checks.

A card row carries the texts shown on one product tile.  Parsing follows the
page's conventions: '$' and ',' are dropped, the price element's first
whitespace token is the list price, and only the offer element sets the
sale price (a second price token never does).  Rows that cannot be read are
flagged, kept apart as rejects, and never reach the price history.
"""

from __future__ import annotations

from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions import money as M
from shelfprice.functions.dates import utc_date
from shelfprice.functions.order import ord_asc

# Unicode-aware whitespace: a no-break space separates tokens too.
TOKEN = r"(?U)\S+"
OUTER_SPACE = r"(?U)^\s+|\s+$"

CARD_KEY = ["run_id", "observed_at", "page_id", "url", "position", "name", "link", "price_text", "offer_text"]
# Parts that the names of a week are dealt into where a week's rows of a product are brought together.
WEEK_PARTS = 128
# Card rows for one task to remove copies from or put in order: 100 to 200 MB of its memory.
TASK_ROWS = 250_000
OBSERVATION_COLS = ["run_id", "observed_at", "page_id", "position", "name", "category", "link", "price", "sale_price"]


def category_of(url: Column) -> Column:
    """The text after the last '/' of a listing URL; a query string stays, a trailing slash gives ''."""
    return F.substring_index(url, "/", -1)


def with_prices(cards: DataFrame) -> DataFrame:
    """Adds price, sale_price and parse_error from price_text, offer_text and name."""
    tokens = F.regexp_extract_all(F.translate(F.col("price_text"), "$,", ""), F.lit(TOKEN), 0)
    first, second = F.get(tokens, 0), F.get(tokens, 1)
    offer = F.regexp_replace(F.translate(F.col("offer_text"), "$,", ""), OUTER_SPACE, "")
    bad_first = first.isNotNull() & ~M.is_amount(first)
    bad_second = second.isNotNull() & ~M.is_amount(second)
    bad_offer = F.col("offer_text").isNotNull() & ~M.is_amount(offer)
    error = F.col("price_text").isNull() | F.col("name").isNull() | bad_first | bad_second | bad_offer
    return cards.withColumns(
        {
            "price": M.parse_amount(first),
            "sale_price": M.parse_amount(offer),
            "parse_error": F.coalesce(error, F.lit(True)),
        }
    )


def parse_card_prices(card_texts: DataFrame) -> DataFrame:
    """Every card row with decimal prices and a parse error flag; copies kept."""
    return with_prices(card_texts).select(
        "run_id", "observed_at", "page_id", "position", "name", "price", "sale_price", "parse_error", "landed_at"
    )


def tag_category(card_texts: DataFrame) -> DataFrame:
    """One row per distinct listing URL with its category."""
    return card_texts.select("url").distinct().select("url", category_of(F.col("url")).alias("category"))


def committed(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of committed runs.  The run list holds one row per run, so the
    planner broadcasts it; beyond its size threshold it falls back to a
    shuffle join."""
    return df.join(runs.select("run_id"), "run_id", "left_semi")


def tasks_for(card_texts: DataFrame) -> int:
    """How many tasks hold the rows at ``TASK_ROWS`` each; a few at least, so that small tables keep several cores busy.

    Left to itself, Spark sizes tasks by compressed bytes.  Card texts take many times
    that in memory, so tasks would grow and spill as soon as there is enough input to fill them.
    """
    return max(4, ceil(card_texts.count() / TASK_ROWS))


def distinct_cards(card_texts: DataFrame, runs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Committed card rows, rows equal in all but landed_at counted once.

    Re-deliveries and a replayed run differ only in landed_at; the earliest
    landing is kept.  Most rows have no copy, so combining them before the
    shuffle would fill a task's memory with its whole input; the rows of a page
    are brought together first.  ``tasks`` is given for more rows than Spark packs well.
    """
    page = ["run_id", "page_id"]
    rows = committed(card_texts, runs)
    rows = rows.repartition(tasks, *page) if tasks else rows.repartition(*page)
    return rows.groupBy(*CARD_KEY).agg(F.min("landed_at").alias("landed_at"))


def observations_from(cards: DataFrame, extra: list[str] = []) -> DataFrame:
    """Clean observations from parsed cards: parse errors dropped, category added, ``extra`` columns kept."""
    parsed = with_prices(cards)
    return parsed.filter(~F.col("parse_error")).select(
        "run_id", "observed_at", "page_id", "position", "name",
        category_of(F.col("url")).alias("category"), "link", "price", "sale_price", *extra,
    )


def rejects_from(cards: DataFrame) -> DataFrame:
    """Cards whose texts cannot be parsed, texts exactly as landed."""
    return with_prices(cards).filter(F.col("parse_error")).select(
        "run_id", "page_id", "position", "name", "price_text", "offer_text"
    )


def card_observations(card_texts: DataFrame, runs: DataFrame) -> DataFrame:
    return observations_from(distinct_cards(card_texts, runs, tasks_for(card_texts)))


def marked_observations(card_texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Clean observations with ``repeats``, as ``operators.changes.with_repeats`` adds it.

    One shuffle and one sort serve both steps: a week's rows of a product are put in
    order, where copies follow each other.  A task holds few weeks, so the result can
    be written by run as it is.  Rows go into the shuffle sorted by name: equal names and links
    then lie side by side, which halves its compressed size.
    """
    parts = {"_week": F.date_trunc("week", "observed_at"), "_part": F.pmod(F.xxhash64("name"), F.lit(WEEK_PARTS))}
    texts = ["url", "price_text", "offer_text"]
    by_name = committed(card_texts.withColumns(parts), runs).sortWithinPartitions("name", "observed_at")
    dealt = by_name.repartition(tasks_for(card_texts), *parts)
    rows = observations_from(dealt, [*parts, *texts])
    of_week = Window.partitionBy("name", *parts).orderBy(*ord_asc(), "link", *texts)
    as_before = lambda *cols: reduce(and_, [F.lag(c).over(of_week).eqNullSafe(F.col(c)) for c in cols], F.lag("run_id").over(of_week).isNotNull())
    marked = rows.withColumns({"_copy": as_before(*[c for c in CARD_KEY if c != "name"]), "repeats": as_before("price", "sale_price")})
    return marked.filter(~F.col("_copy")).select(*OBSERVATION_COLS, "repeats")


def card_rejects(card_texts: DataFrame, runs: DataFrame) -> DataFrame:
    return rejects_from(distinct_cards(card_texts, runs))


def uncommitted_runs(card_texts: DataFrame, listing_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs that landed card or page rows but have no run marker, with row counts."""
    cards = card_texts.groupBy("run_id").agg(F.count(F.lit(1)).alias("card_rows"))
    pages = listing_pages.groupBy("run_id").agg(F.count(F.lit(1)).alias("page_rows"))
    both = cards.join(pages, "run_id", "full").join(runs.select("run_id"), "run_id", "left_anti")
    return both.select(
        "run_id",
        F.coalesce("card_rows", F.lit(0)).cast("bigint").alias("card_rows"),
        F.coalesce("page_rows", F.lit(0)).cast("bigint").alias("page_rows"),
    )


def late_pages(card_texts: DataFrame) -> DataFrame:
    """(run, page) pairs whose first landing came after a later run had started landing.

    Works on two small aggregates: first landing per (run, page) and per run.
    The suffix minimum over runs is a window over one row per run.
    """
    pages = card_texts.groupBy("run_id", "page_id").agg(F.min("landed_at").alias("first_landed"))
    per_run = card_texts.groupBy("run_id").agg(F.min("landed_at").alias("_run_first"))
    later = Window.orderBy(F.col("run_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_run = per_run.select("run_id", F.min("_run_first").over(later).alias("_later_first"))
    return (
        pages.join(per_run, "run_id")
        .filter(F.col("_later_first") < F.col("first_landed"))
        .select("run_id", "page_id", "first_landed")
    )


def register_runs(card_texts: DataFrame, username: str, execution_context: str = "manual") -> DataFrame:
    """One provenance row per landed run: its earliest observation time and the given user."""
    return card_texts.groupBy("run_id").agg(F.min("observed_at").alias("observed_at")).select(
        "run_id", "observed_at",
        F.lit(username).alias("username"), F.lit(execution_context).alias("execution_context"),
    )


def approx_products_per_run(card_texts: DataFrame, runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct product names per committed run (HyperLogLog++, map-side partial)."""
    return committed(card_texts, runs).groupBy("run_id").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("products")
    )


def approx_daily_sale_share(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct names per UTC day, those on sale, and their percentage."""
    daily = observations.groupBy(utc_date("observed_at").alias("sale_date")).agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("products"),
        F.approx_count_distinct(F.when(F.col("sale_price").isNotNull(), F.col("name")), rsd)
        .cast("double")
        .alias("on_sale"),
    )
    return daily.select(
        "sale_date", "products", "on_sale",
        F.when(F.col("products") > 0, F.col("on_sale") * 100 / F.col("products")).alias("sale_pct"),
    )
