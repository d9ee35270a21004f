"""Report operators over a store: a catalog and a change-only price history.

``catalog`` has one row per product (product_id, name, link, ...);
``history`` holds stored price rows (product_id, run_id, observed_at, page_id,
position, price, sale_price).  Each report reads the history's latest rows
or all of its rows; filters on prices are applied only after the latest row
is picked, so an old sale never resurfaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfprice.functions import money as M
from shelfprice.functions.dates import utc_date
from shelfprice.functions.order import ORD, last_in_ord

HISTORY_COLS = ["product_id", "run_id", "observed_at", "page_id", "position", "price", "sale_price"]
DEAL_COLS = ["product_id", "name", "link", "price", "sale_price", "discount_pct"]
HIT_COLS = ["subscriber_id", "product_id", "name", "link", "effective_price", "target_price"]
CHANGE_COLS = [
    "product_id", "name", "link", "price", "sale_price", "discount_pct",
    "prev_price", "prev_sale_price", "prev_discount_pct", "gouge_type",
]


def latest_prices(history: DataFrame) -> DataFrame:
    """The newest stored row of every product in the history, however old."""
    return last_in_ord(history, "product_id", HISTORY_COLS)


def current_prices(catalog: DataFrame, history: DataFrame, how: str = "left") -> DataFrame:
    """Each catalog product with its latest price, sale price and time.

    ``how="left"`` keeps never-priced products with NULL prices; ``"inner"``
    keeps only priced ones.
    """
    latest = latest_prices(history).select("product_id", "price", "sale_price", "observed_at")
    return catalog.select("product_id", "name", "link").join(latest, "product_id", how)


def with_pricing(history: DataFrame) -> DataFrame:
    """Adds effective_price, the exact discount (double) and the whole-percent discount."""
    p, s = F.col("price"), F.col("sale_price")
    return history.select(
        *HISTORY_COLS,
        M.effective_price(p, s).alias("effective_price"),
        M.discount(p, s).alias("discount"),
        M.discount_pct(p, s).alias("discount_pct"),
    )


def gouge_type(price, sale_price, prev_price):
    """1: the sale is not below the previous list price; 2: list price raised while on sale."""
    return F.when(sale_price >= prev_price, F.lit(1)).when(
        (price > prev_price) & sale_price.isNotNull(), F.lit(2)
    ).cast("int")


def flag_gouging(history: DataFrame) -> DataFrame:
    """Each row that has a previous row of its product, with the gouging type against it.

    The previous row comes from the segmented scan, so a product with a huge
    number of rows is split by time into bounded tasks.
    """
    from shelfprice.functions.sequence import with_previous

    rows = with_previous(history.select(*HISTORY_COLS), "product_id", ["price"])
    return rows.filter(F.col("_has_prev")).select(
        "product_id", "run_id", "observed_at", "price", "sale_price",
        F.col("_prev_price").alias("prev_price"),
        gouge_type(F.col("price"), F.col("sale_price"), F.col("_prev_price")).alias("gouge_type"),
    )


def top_deals(
    catalog: DataFrame, history: DataFrame, min_discount: int = 25, limit: int | None = None, ranked: bool = False
) -> DataFrame:
    """Catalog products whose latest discount is strictly above ``min_discount``, deepest first.

    Ties on the discount are settled by product_id.  ``limit`` keeps the
    first rows of that order (a top-k, planned as TakeOrderedAndProject).
    """
    latest = latest_prices(history).select("product_id", "price", "sale_price")
    p, s = F.col("price"), F.col("sale_price")
    deals = (
        catalog.select("product_id", "name", "link")
        .join(latest, "product_id")
        .filter(M.discount_above(p, s, min_discount))
        .withColumn("_n", M.discount_parts(p, s)[0])
        .withColumn("_d", M.discount_parts(p, s)[1])
        .withColumn("discount_pct", M.discount_pct(p, s))
    )
    # Exact order on the rational discount n/d (d > 0 here): sort by the
    # decimal quotient at high scale, then by product_id.
    order = [(F.col("_n").cast("decimal(20,0)") / F.col("_d").cast("decimal(20,0)")).desc(), F.col("product_id").asc()]
    ordered = deals.orderBy(*order)
    if limit is not None:
        ordered = ordered.limit(limit)
    if ranked:
        # ``_rank`` numbers the deals in order; it needs a limit, so the
        # window spans at most ``limit`` rows.
        if limit is None:
            raise ValueError("ranked deals need a limit")
        return ordered.withColumn("_rank", F.row_number().over(Window.orderBy(*order))).select(*DEAL_COLS, "_rank")
    return ordered.select(*DEAL_COLS)


def name_key(name, case_sensitive: bool):
    return name if case_sensitive else F.lower(name)


def watchlist_hits(catalog: DataFrame, history: DataFrame, watchlist: DataFrame, case_sensitive: bool = False) -> DataFrame:
    """Watchlist rows whose product's latest effective price is strictly below the target.

    Names match exactly or ignoring case; one row per (watchlist row, matching
    product), so repeated watchlist rows give repeated hits.
    """
    latest = latest_prices(history).select(
        "product_id", M.effective_price(F.col("price"), F.col("sale_price")).alias("effective_price")
    )
    priced = catalog.select("product_id", "name", "link").join(latest, "product_id")
    watched = watchlist.filter(F.col("target_price").isNotNull()).select(
        "subscriber_id", F.col("name").alias("_wname"), "target_price"
    )
    hits = priced.join(
        watched,
        (name_key(priced["name"], case_sensitive) == name_key(watched["_wname"], case_sensitive))
        & (priced["effective_price"] < watched["target_price"]),
    )
    return hits.select(*HIT_COLS)


def last_runs(runs: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` highest committed runs, whether or not they changed a price."""
    return runs.orderBy(F.col("run_id").desc()).limit(n).select("run_id", "started_at")


def recent_history(history: DataFrame, runs: DataFrame, n: int = 2) -> DataFrame:
    """History rows of the last ``n`` runs; the run list is at most n rows, so it is broadcast."""
    recent = F.broadcast(last_runs(runs, n).select("run_id"))
    return history.join(recent, "run_id", "left_semi").select(*HISTORY_COLS)


def pair_report(catalog: DataFrame, pairs: DataFrame) -> DataFrame:
    """Renders (current, previous) price pairs, of one run or several, with discounts and gouging type."""
    p, s = F.col("price"), F.col("sale_price")
    pp, ps = F.col("prev_price"), F.col("prev_sale_price")
    return catalog.select("product_id", "name", "link").join(pairs, "product_id").select(
        *[c for c in ("run_id",) if c in pairs.columns], "product_id", "name", "link", "price", "sale_price",
        M.discount_pct(p, s).alias("discount_pct"),
        "prev_price", "prev_sale_price",
        M.discount_pct(pp, ps).alias("prev_discount_pct"),
        gouge_type(p, s, pp).alias("gouge_type"),
    )


def price_changes(catalog: DataFrame, history: DataFrame, runs: DataFrame, scope: str = "last_two_runs") -> DataFrame:
    """Each product's latest price against the one before, with gouging flags.

    ``last_two_runs``: both rows must lie inside the last two runs, so
    products stable in the previous run or new in the latest are absent.
    ``latest_run``: the product's last row of the latest run against the row
    just before it in ORD, from any run.
    """
    recent = F.broadcast(last_runs(runs, 2).select("run_id"))
    hist = history.join(catalog.select("product_id"), "product_id", "left_semi")
    if scope == "last_two_runs":
        scoped = hist.join(recent, "run_id", "left_semi")
        # Two last rows per product in scope: the scope is two runs, so a
        # product holds at most two runs' rows here.
        w = Window.partitionBy("product_id").orderBy(*[F.col(c).desc_nulls_last() for c in ORD])
        ranked = scoped.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= 2)
        cur = ranked.filter(F.col("_rn") == 1).select("product_id", "price", "sale_price")
        prev = ranked.filter(F.col("_rn") == 2).select(
            "product_id", F.col("price").alias("prev_price"), F.col("sale_price").alias("prev_sale_price")
        )
        return pair_report(catalog, cur.join(prev, "product_id"))
    if scope == "latest_run":
        from shelfprice.functions.sequence import with_neighbors

        latest_run = last_runs(runs, 1).select("run_id")
        # Only products of the latest run are put in order.
        shown = hist.join(latest_run, "run_id", "left_semi").select("product_id").distinct()
        hist = hist.join(shown, "product_id", "left_semi")
        # The sequence number settles exact copies: the later copy is last,
        # and its previous row is the other copy.
        with_prev = with_neighbors(hist.select(*HISTORY_COLS), "product_id", prev_cols=["price", "sale_price"], rank=True)
        in_latest = with_prev.join(F.broadcast(latest_run), "run_id", "left_semi")
        last = last_in_ord(
            in_latest, "product_id", HISTORY_COLS + ["_seq", "_has_prev", "_prev_price", "_prev_sale_price"]
        )
        pairs = last.filter(F.col("_has_prev")).select(
            "product_id", "price", "sale_price",
            F.col("_prev_price").alias("prev_price"), F.col("_prev_sale_price").alias("prev_sale_price"),
        )
        return pair_report(catalog, pairs)
    raise ValueError(f"unknown scope {scope!r}")


def percent_discounted(history: DataFrame) -> DataFrame:
    """Share of rows that carry a sale price, as a whole percent; NULL on empty input."""
    return history.agg(M.percent_of(F.count("sale_price"), F.count(F.lit(1))).alias("percent_discounted"))


def average_discount(history: DataFrame) -> DataFrame:
    """Mean of the unrounded discounts of rows on sale, rounded half away from zero once."""
    on_sale = history.filter(F.col("sale_price").isNotNull())
    d = M.discount_exact(F.col("price"), F.col("sale_price"))
    return on_sale.agg(F.round(F.avg(d), 0).cast("int").alias("average_discount"))


def kpi_bands(history: DataFrame) -> DataFrame:
    """Both KPIs in one row, each with its colour band, in a single pass over the history."""
    d = M.discount_exact(F.col("price"), F.col("sale_price"))
    on_sale_d = F.when(F.col("sale_price").isNotNull(), d)
    kpis = history.agg(
        M.percent_of(F.count("sale_price"), F.count(F.lit(1))).alias("percent_discounted"),
        F.round(F.avg(on_sale_d), 0).cast("int").alias("average_discount"),
    )
    return kpis.select(
        "percent_discounted",
        M.band(F.col("percent_discounted")).alias("percent_band"),
        "average_discount",
        M.band(F.col("average_discount")).alias("average_band"),
    )


def daily_sale_share(history: DataFrame, key: str = "product_id", ts: str = "observed_at") -> DataFrame:
    """Per UTC date: distinct products with rows, those with a sale row, and their share.

    Grouping by (date, product) first keeps one row per product and day, so
    the two distinct counts need no expansion of the input.
    """
    per_product = history.groupBy(utc_date(ts).alias("sale_date"), F.col(key).alias("_k")).agg(
        F.max(F.col("sale_price").isNotNull().cast("int")).alias("_on")
    )
    daily = per_product.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("products"), F.sum("_on").cast("bigint").alias("on_sale")
    )
    return daily.select(
        "sale_date", "products", "on_sale", M.percent_of_2dp(F.col("on_sale"), F.col("products")).alias("sale_pct")
    ).orderBy("sale_date")


def category_sale_share(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Per UTC date and catalog category: products with rows, those on sale, and their share."""
    rows = history.select("product_id", "observed_at", "sale_price").join(
        catalog.select("product_id", "category"), "product_id"
    )
    per_product = rows.groupBy(utc_date("observed_at").alias("sale_date"), "category", "product_id").agg(
        F.max(F.col("sale_price").isNotNull().cast("int")).alias("_on")
    )
    daily = per_product.groupBy("sale_date", "category").agg(
        F.count(F.lit(1)).alias("products"), F.sum("_on").cast("bigint").alias("on_sale")
    )
    return daily.select(
        "sale_date", "category", "products", "on_sale",
        M.percent_of_2dp(F.col("on_sale"), F.col("products")).alias("sale_pct"),
    )


def price_range(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Per product: stored changes, lowest and highest effective price, and the latest one against them."""
    eff = M.effective_price(F.col("price"), F.col("sale_price"))
    stats = history.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("changes"), F.min(eff).alias("lowest_price"), F.max(eff).alias("highest_price")
    )
    latest = latest_prices(history).select("product_id", eff.alias("current_price"))
    return (
        catalog.select("product_id", "name")
        .join(stats, "product_id")
        .join(latest, "product_id")
        .withColumn("at_lowest", F.col("current_price") == F.col("lowest_price"))
    )


def real_savings(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """What each current sale saves against the list price it claims, and against the price before the sale began.

    Shops raise list prices to make a discount look deeper.  ``price_before`` is the
    product's last price off sale, so neither sold-out rows nor price changes
    during the sale move it; NULL if it was never shown off sale.  Both
    percentages are whole numbers; ``real_pct`` is negative where the sale costs more than before.
    """
    row = F.struct(*ORD)
    off_sale = F.col("sale_price").isNull() & F.col("price").isNotNull()
    last = history.groupBy("product_id").agg(F.max(row).alias("_now"), F.max(F.when(off_sale, row)).alias("_before"))
    sales = last.filter(F.col("_now.sale_price").isNotNull()).select("product_id", "_now.price", "_now.sale_price", F.col("_before.price").alias("price_before"))
    return sales.join(catalog.select("product_id", "name"), "product_id").select(
        "product_id", "name", "price", "sale_price", "price_before",
        M.discount_pct(F.col("price"), F.col("sale_price")).alias("claimed_pct"),
        M.discount_pct(F.col("price_before"), F.col("sale_price")).alias("real_pct"),
    )
