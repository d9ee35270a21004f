"""Plain SQL (DuckDB dialect) stating the results of the reports over the imported store.

Each constant states in plain SQL what the matching job in
``legacy_reports`` returns, over views named after the stored tables.  Money
is handled in integer cents so that rounding and thresholds are exact.
"""

# Last row per product in ORD (observed_at, run_id, page_id, position, price,
# sale_price, NULLs first): the first row in the reversed order.
ORD_DESC = (
    "observed_at DESC NULLS LAST, run_id DESC NULLS LAST, page_id DESC NULLS LAST, "
    "position DESC NULLS LAST, price DESC NULLS LAST, sale_price DESC NULLS LAST"
)
ORD_ASC = (
    "observed_at NULLS FIRST, run_id NULLS FIRST, page_id NULLS FIRST, "
    "position NULLS FIRST, price NULLS FIRST, sale_price NULLS FIRST"
)


def _pct(price: str, sale: str) -> str:
    """Whole-percent discount, rounded half away from zero, in integer cents."""
    n = f"(100 * (CAST({price} * 100 AS BIGINT) - CAST({sale} * 100 AS BIGINT)))"
    d = f"CAST({price} * 100 AS BIGINT)"
    return (
        f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * abs({n}) + abs({d})) // (2 * abs({d}))) END AS INTEGER)"
    )


def _above(price: str, sale: str, t: int) -> str:
    n = f"(100 * (CAST({price} * 100 AS BIGINT) - CAST({sale} * 100 AS BIGINT)))"
    d = f"CAST({price} * 100 AS BIGINT)"
    return f"(({d} > 0 AND {n} > {d} * {t}) OR ({d} < 0 AND {n} < {d} * {t}))"


LATEST_HISTORY_CTE = f"""latest AS (
  SELECT product_id, run_id, observed_at, page_id, position, price, sale_price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {ORD_DESC}) AS rn FROM legacy_history
    WHERE product_id IS NOT NULL AND run_id IS NOT NULL AND observed_at IS NOT NULL
  ) WHERE rn = 1)"""

HISTORY_VALID = "(SELECT * FROM legacy_history WHERE product_id IS NOT NULL AND run_id IS NOT NULL AND observed_at IS NOT NULL)"
CATALOG_VALID = (
    "(SELECT * FROM legacy_catalog WHERE product_id IS NOT NULL AND name IS NOT NULL "
    "AND first_run_id IS NOT NULL AND regexp_full_match(product_id, '[0-9]+'))"
)
LEGACY_RUNS = "(SELECT * FROM scrape_runs WHERE run_id <= 80)"

LATEST_PRICES_SQL = f"WITH {LATEST_HISTORY_CTE} SELECT * FROM latest"

CURRENT_PRICES_SQL = f"""WITH {LATEST_HISTORY_CTE}
SELECT c.product_id, c.name, c.link, l.price, l.sale_price, l.observed_at
FROM {CATALOG_VALID} c LEFT JOIN latest l USING (product_id)"""

WITH_PRICING_SQL = f"""SELECT product_id, run_id, observed_at, page_id, position, price, sale_price,
  coalesce(sale_price, price) AS effective_price,
  CASE WHEN CAST(price * 100 AS BIGINT) = 0 THEN NULL ELSE
    (100.0 * (CAST(price * 100 AS BIGINT) - CAST(sale_price * 100 AS BIGINT))) / CAST(price * 100 AS BIGINT) END AS discount,
  {_pct('price', 'sale_price')} AS discount_pct
FROM {HISTORY_VALID}"""

FLAG_GOUGING_SQL = f"""SELECT product_id, run_id, observed_at, price, sale_price, prev_price,
  CAST(CASE WHEN sale_price >= prev_price THEN 1 WHEN price > prev_price AND sale_price IS NOT NULL THEN 2 END AS INTEGER) AS gouge_type
FROM (SELECT *, lag(price) OVER w AS prev_price, row_number() OVER w AS rn
      FROM {HISTORY_VALID} WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC}))
WHERE rn > 1"""

TOP_DEALS_SQL = f"""WITH {LATEST_HISTORY_CTE}
SELECT c.product_id, c.name, c.link, l.price, l.sale_price, {_pct('l.price', 'l.sale_price')} AS discount_pct
FROM {CATALOG_VALID} c JOIN latest l USING (product_id)
WHERE {_above('l.price', 'l.sale_price', 25)}
ORDER BY (CAST(l.price * 100 AS BIGINT) - CAST(l.sale_price * 100 AS BIGINT)) * 1.0 / CAST(l.price * 100 AS BIGINT) DESC, c.product_id"""

TOP_DEALS_LIMITED_SQL = f"""SELECT * FROM ({TOP_DEALS_SQL}) LIMIT 10"""


def _hits(match: str) -> str:
    return f"""WITH {LATEST_HISTORY_CTE}
SELECT w.subscriber_id, c.product_id, c.name, c.link, coalesce(l.sale_price, l.price) AS effective_price, w.target_price
FROM {CATALOG_VALID} c JOIN latest l USING (product_id)
JOIN watchlist w ON {match}
WHERE coalesce(l.sale_price, l.price) < w.target_price"""


WATCHLIST_HITS_SQL = _hits("lower(w.name) = lower(c.name)")
WATCHLIST_HITS_CASE_SENSITIVE_SQL = _hits("w.name = c.name")

LAST_RUNS_SQL = f"SELECT run_id, started_at FROM {LEGACY_RUNS} ORDER BY run_id DESC LIMIT 2"

RECENT_HISTORY_SQL = f"""SELECT h.* FROM {HISTORY_VALID} h
WHERE h.run_id IN (SELECT run_id FROM ({LAST_RUNS_SQL}))"""

_PAIR_SELECT = f"""SELECT c.product_id, c.name, c.link, cur.price, cur.sale_price, {_pct('cur.price', 'cur.sale_price')} AS discount_pct,
  cur.prev_price, cur.prev_sale_price, {_pct('cur.prev_price', 'cur.prev_sale_price')} AS prev_discount_pct,
  CAST(CASE WHEN cur.sale_price >= cur.prev_price THEN 1
            WHEN cur.price > cur.prev_price AND cur.sale_price IS NOT NULL THEN 2 END AS INTEGER) AS gouge_type"""

PRICE_CHANGES_LAST_TWO_RUNS_SQL = f"""WITH scoped AS (
  SELECT h.* FROM {HISTORY_VALID} h
  WHERE h.run_id IN (SELECT run_id FROM ({LAST_RUNS_SQL}))
    AND h.product_id IN (SELECT product_id FROM {CATALOG_VALID})),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {ORD_DESC}) AS rn,
  lead(price) OVER (PARTITION BY product_id ORDER BY {ORD_DESC}) AS prev_price,
  lead(sale_price) OVER (PARTITION BY product_id ORDER BY {ORD_DESC}) AS prev_sale_price FROM scoped),
cur AS (SELECT * FROM ranked r WHERE rn = 1 AND EXISTS (SELECT 1 FROM ranked r2 WHERE r2.product_id = r.product_id AND r2.rn = 2))
{_PAIR_SELECT}
FROM {CATALOG_VALID} c JOIN cur USING (product_id)"""

PRICE_CHANGES_LATEST_RUN_SQL = f"""WITH hist AS (
  SELECT h.*, lag(price) OVER w AS prev_price, lag(sale_price) OVER w AS prev_sale_price, row_number() OVER w AS seq
  FROM {HISTORY_VALID} h WHERE h.product_id IN (SELECT product_id FROM {CATALOG_VALID})
  WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC})),
latest_run AS (SELECT max(run_id) AS run_id FROM {LEGACY_RUNS}),
cur AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY seq DESC) AS rn FROM hist
  WHERE run_id = (SELECT run_id FROM latest_run)) WHERE rn = 1 AND seq > 1)
{_PAIR_SELECT}
FROM {CATALOG_VALID} c JOIN cur USING (product_id)"""


def _kpis(source: str) -> str:
    n = "(100 * (CAST(price * 100 AS BIGINT) - CAST(sale_price * 100 AS BIGINT)))"
    d = "CAST(price * 100 AS BIGINT)"
    return f"""SELECT
  CAST(CASE WHEN count(*) = 0 THEN NULL ELSE (200 * count(sale_price) + count(*)) // (2 * count(*)) END AS INTEGER) AS percent_discounted,
  CAST(round(avg(CASE WHEN sale_price IS NOT NULL AND {d} <> 0 THEN CAST({n} AS DECIMAL(38,0)) / CAST({d} AS DECIMAL(38,0)) END)) AS INTEGER) AS average_discount
FROM {source}"""


def _band(c: str) -> str:
    return f"CASE WHEN {c} >= 50 THEN 'green' WHEN {c} >= 25 THEN 'orange' WHEN {c} IS NOT NULL THEN 'red' END"


def _banded(source: str) -> str:
    return f"""SELECT percent_discounted, {_band('percent_discounted')} AS percent_band,
  average_discount, {_band('average_discount')} AS average_band FROM ({_kpis(source)})"""


PERCENT_DISCOUNTED_SQL = f"SELECT percent_discounted FROM ({_kpis(HISTORY_VALID)})"
AVERAGE_DISCOUNT_SQL = f"SELECT average_discount FROM ({_kpis(HISTORY_VALID)})"
KPI_BANDS_SQL = _banded(HISTORY_VALID)
SHELF_KPIS_SQL = f"WITH {LATEST_HISTORY_CTE} " + _banded("latest")


def daily_share_sql(source: str, key: str = "product_id") -> str:
    return f"""SELECT sale_date, products, on_sale,
  CAST(((20000 * on_sale + products) // (2 * products)) / 100.0 AS DECIMAL(5,2)) AS sale_pct
FROM (SELECT CAST(timezone('UTC', observed_at) AS DATE) AS sale_date, count(DISTINCT {key}) AS products,
        count(DISTINCT CASE WHEN sale_price IS NOT NULL THEN {key} END) AS on_sale
      FROM {source} GROUP BY 1)
ORDER BY sale_date"""


DAILY_SALE_SHARE_SQL = daily_share_sql(HISTORY_VALID)


def timeline_sql(source: str, as_of: str) -> str:
    return f"""WITH h AS (SELECT * FROM {source} WHERE CAST(timezone('UTC', observed_at) AS DATE) <= DATE '{as_of}')
SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS step,
  CAST(timezone('UTC', observed_at) AS DATE) AS valid_from,
  coalesce(CAST(timezone('UTC', lead(observed_at) OVER w) AS DATE), DATE '{as_of}') AS valid_to,
  coalesce(sale_price, price) AS effective_price
FROM h WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC})"""


def points_sql(source: str, as_of: str) -> str:
    return f"""WITH h AS (SELECT * FROM {source} WHERE CAST(timezone('UTC', observed_at) AS DATE) <= DATE '{as_of}'),
p AS (SELECT product_id, CAST(row_number() OVER w AS INTEGER) AS point,
        CAST(timezone('UTC', observed_at) AS DATE) AS point_date, coalesce(sale_price, price) AS effective_price,
        count(*) OVER (PARTITION BY product_id) AS n
      FROM h WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC})),
pts AS (SELECT product_id, point, point_date, effective_price FROM p
        UNION ALL SELECT product_id, point + 1, DATE '{as_of}', effective_price FROM p WHERE point = n)
SELECT product_id, point, point_date, effective_price,
  '$' || CAST(effective_price AS VARCHAR) AS price_label, strftime(point_date, '%m-%d') AS date_label FROM pts"""


PRICE_TIMELINE_SQL = timeline_sql(HISTORY_VALID, "2024-02-15")
PRICE_POINTS_SQL = points_sql(HISTORY_VALID, "2024-02-15")

_STATE_PER_RUN = f"""runs AS (SELECT run_id FROM {LEGACY_RUNS}),
state AS (
  SELECT r.run_id, x.* FROM runs r, LATERAL (
    SELECT product_id, price, sale_price FROM (
      SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY {ORD_DESC}) AS rn
      FROM {HISTORY_VALID} h WHERE h.run_id <= r.run_id) WHERE rn = 1) x)"""

TOP_DEALS_PER_RUN_SQL = f"""WITH {_STATE_PER_RUN}
SELECT s.run_id, s.product_id, {_pct('s.price', 's.sale_price')} AS discount_pct
FROM state s WHERE s.product_id IN (SELECT product_id FROM {CATALOG_VALID})
  AND {_above('s.price', 's.sale_price', 25)}"""

WATCHLIST_HITS_PER_RUN_SQL = f"""WITH {_STATE_PER_RUN}
SELECT s.run_id, w.subscriber_id, c.product_id, coalesce(s.sale_price, s.price) AS effective_price, w.target_price
FROM state s JOIN {CATALOG_VALID} c USING (product_id)
JOIN watchlist w ON lower(w.name) = lower(c.name)
WHERE coalesce(s.sale_price, s.price) < w.target_price"""

READ_LEGACY_CATALOG_SQL = f"SELECT product_id, name, category, link, first_run_id FROM {CATALOG_VALID}"
READ_LEGACY_HISTORY_SQL = f"SELECT product_id, run_id, observed_at, page_id, position, price, sale_price FROM {HISTORY_VALID}"
READ_SCRAPE_RUNS_SQL = "SELECT run_id, started_at, username, execution_context FROM scrape_runs"
