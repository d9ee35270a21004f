"""Plain SQL (DuckDB dialect) stating the results of the card, catalog and change-capture jobs.

Views are named after the stored tables.  Page-snapshot jobs have no entry
here: their cards come from HTML parsing, which plain SQL cannot express.
"""

from shelfprice.plans.legacy_reports_sql import CATALOG_VALID, HISTORY_VALID, ORD_ASC

# Unicode white space, so that a no-break space separates tokens.
WS = r"\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}"
AMOUNT = r"[0-9]{1,10}(\.[0-9]{1,2})?"


def _valid(x: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{AMOUNT}'), false)"


PARSED_CTE = f"""parsed AS (
  SELECT *,
    CASE WHEN {_valid('toks[1]')} THEN CAST(toks[1] AS DECIMAL(12,2)) END AS price,
    CASE WHEN {_valid('offer')} THEN CAST(offer AS DECIMAL(12,2)) END AS sale_price,
    (price_text IS NULL OR name IS NULL
      OR (toks[1] IS NOT NULL AND NOT {_valid('toks[1]')})
      OR (toks[2] IS NOT NULL AND NOT {_valid('toks[2]')})
      OR (offer_text IS NOT NULL AND NOT {_valid('offer')})) AS parse_error
  FROM (SELECT *,
          regexp_extract_all(replace(replace(price_text, '$', ''), ',', ''), '[^{WS}]+') AS toks,
          regexp_replace(replace(replace(offer_text, '$', ''), ',', ''), '^[{WS}]+|[{WS}]+$', '', 'g') AS offer
        FROM cards_in))"""

DISTINCT_CARDS = """(SELECT DISTINCT run_id, observed_at, page_id, url, position, name, link, price_text, offer_text
  FROM card_texts WHERE run_id IN (SELECT run_id FROM scrape_runs))"""

PARSE_CARD_PRICES_SQL = f"""WITH cards_in AS (SELECT * FROM card_texts), {PARSED_CTE}
SELECT run_id, observed_at, page_id, position, name, price, sale_price, parse_error, landed_at FROM parsed"""

TAG_CATEGORY_SQL = "SELECT DISTINCT url, regexp_extract(url, '([^/]*)$', 1) AS category FROM card_texts"

OBSERVATIONS_CTE = f"""cards_in AS {DISTINCT_CARDS}, {PARSED_CTE},
obs AS (SELECT run_id, observed_at, page_id, position, name, regexp_extract(url, '([^/]*)$', 1) AS category,
          link, price, sale_price FROM parsed WHERE NOT parse_error)"""

CARD_OBSERVATIONS_SQL = f"WITH {OBSERVATIONS_CTE} SELECT * FROM obs"

CARD_REJECTS_SQL = f"""WITH cards_in AS {DISTINCT_CARDS}, {PARSED_CTE}
SELECT run_id, page_id, position, name, price_text, offer_text FROM parsed WHERE parse_error"""

UNCOMMITTED_RUNS_SQL = """WITH c AS (SELECT run_id, count(*) AS n FROM card_texts GROUP BY 1),
p AS (SELECT run_id, count(*) AS n FROM listing_pages GROUP BY 1)
SELECT coalesce(c.run_id, p.run_id) AS run_id, CAST(coalesce(c.n, 0) AS BIGINT) AS card_rows,
  CAST(coalesce(p.n, 0) AS BIGINT) AS page_rows
FROM c FULL OUTER JOIN p ON c.run_id = p.run_id
WHERE coalesce(c.run_id, p.run_id) NOT IN (SELECT run_id FROM scrape_runs)"""

LATE_PAGES_SQL = """WITH pg AS (SELECT run_id, page_id, min(landed_at) AS first_landed FROM card_texts GROUP BY 1, 2)
SELECT run_id, page_id, first_landed FROM pg
WHERE EXISTS (SELECT 1 FROM card_texts c WHERE c.run_id > pg.run_id AND c.landed_at < pg.first_landed)"""

REGISTER_RUNS_SQL = """SELECT run_id, min(observed_at) AS observed_at, 'svc-scraper' AS username, 'manual' AS execution_context
FROM card_texts GROUP BY run_id"""

CATALOG_PRODUCTS_CTE = f"""cat AS (SELECT *, CAST(product_id AS HUGEINT) AS num FROM {CATALOG_VALID}),
products AS (
  SELECT name, arg_min(product_id, num) AS product_id, arg_min(category, num) AS category,
    arg_min(link, num) AS link, arg_min(first_run_id, num) AS first_run_id,
    list(product_id ORDER BY num) AS ids
  FROM cat GROUP BY name)"""

CATALOG_PRODUCTS_SQL = f"""WITH {CATALOG_PRODUCTS_CTE}
SELECT name, product_id, category, link, first_run_id, ids[2:] AS duplicate_ids FROM products"""

RESOLVED_CTE = f"""{OBSERVATIONS_CTE}, {CATALOG_PRODUCTS_CTE},
resolved AS (
  SELECT o.run_id, o.observed_at, o.page_id, o.position, o.name, coalesce(p.product_id, md5(o.name)) AS product_id,
    p.product_id IS NULL AS is_new, o.price, o.sale_price, o.category, o.link
  FROM obs o LEFT JOIN products p ON o.name = p.name)"""

RESOLVE_PRODUCTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT run_id, observed_at, page_id, position, name, product_id, is_new, price, sale_price FROM resolved"""

NEW_PRODUCTS_SQL = f"""WITH {RESOLVED_CTE}
SELECT product_id, name, category, link, first_run_id FROM (
  SELECT md5(name) AS product_id, name, category, link, run_id AS first_run_id,
    row_number() OVER (PARTITION BY name ORDER BY observed_at, run_id, page_id, position) AS rn
  FROM resolved WHERE is_new) WHERE rn = 1"""

COMPACT_HISTORY_SQL = f"""WITH {RESOLVED_CTE}
SELECT product_id, run_id, observed_at, page_id, position, price, sale_price FROM (
  SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS pp, lag(sale_price) OVER w AS ps
  FROM resolved WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC}))
WHERE rn = 1 OR price IS DISTINCT FROM pp OR sale_price IS DISTINCT FROM ps"""

IMPORTED_CTE = f"""cat_ids AS (SELECT c.product_id, p.product_id AS canonical_id
  FROM {CATALOG_VALID} c JOIN products p ON c.name = p.name),
imported AS (
  SELECT i.canonical_id AS product_id, h.run_id, h.observed_at, h.page_id, h.position, h.price, h.sale_price
  FROM (SELECT DISTINCT * FROM {HISTORY_VALID}) h JOIN cat_ids i ON h.product_id = i.product_id)"""

IMPORT_LEGACY_STORE_SQL = f"""WITH {CATALOG_PRODUCTS_CTE}, {IMPORTED_CTE} SELECT * FROM imported"""


def _capture(obs_filter: str) -> str:
    return f"""WITH {RESOLVED_CTE}, {IMPORTED_CTE},
both_rows AS (
  SELECT product_id, run_id, observed_at, page_id, position, price, sale_price, NULL AS is_new, false AS obs FROM imported
  UNION ALL
  SELECT product_id, run_id, observed_at, page_id, position, price, sale_price, is_new, true AS obs FROM resolved WHERE {obs_filter}),
scanned AS (
  SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS pp, lag(sale_price) OVER w AS ps
  FROM both_rows WINDOW w AS (PARTITION BY product_id ORDER BY {ORD_ASC}))
SELECT product_id, run_id, observed_at, page_id, position, price, sale_price,
  CASE WHEN rn = 1 AND is_new THEN 'new' WHEN rn = 1 THEN 'backfill' ELSE 'changed' END AS reason
FROM scanned
WHERE obs AND (rn = 1 OR price IS DISTINCT FROM pp OR sale_price IS DISTINCT FROM ps)"""


CAPTURE_CHANGES_SQL = _capture("run_id = 81")
INGEST_RUN_SQL = CAPTURE_CHANGES_SQL
INGEST_CARD_RUNS_SQL = _capture("true")
INGEST_RUN_SEQUENCE_SQL = INGEST_CARD_RUNS_SQL

# -- streaming jobs -----------------------------------------------------------


def _ord_text(prefix: str = "") -> str:
    """ORD as fixed-width text, so that text order is ORD order with NULL prices first."""
    p = prefix

    def money(c: str) -> str:
        return f"CASE WHEN {p}{c} IS NULL THEN '0000000000000' ELSE '1' || lpad(CAST(CAST({p}{c} * 100 AS BIGINT) AS VARCHAR), 12, '0') END"

    return (
        f"lpad(CAST(epoch_us({p}observed_at) AS VARCHAR), 17, '0') || lpad(CAST({p}run_id AS VARCHAR), 12, '0') || "
        f"lpad(CAST({p}page_id AS VARCHAR), 12, '0') || lpad(CAST({p}position AS VARCHAR), 10, '0') || "
        f"{money('price')} || {money('sale_price')}"
    )


CHANGE_STREAM_SQL = f"""WITH cards_in AS (SELECT * FROM card_texts WHERE run_id IN (SELECT run_id FROM scrape_runs)),
{PARSED_CTE},
valid AS (SELECT *, {_ord_text()} AS ord FROM parsed WHERE NOT parse_error),
accepted AS (
  SELECT * FROM (
    SELECT *, max(ord) OVER (PARTITION BY name ORDER BY landed_at, ord ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM valid) WHERE seen IS NULL OR ord > seen),
emitted AS (
  SELECT *, row_number() OVER w AS rn, lag(price) OVER w AS pp, lag(sale_price) OVER w AS ps
  FROM accepted WINDOW w AS (PARTITION BY name ORDER BY ord))
SELECT name, run_id, observed_at, page_id, position, price, sale_price FROM emitted
WHERE rn = 1 OR price IS DISTINCT FROM pp OR sale_price IS DISTINCT FROM ps"""

INGEST_STREAM_SQL = INGEST_CARD_RUNS_SQL

WATCHLIST_ALERT_STREAM_SQL = f"""WITH {OBSERVATIONS_CTE},
last AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, name ORDER BY {ORD_ASC.replace('NULLS FIRST', 'DESC NULLS LAST')}) AS rn FROM obs)
  WHERE rn = 1)
SELECT l.run_id, w.subscriber_id, l.name, coalesce(l.sale_price, l.price) AS effective_price, w.target_price
FROM last l JOIN watchlist w ON lower(l.name) = lower(w.name)
WHERE coalesce(l.sale_price, l.price) < w.target_price"""


def _daily_names() -> str:
    from shelfprice.plans.legacy_reports_sql import daily_share_sql

    return f"WITH {OBSERVATIONS_CTE} " + daily_share_sql("obs", key="name")


DAILY_SALE_SHARE_STREAM_SQL = _daily_names()
