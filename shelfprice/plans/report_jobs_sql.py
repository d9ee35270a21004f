"""Plain SQL (DuckDB dialect) stating the results of the API and message-line jobs."""

from shelfprice.plans.legacy_reports_sql import (
    PRICE_CHANGES_LAST_TWO_RUNS_SQL,
    TOP_DEALS_SQL,
    WATCHLIST_HITS_SQL,
)


def _json_text(field: str) -> str:
    """A JSON string's text, a number's or object's compact JSON, NULL for null or absent."""
    t = f"json_type(e, '$.{field}')"
    return (
        f"CASE WHEN {t} = 'VARCHAR' THEN json_extract_string(e, '$.{field}') "
        f"WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.{field}') AS VARCHAR) END"
    )


def _json_int(field: str, sql_type: str) -> str:
    t = f"json_type(e, '$.{field}')"
    return f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(e, '$.{field}') AS {sql_type}) END"


PRODUCTS_CTE = f"""ok AS (
  SELECT response_id, requested_ids, body FROM api_responses
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
    AND json_type(body, '$.products') = 'ARRAY' END, false)),
el AS (SELECT response_id, requested_ids, unnest(json_extract(body, '$.products[*]')) AS e FROM ok),
products AS (
  SELECT response_id, requested_ids, {_json_int('id', 'BIGINT')} AS id, {_json_int('quantity', 'INTEGER')} AS quantity,
    json_extract_string(e, '$.title') AS title, {_json_text('offer')} AS offer, {_json_text('price')} AS price
  FROM el)"""

EXTRACT_PRODUCTS_SQL = f"WITH {PRODUCTS_CTE} SELECT response_id, id, quantity, title, offer, price FROM products"

IN_STOCK_PRODUCTS_SQL = f"""WITH {PRODUCTS_CTE}
SELECT response_id, id, title, offer, price FROM products
WHERE list_contains(requested_ids, id) AND quantity > 0"""

STOCK_LOOKUP_SQL = IN_STOCK_PRODUCTS_SQL

FAILED_RESPONSES_SQL = "SELECT response_id, status, body FROM api_responses WHERE status IS DISTINCT FROM 200"

MALFORMED_RESPONSES_SQL = """SELECT response_id, body FROM api_responses
WHERE status = 200 AND NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
  AND json_type(body, '$.products') = 'ARRAY' END, false)"""

CURRENT_STOCK_SQL = f"""WITH readable AS (
  SELECT * FROM api_responses
  WHERE status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
    AND json_type(body, '$.products') = 'ARRAY' END, false)),
checks AS (
  SELECT DISTINCT location_id, id, requested_at, response_id
  FROM (SELECT location_id, requested_at, response_id, unnest(requested_ids) AS id FROM readable)
  WHERE id IS NOT NULL),
last_checks AS (
  SELECT * FROM checks
  QUALIFY row_number() OVER (PARTITION BY location_id, id ORDER BY requested_at DESC, response_id DESC) = 1),
elements AS (
  SELECT response_id, unnest(json_extract(body, '$.products[*]')) AS e,
    generate_subscripts(json_extract(body, '$.products[*]'), 1) AS place
  FROM readable),
stocked AS (
  SELECT response_id, {_json_int('id', 'BIGINT')} AS id, {_json_int('quantity', 'INTEGER')} AS quantity,
    json_extract_string(e, '$.title') AS title, {_json_text('offer')} AS offer, {_json_text('price')} AS price
  FROM elements WHERE {_json_int('quantity', 'INTEGER')} > 0
  QUALIFY row_number() OVER (PARTITION BY response_id, {_json_int('id', 'BIGINT')} ORDER BY place) = 1)
SELECT location_id, id, requested_at AS checked_at, stocked.response_id IS NOT NULL AS in_stock, quantity, title, offer, price
FROM last_checks LEFT JOIN stocked USING (response_id, id)"""


def _esc(x: str) -> str:
    return f"coalesce(replace(replace(replace(replace(CAST({x} AS VARCHAR), '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '\"', '&quot;'), 'n/a')"


def _money(x: str) -> str:
    return f"coalesce('$' || CAST({x} AS VARCHAR), 'n/a')"


def _num(x: str) -> str:
    return f"coalesce(CAST({x} AS VARCHAR), 'n/a')"


ITEM = f"""'<a href="' || {_esc('link')} || '">' || {_esc('name')} || '</a> (' || {_esc('product_id')} || ')'"""


def _block(p: str, s: str, pct: str) -> str:
    return (
        f"CASE WHEN {s} IS NOT NULL THEN '<s>' || {_money(p)} || '</s> <b>' || {_money(s)} || ' ' || {_num(pct)} "
        f"|| '%</b> off!' ELSE {_money(p)} END"
    )


WATCHLIST_LINES_SQL = f"""SELECT subscriber_id, product_id, name,
  {ITEM} || '<br>The price is below the price point of ' || {_money('target_price')} || ': It is now <b>'
  || {_money('effective_price')} || '</b>' AS line
FROM ({WATCHLIST_HITS_SQL})"""

DEAL_LINES_SQL = f"""SELECT product_id,
  {ITEM} || '<br><s>' || {_money('price')} || '</s> <b>' || {_money('sale_price')} || ' ' || {_num('discount_pct')}
  || '%</b> off!' AS line
FROM ({TOP_DEALS_SQL})"""

CHANGE_LINES_SQL = f"""SELECT product_id,
  {ITEM} || '<br>Currently ' || {_block('price', 'sale_price', 'discount_pct')} || ' Previously '
  || {_block('prev_price', 'prev_sale_price', 'prev_discount_pct')}
  || CASE gouge_type WHEN 1 THEN ' (Sale not better than previous price!)'
                     WHEN 2 THEN ' (Bumped price above previous price)' ELSE '' END AS line
FROM ({PRICE_CHANGES_LAST_TWO_RUNS_SQL})"""

BUILD_ALERTS_SQL = f"""SELECT subscriber_id, 'Watchlist hit' AS subject, CAST(count(*) AS INTEGER) AS items,
  string_agg('<li>' || line || '</li>', '' ORDER BY rn) AS body
FROM (SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY name, product_id, line) AS rn
      FROM ({WATCHLIST_LINES_SQL}))
WHERE rn <= 100
GROUP BY subscriber_id"""
