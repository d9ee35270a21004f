"""Test helpers: a local session, the table folder, and DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
import time
from collections import Counter

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = [
    "scrape_runs", "legacy_catalog", "legacy_history", "card_texts", "listing_pages",
    "watchlist", "subscribers", "api_responses",
]


def data_dir(sf: str) -> str:
    """Folder of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(df, con, sql: str) -> str | None:
    """None when the frame equals the SQL result as a multiset; else a short diff."""
    cols, expected = rows_of_sql(con, sql)
    if list(df.columns) != list(cols):
        return f"columns differ: {df.columns} vs {cols}"
    got = rows_of_spark(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra, missing = a - b, b - a
    return (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"extra {list(extra.elements())[:3]} missing {list(missing.elements())[:3]}"
    )
