"""A hand-made three-run price fixture with the edge cases of change capture.

Runs 1 to 3 fall on 2024-01-01 to 2024-01-03.  Products and prices are made
up for the tests.
"""

import datetime as dt
from decimal import Decimal as D

from shelfprice import schemas as S

# name: prices per run as (price, sale_price); None means not seen that run.
PRICES = {
    "alpha": [("20.00", None), ("20.00", None), ("20.00", "14.00")],
    "bravo": [("30.00", None), ("32.00", None), ("50.00", "35.00")],
    "charlie": [None, ("40.00", None), ("48.00", "36.00")],
    "delta": [("40.00", "29.80"), ("40.00", "29.80"), None],
    "echo": [None, None, ("10.00", None)],
    "foxtrot": [("0.00", "0.00"), None, None],
    "golf": [(None, None), (None, None), None],
    "hotel": [("15.00", None), ("15.00", "12.00"), ("15.00", None)],
}
WATCHLIST = [(1, "alpha", "15.00"), (1, "echo", "10.00"), (2, "golf", "5.00"), (2, "zulu", "1.00"), (3, "HOTEL", "16.00")]


def _d(v):
    return None if v is None else D(v)


def observations(spark):
    rows = []
    for pos, (name, per_run) in enumerate(sorted(PRICES.items())):
        for r, pair in enumerate(per_run, start=1):
            if pair is None:
                continue
            rows.append(
                (r, dt.datetime(2024, 1, r, 6, 0, 0), 1, pos, name, "spirits", f"https://shop.example/products/{name}",
                 _d(pair[0]), _d(pair[1]))
            )
    return spark.createDataFrame(rows, S.OBSERVATIONS)


def runs(spark):
    return spark.createDataFrame(
        [(r, dt.datetime(2024, 1, r, 6, 0, 0), "tester", "manual") for r in (1, 2, 3)], S.SCRAPE_RUNS
    )


def watchlist(spark):
    return spark.createDataFrame([(s, n, _d(t)) for s, n, t in WATCHLIST], S.WATCHLIST)


def empty_catalog(spark):
    return spark.createDataFrame([], S.LEGACY_CATALOG)
