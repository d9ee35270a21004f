"""Sale periods, restocks, products gone from the shelf and watched names without a product, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D

from shelfprice import schemas as S
from shelfprice.operators.reports import real_savings
from shelfprice.operators.shelf import off_shelf_products, renamed_products, unmatched_watchlist
from shelfprice.operators.timeline import sale_periods

NBSP = " "


def _at(day, hour=6):
    return dt.datetime(2024, 1, day, hour)


def test_sale_periods(spark):
    prices = [  # time, price, sale price
        (_at(1), "10.00", "9.00"), (_at(1, 8), "10.00", "5.00"), (_at(1, 9), "10.00", None), (_at(2), "20.00", "13.00"),
        (_at(4), "0.00", "0.00"), (_at(5), None, "12.00"), (_at(6), "9.00", None), (_at(6, 7), "9.00", None),
        (_at(7), None, "8.00"), (_at(7), None, "8.00"),
    ]
    rows = [("a", 1, t, 1, 0, p and D(p), s and D(s)) for t, p, s in prices] + [("b", 1, _at(1), 1, 0, D(1), None)]
    got = sorted(tuple(r) for r in sale_periods(spark.createDataFrame(rows, S.HISTORY)).collect())
    assert got == [
        ("a", 1, _at(1), _at(1, 9), D("5.00"), 50),
        ("a", 2, _at(2), _at(6), D("0.00"), 35),
        ("a", 3, _at(7), None, D("8.00"), None),
    ]
    assert sale_periods(spark.createDataFrame([], S.HISTORY)).count() == 0


def test_real_savings(spark):
    rows = [  # product, day, price, sale price
        ("a", 1, "10.00", None), ("a", 2, None, None), ("a", 3, "16.00", "8.00"), ("a", 4, "20.00", "9.00"),  # list price raised twice
        ("b", 1, "5.00", None), ("b", 2, "12.00", "6.00"), ("c", 1, None, "3.00"), ("d", 1, "8.00", "4.00"), ("d", 2, "8.00", None), ("e", 1, "0.00", None), ("e", 2, "0.00", "0.00"),
    ]
    history = spark.createDataFrame([(k, d, _at(d), 1, 0, p and D(p), s and D(s)) for k, d, p, s in rows], S.HISTORY)
    catalog = spark.createDataFrame([(k, k.upper()) for k in "abcde"], "product_id string, name string")
    assert sorted(tuple(r) for r in real_savings(catalog, history).collect()) == [
        ("a", "A", D("20.00"), D("9.00"), D("10.00"), 55, 10), ("b", "B", D("12.00"), D("6.00"), D("5.00"), 50, -20),
        ("c", "C", None, D("3.00"), None, None, None), ("e", "E", D("0.00"), D("0.00"), D("0.00"), None, None),
    ]


def test_off_shelf_products(spark):
    catalog = spark.createDataFrame(
        [("1", "Gin"), ("2", f"Old{NBSP} Rum "), ("3", "gin"), ("4", "Rye"), ("5", f"Dry  {NBSP}Sake")], "product_id string, name string"
    )
    prices = spark.createDataFrame([("2", D(5), None), ("1", D(1), None)], "product_id string, price decimal(12,2), sale_price decimal(12,2)")
    seen = spark.createDataFrame(
        [(7, "Gin"), (9, "Gin"), (7, "Old Rum"), (7, "Old Rum"), (8, "Dry Sake"), (9, "Dry Sake"), (8, None), (8, "Rye"), (10, None)],
        "run_id bigint, name string",
    )
    got = sorted(tuple(r) for r in off_shelf_products(catalog, prices, seen).collect())
    assert got == [("2", f"Old{NBSP} Rum ", 7, 2, D(5), None), ("3", "gin", None, 3, None, None), ("4", "Rye", 8, 1, None, None)]
    assert off_shelf_products(catalog, prices, seen.limit(0)).count() == 0


def test_renamed_products(spark):
    catalog = spark.createDataFrame(
        [("1", "Old Rum", 1), ("2", f"RUM{NBSP}old 750ml", 5), ("3", "old rum XO", 4), ("4", "Rum", 9), ("5", " ", 1), ("6", "Gin", 2), ("7", "Gin Dry", 3)],
        "product_id string, name string, first_run_id bigint",
    )
    history = spark.createDataFrame([("1", 2), ("6", 3)], "product_id string, run_id bigint")
    seen = spark.createDataFrame([(3, "Old Rum"), (7, "old rum"), (3, "old rum XO"), (6, None)], "run_id bigint, name string")
    watchlist = spark.createDataFrame([(1, "OLD RUM", D(1)), (1, "old rum", None), (2, "Old Rum", D(2)), (3, "Rum", D(1))], S.WATCHLIST)
    got = sorted(tuple(r) for r in renamed_products(catalog, history, seen, watchlist).collect())
    assert got == [
        ("1", "Old Rum", 3, "2", f"RUM{NBSP}old 750ml", 5, 2),
        ("2", f"RUM{NBSP}old 750ml", 5, "4", "Rum", 9, 0),
        ("3", "old rum XO", 4, "4", "Rum", 9, 0),
    ]


def test_renamed_products_are_those_of_comparing_all_names(spark):
    rng = random.Random(3)
    names = {" ".join(rng.choices("abcdefg", k=rng.randint(1, 4))) for _ in range(120)}
    rows = [(str(i), name, rng.randint(1, 30)) for i, name in enumerate(sorted(names))]
    expected = {}
    for a, old, last in rows:
        after = [(run, b) for b, new, run in rows if run > last and (set(old.split()) <= set(new.split()) or set(new.split()) <= set(old.split()))]
        if after:
            expected[a] = min(after)
    empty = lambda schema: spark.createDataFrame([], schema)
    got = renamed_products(
        spark.createDataFrame(rows, "product_id string, name string, first_run_id bigint"),
        empty("product_id string, run_id bigint"), empty("run_id bigint, name string"), empty(S.WATCHLIST),
    )
    assert {r["product_id"]: (r["new_run_id"], r["new_product_id"]) for r in got.collect()} == expected


def test_unmatched_watchlist(spark):
    catalog = spark.createDataFrame([("Añejo Gin",), (f"AÑEJO{NBSP}gin",), ("Rye",)], "name string")
    watchlist = spark.createDataFrame(
        [(1, "añejo gin", None), (1, " añejo gin", D(1)), (1, " añejo gin", D(2)), (2, "Lamp", None), (2, "RYE", D(1))], S.WATCHLIST
    )
    got = sorted(tuple(r) for r in unmatched_watchlist(catalog, watchlist).collect())
    assert got == [(1, " añejo gin", [f"AÑEJO{NBSP}gin", "Añejo Gin"]), (2, "Lamp", [])]


def _response(number, day, quantities, place=5, asked=(1, 2, None, 1), status=200):
    items = ",".join(f'{{"id":{i},"quantity":{q},"title":"T{n}","price":"$1"}}' for n, (i, q) in enumerate(quantities))
    return number, _at(day), place, list(asked), status, f'{{"products":[{items}]}}'
