"""Card text parsing, HTML card extraction and API bodies."""

import datetime as dt
import html
from decimal import Decimal as D

from pyspark.sql import functions as F

from shelfprice import schemas as S
from shelfprice.sources import cards, html_cards

NBSP = " "

# (price_text, offer_text, price, sale_price, parse_error)
PRICE_CASES = [
    ("$1,299.00", "$999.00", D("1299.00"), D("999.00"), False),
    ("$20.00", None, D("20.00"), None, False),
    ("$20.00 $15.00", None, D("20.00"), None, False),
    (f"$20.00{NBSP}$15.00", "$12.00", D("20.00"), D("12.00"), False),
    ("", None, None, None, False),
    ("", "$5.00", None, D("5.00"), False),
    ("From $9.99", None, None, None, True),
    ("$9.99 each", None, D("9.99"), None, True),
    ("$9.99", "", D("9.99"), None, True),
    ("$9.99", "Sale $12.00", D("9.99"), None, True),
    ("$9.999", None, None, None, True),
    (None, None, None, None, True),
]


def _cards(spark, rows):
    t = dt.datetime(2024, 2, 10, 7, 0, 0)
    data = [
        (81, t, 1, "https://shop.example/collections/gin", i, "Gin", "https://shop.example/products/gin", p, o, t)
        for i, (p, o) in enumerate(rows)
    ]
    return spark.createDataFrame(data, S.CARD_TEXTS)


def test_parse_card_prices(spark):
    df = cards.parse_card_prices(_cards(spark, [(p, o) for p, o, *_ in PRICE_CASES])).orderBy("position")
    got = [(r["price"], r["sale_price"], r["parse_error"]) for r in df.collect()]
    assert got == [(p, s, e) for _, _, p, s, e in PRICE_CASES]


def test_missing_name_is_an_error(spark):
    df = _cards(spark, [("$5.00", None)]).withColumn("name", F.lit(None).cast("string"))
    assert cards.parse_card_prices(df).first()["parse_error"] is True


def test_category_of_url(spark):
    urls = ["https://shop.example/collections/gin", "https://shop.example/collections/gin?page=2", "https://shop.example/collections/"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r[0] for r in df.select(cards.category_of(F.col("url"))).collect()] == ["gin", "gin?page=2", ""]


def _render(card):
    """Renders a card as a listing tile, escaping its texts."""
    name, href, price, offer = card
    parts = [f'<div class="card__information extra"><h3 class="card__heading"><a class="full-unstyled-link" href="{href}">{html.escape(name)}</a></h3>']
    if price is not None:
        parts.append(f'<div class="card__product-price"><span hidden>Regular price</span>{html.escape(price)}</div>')
    if offer is not None:
        parts.append(f'<div class="card__product-price-offer">{html.escape(offer)}</div>')
    parts.append("</div>")
    return "".join(parts)


def test_html_round_trip():
    made_up = [
        ("Salt & Lime <Reserve>", "/products/salt", "$1,299.00", "$999.00"),
        (f"Añejo{NBSP}Tequila 750 mL", "/products/anejo", "$20.00 $15.00", None),
        ('Quote "Pick"', "/products/q", "", None),
    ]
    page = "<html><body><script>var t='<div class=\"card__information\">x</div>';</script>" + "".join(
        f"<li>{_render(c)}</li>" for c in made_up
    ) + "</body></html>"
    got = html_cards.parse_cards(page, "https://shop.example/collections/tequila")
    want = [(n, "https://shop.example" + h, p, o) for n, h, p, o in made_up]
    assert got == want


def test_html_odd_markup():
    page = (
        '<div class="card__information"><h3 class="card__heading">Gin<br>Dry</h3>'
        '<div class="card__product-price-offer">$5.00</div><div class="card__product-price">$7.00</div></div>'
        '<div hidden><div class="card__information"><h3 class="card__heading">Hidden</h3></div></div>'
        '<div class="card__information"><h3 class="card__heading">Cut</h3><div class="card__product-price">$4.5'
    )
    got = html_cards.parse_cards(page, "https://shop.example/collections/gin")
    assert got == [("Gin Dry", None, "$7.00", "$5.00"), ("Cut", None, "$4.5", None)]
    assert html_cards.parse_cards(None, "x") == []
    assert html_cards.parse_cards("<html><body><h1>Try later</h1></body></html>", "x") == []


def test_a_nested_card_serves_its_outer_card():
    """Fields come from the first descendant, be it inside an inner card; what the outer card has itself comes first."""
    page = (
        '<div class="card__information"><div class="card__product-price">$9.00</div>'
        '<div class="card__information"><h3 class="card__heading"><a class="full-unstyled-link" href="/products/in">Inner</a></h3>'
        '<div class="card__product-price">$2.00</div></div><h3 class="card__heading">Late</h3></div>'
        '<div class="card__information"><h3 class="card__heading">Next</h3></div>'
    )
    link = "https://shop.example/products/in"
    assert html_cards.parse_cards(page, "https://shop.example/collections/gin") == [
        ("Inner", link, "$9.00", None), ("Inner", link, "$2.00", None), ("Next", None, None, None)
    ]


def test_extract_cards_and_counts(spark):
    t = dt.datetime(2024, 4, 21, 6, 0, 0)
    good = "<ul>" + "".join(f"<li>{_render((f'P{i}', f'/products/{i}', '$1.00', None))}</li>" for i in range(3)) + "</ul>"
    rows = [
        (223, t, 1, "https://shop.example/collections/gin", good, t),
        (223, t, 1, "https://shop.example/collections/gin", good, t),  # exact copy
        (223, t, 2, "https://shop.example/collections/rum", None, t),
        (223, t, 3, "https://shop.example/collections/rye", "<html>error</html>", t),
    ]
    pages = spark.createDataFrame(rows, S.LISTING_PAGES)
    extracted = html_cards.extract_cards(pages).orderBy("position").collect()
    assert [(r["position"], r["name"]) for r in extracted] == [(0, "P0"), (1, "P1"), (2, "P2")]
    counts = {(r["page_id"]): r["cards"] for r in html_cards.card_counts(pages).collect()}
    assert counts == {1: 3, 2: 0, 3: 0}
