"""Cards from stored listing page HTML.

A card is an element whose class attribute holds the whole token
``card__information``, outside ``script``, ``style`` and elements with the
``hidden`` attribute.  From each card's first descendant with the matching
class token come the name (``card__heading``), the link
(``full-unstyled-link``, its href resolved against the page URL), the price
text (``card__product-price``) and the offer text
(``card__product-price-offer``).  Texts are what a reader sees: entities
decoded, hidden content skipped, ASCII whitespace runs collapsed, trimmed.

Parsing is the one step here that needs Python: it runs per page inside
``mapInArrow`` with the standard library's HTML tokenizer, so pages are
parsed where they are read and never shuffled.  Duplicate page rows are removed
after extraction, on small card rows keyed by a hash of the HTML, so the
raw HTML never crosses a shuffle.
"""

from __future__ import annotations

import html as html_lib
import re
from collections.abc import Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from shelfprice.session import small_batches

# Class tokens that identify a card and its parts.
CARD_CLASS = "card__information"
FIELD_CLASSES = (
    ("name", "card__heading"),
    ("link", "full-unstyled-link"),
    ("price_text", "card__product-price"),
    ("offer_text", "card__product-price-offer"),
)
# Elements without content, and elements whose edges separate words.
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody thead tr td th ul".split()
)
SKIP_TAGS = frozenset(("script", "style"))
_SPACE = re.compile(r"[ \t\n\r\f]+")

PAGE_KEY = ["run_id", "observed_at", "page_id", "url", "landed_at", "html_hash"]


class _Card:
    __slots__ = ("texts", "link", "seen")

    def __init__(self):
        self.texts: dict[str, list[str]] = {}
        self.link: str | None = None
        self.seen: set[str] = set()


class CardParser(HTMLParser):
    """Collects cards in document order from one HTML document."""

    def __init__(self, base_url: str | None):
        super().__init__(convert_charrefs=True)
        self.base_url = base_url or ""
        self.cards: list[_Card] = []
        # Open elements: (tag, skips text, card opened here, slots opened here)
        self.stack: list[tuple[str, bool, _Card | None, list[tuple[_Card, str]]]] = []
        self.skip = 0
        self.open_cards: list[_Card] = []
        self.slots: list[tuple[_Card, str]] = []

    def _space(self):
        for card, field in self.slots:
            card.texts[field].append(" ")

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self.skip:
            self._space()
        if tag in VOID_TAGS:
            return
        attr = dict(attrs)
        skips = tag in SKIP_TAGS or "hidden" in attr
        classes = set((attr.get("class") or "").split())
        card = None
        opened: list[tuple[_Card, str]] = []
        if not self.skip and not skips:
            if CARD_CLASS in classes:
                card = _Card()
                self.cards.append(card)
                self.open_cards.append(card)
            # An element is a descendant of every card still open, so a nested card's heading may serve its outer card too.
            for target in self.open_cards if card is None else self.open_cards[:-1]:
                for field, cls in FIELD_CLASSES:
                    if cls in classes and field not in target.seen:
                        target.seen.add(field)
                        if field == "link":
                            href = attr.get("href")
                            target.link = urljoin(self.base_url, href) if href is not None else None
                        else:
                            target.texts[field] = []
                            opened.append((target, field))
        self.stack.append((tag, skips, card, opened))
        if skips:
            self.skip += 1
        self.slots.extend(opened)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i][0] == tag:
                break
        else:
            return
        while len(self.stack) > i:
            t, skips, card, opened = self.stack.pop()
            if skips:
                self.skip -= 1
            for slot in opened:
                self.slots.remove(slot)
            if card is not None:
                self.open_cards.remove(card)
        if tag in BLOCK_TAGS and not self.skip:
            self._space()

    def handle_data(self, data):
        if self.skip:
            return
        for card, field in self.slots:
            card.texts[field].append(data)

    def finish(self):
        """Ends a document that may be cut off: trailing text counts, a cut tag does not."""
        tail = self.rawdata
        cut = tail.find("<")
        text = tail if cut < 0 else tail[:cut]
        if text:
            self.handle_data(html_lib.unescape(text))
        self.rawdata = ""


def _visible(parts: list[str] | None) -> str | None:
    if parts is None:
        return None
    return _SPACE.sub(" ", "".join(parts)).strip(" ")


def parse_cards(html: str | None, url: str | None) -> list[tuple[str | None, str | None, str | None, str | None]]:
    """(name, link, price_text, offer_text) of each card in document order."""
    if html is None:
        return []
    parser = CardParser(url)
    parser.feed(html)
    parser.finish()
    return [
        (_visible(c.texts.get("name")), c.link, _visible(c.texts.get("price_text")), _visible(c.texts.get("offer_text")))
        for c in parser.cards
    ]


def _extract_batches(batches: Iterator) -> Iterator:
    import pyarrow as pa

    for batch in batches:
        htmls = batch.column("html").to_pylist()
        urls = batch.column("url").to_pylist()
        src, pos, names, links, prices, offers = [], [], [], [], [], []
        for i, (h, u) in enumerate(zip(htmls, urls)):
            for p, (name, link, price, offer) in enumerate(parse_cards(h, u)):
                src.append(i)
                pos.append(p)
                names.append(name)
                links.append(link)
                prices.append(price)
                offers.append(offer)
        idx = pa.array(src, type=pa.int64())
        cols = [batch.column(c).take(idx) for c in PAGE_KEY]
        cols += [
            pa.array(pos, type=pa.int32()),
            pa.array(names, type=pa.string()),
            pa.array(links, type=pa.string()),
            pa.array(prices, type=pa.string()),
            pa.array(offers, type=pa.string()),
        ]
        yield pa.RecordBatch.from_arrays(cols, names=PAGE_KEY + ["position", "name", "link", "price_text", "offer_text"])


def page_rows(listing_pages: DataFrame) -> DataFrame:
    """Page rows with a SHA-256 of the HTML, the identity used to drop exact copies."""
    return listing_pages.select(
        "run_id", "observed_at", "page_id", "url", "landed_at", F.sha2(F.col("html"), 256).alias("html_hash"), "html"
    )


def cards_of_rows(pages: DataFrame) -> DataFrame:
    """One row per card of every page row (copies not yet removed), keyed by page identity."""
    small_batches(pages.sparkSession)
    key_fields = [f for f in pages.schema.fields if f.name in PAGE_KEY]
    schema = StructType(
        key_fields
        + [
            StructField("position", IntegerType(), True),
            StructField("name", StringType(), True),
            StructField("link", StringType(), True),
            StructField("price_text", StringType(), True),
            StructField("offer_text", StringType(), True),
        ]
    )
    return pages.select(*PAGE_KEY, "html").mapInArrow(_extract_batches, schema)


def extracted_cards(listing_pages: DataFrame) -> DataFrame:
    """Cards of the distinct page rows, keyed by page identity (``PAGE_KEY``) and position."""
    return cards_of_rows(page_rows(listing_pages)).dropDuplicates(PAGE_KEY + ["position"])


def extract_cards(listing_pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Cards of the distinct page rows, one row per card in document order."""
    cards = extracted if extracted is not None else extracted_cards(listing_pages)
    return cards.select("run_id", "observed_at", "page_id", "url", "position", "name", "link", "price_text", "offer_text")


def card_counts(listing_pages: DataFrame, extracted: DataFrame | None = None) -> DataFrame:
    """Cards found per (run_id, page_id) over its distinct rows; 0 for empty or broken pages.

    ``extracted`` may pass cards already taken from the same pages, so the
    HTML is parsed once for cards and counts.
    """
    cards = extracted if extracted is not None else extracted_cards(listing_pages)
    distinct_rows = page_rows(listing_pages).select(*PAGE_KEY).distinct()
    found = cards.groupBy(*PAGE_KEY).agg(F.count(F.lit(1)).alias("_n"))
    per_row = (
        distinct_rows.alias("r")
        .join(found.alias("f"), [F.col(f"r.{c}").eqNullSafe(F.col(f"f.{c}")) for c in PAGE_KEY], "left")
        .select("r.run_id", "r.page_id", F.coalesce(F.col("f._n"), F.lit(0)).alias("_n"))
    )
    return per_row.groupBy("run_id", "page_id").agg(F.sum("_n").cast("bigint").alias("cards"))
