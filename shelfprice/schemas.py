"""Explicit schemas of the stored tables and of derived frames."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCRAPE_RUNS = _s(
    ("run_id", LongType()),
    ("started_at", TimestampType()),
    ("username", StringType()),
    ("execution_context", StringType()),
)

LEGACY_CATALOG = _s(
    ("product_id", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("link", StringType()),
    ("first_run_id", LongType()),
)

HISTORY = _s(
    ("product_id", StringType()),
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("page_id", LongType()),
    ("position", IntegerType()),
    ("price", MONEY),
    ("sale_price", MONEY),
)

CARD_TEXTS = _s(
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("page_id", LongType()),
    ("url", StringType()),
    ("position", IntegerType()),
    ("name", StringType()),
    ("link", StringType()),
    ("price_text", StringType()),
    ("offer_text", StringType()),
    ("landed_at", TimestampType()),
)

LISTING_PAGES = _s(
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("page_id", LongType()),
    ("url", StringType()),
    ("html", StringType()),
    ("landed_at", TimestampType()),
)

WATCHLIST = _s(
    ("subscriber_id", LongType()),
    ("name", StringType()),
    ("target_price", MONEY),
)

SUBSCRIBERS = _s(
    ("subscriber_id", LongType()),
    ("email", StringType()),
    ("sms_address", StringType()),
    ("subscribed_at", TimestampType()),
)

API_RESPONSES = _s(
    ("response_id", LongType()),
    ("requested_at", TimestampType()),
    ("location_id", IntegerType()),
    ("requested_ids", ArrayType(LongType())),
    ("status", IntegerType()),
    ("body", StringType()),
)

# Cards as extracted from listing page HTML.
CARDS = _s(
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("page_id", LongType()),
    ("url", StringType()),
    ("position", IntegerType()),
    ("name", StringType()),
    ("link", StringType()),
    ("price_text", StringType()),
    ("offer_text", StringType()),
)

# Clean observations: one parsed card of a committed run.
OBSERVATIONS = _s(
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("page_id", LongType()),
    ("position", IntegerType()),
    ("name", StringType()),
    ("category", StringType()),
    ("link", StringType()),
    ("price", MONEY),
    ("sale_price", MONEY),
)

CHANGES = StructType(HISTORY.fields + [StructField("reason", StringType(), True)])

# Current products: a catalog row with the product's latest stored price row, if it has one.
PRODUCTS = StructType(LEGACY_CATALOG.fields + [f for f in HISTORY.fields if f.name != "product_id"])

RUNS = _s(
    ("run_id", LongType()),
    ("observed_at", TimestampType()),
    ("username", StringType()),
    ("execution_context", StringType()),
)

OUTBOX = _s(
    ("subscriber_id", LongType()),
    ("channel", StringType()),
    ("subject", StringType()),
    ("body", StringType()),
)

BOOL = BooleanType()
