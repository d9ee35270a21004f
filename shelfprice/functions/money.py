"""Money and percentage expressions.

Prices are DECIMAL(12,2).  Every percentage is computed from whole cents with
integer arithmetic, so that rounding and threshold tests are exact: a
discount of exactly 25% is never mistaken for 25.0000001%.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.schemas import MONEY

# A valid amount: digits with at most two decimals, nothing else.
AMOUNT_PATTERN = r"^[0-9]+(\.[0-9]{1,2})?$"


def cents(c: Column) -> Column:
    """A DECIMAL(12,2) amount as whole cents (BIGINT); NULL stays NULL."""
    return (c * F.lit(100)).cast("bigint")


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative BIGINTs (a div b); NULL when b is 0."""
    exact = (a - F.pmod(a, b)).cast("decimal(38,0)")
    return F.when(b != 0, (exact / b.cast("decimal(38,0)")).cast("bigint"))


def round_half_away(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to an integer, exactly; NULL if den is 0."""
    q = int_div(F.abs(num) * 2 + F.abs(den), F.abs(den) * 2)
    return F.when((num < 0) != (den < 0), -q).otherwise(q)


def effective_price(price: Column, sale_price: Column) -> Column:
    """The price a buyer pays: the sale price when on sale, else the list price."""
    return F.coalesce(sale_price, price)


def discount_parts(price: Column, sale_price: Column) -> tuple[Column, Column]:
    """Numerator and denominator of 100 * (price - sale_price) / price in cents."""
    p, s = cents(price), cents(sale_price)
    return (p - s) * 100, p


def discount(price: Column, sale_price: Column) -> Column:
    """Unrounded discount in percent as a double; NULL if a price is NULL or price is 0."""
    n, d = discount_parts(price, sale_price)
    return F.when(d != 0, n / d)


def discount_exact(price: Column, sale_price: Column) -> Column:
    """Unrounded discount as a high-precision decimal, for means rounded once at the end."""
    n, d = discount_parts(price, sale_price)
    return F.when(d != 0, n.cast("decimal(20,0)") / d.cast("decimal(20,0)"))


def discount_pct(price: Column, sale_price: Column) -> Column:
    """Discount rounded half away from zero to a whole percent (INT)."""
    n, d = discount_parts(price, sale_price)
    return round_half_away(n, d).cast("int")


def discount_above(price: Column, sale_price: Column, threshold: int) -> Column:
    """True when the exact discount is strictly above ``threshold`` percent."""
    n, d = discount_parts(price, sale_price)
    t = F.lit(int(threshold))
    return F.coalesce(
        F.when(d > 0, n > d * t).when(d < 0, n < d * t).otherwise(F.lit(False)),
        F.lit(False),
    )


def percent_of(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero (INT); NULL when whole is 0."""
    return round_half_away(part.cast("bigint") * 100, whole.cast("bigint")).cast("int")


def percent_of_2dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded half away from zero to two places, as DECIMAL(5,2)."""
    hundredths = round_half_away(part.cast("bigint") * 10000, whole.cast("bigint"))
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)")


def parse_amount(text: Column) -> Column:
    """A plain amount text ('12.5', '1299.00') as DECIMAL(12,2); NULL if not valid."""
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast(MONEY))


def is_amount(text: Column) -> Column:
    """True when the text is a plain amount that fits DECIMAL(12,2)."""
    return F.coalesce(text.rlike(AMOUNT_PATTERN) & text.try_cast(MONEY).isNotNull(), F.lit(False))


def band(value: Column) -> Column:
    """Colour band of a whole percentage: green from 50, orange from 25, else red."""
    return F.when(value >= 50, "green").when(value >= 25, "orange").when(value.isNotNull(), "red")
