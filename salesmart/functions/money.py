"""Column expressions for exact money and percentages.

Money stays decimal from the scan to the result: a Python float literal would
turn a decimal column into a double, so constants are decimal literals.
``round`` on a decimal rounds half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quotient(part: Column, whole: Column, factor: int = 1) -> Column:
    """``part x factor / whole``, fit to be rounded once to six places or fewer.

    Spark rounds a decimal quotient to its own scale, and rounding that again
    may go wrong just below a half. So the quotient is cut off after six places,
    and a seventh tells whether anything was cut: 12.3449996 stays below 12.345.
    Null when ``whole`` is null or 0.
    """
    part, whole = part.cast("decimal(28,8)"), F.nullif(whole.cast("decimal(28,8)"), F.lit(0))
    scaled = part * F.lit(factor * 10 ** 6).cast("decimal(9,0)")
    cut = F.call_function("div", scaled, whole).cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(6,6)")
    sign = (F.signum(part) * F.signum(whole)).cast("decimal(1,0)")
    more = F.when(scaled % whole != 0, sign * F.lit("0.0000001").cast("decimal(7,7)")).otherwise(F.lit(0))
    return (cut + more).cast("decimal(27,7)")


def rounded(c: Column | str, places: int = 2) -> Column:
    """Round half away from zero and fix the type to ``decimal(38, places)``."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, places).cast(f"decimal(38,{places})")


def percent(part: Column | str, whole: Column | str) -> Column:
    """``part x 100 / whole``, to be rounded to six places or fewer; null when whole is null or 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return _quotient(part, whole, 100)


def change_percent(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) x 100 / previous``; null when previous is null or 0."""
    current = F.col(current) if isinstance(current, str) else current
    previous = F.col(previous) if isinstance(previous, str) else previous
    return percent(current - previous, previous)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Decimal ratio, to be rounded to six places or fewer; null when the denominator is null or 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    denominator = F.col(denominator) if isinstance(denominator, str) else denominator
    return _quotient(numerator, denominator)


def gross_revenue(qty: Column | str = "order_qty", price: Column | str = "unit_price") -> Column:
    """Quantity times unit price, exact: ``decimal(38,4)``."""
    qty = F.col(qty) if isinstance(qty, str) else qty
    price = F.col(price) if isinstance(price, str) else price
    return (qty * price).cast("decimal(38,4)")


def net_revenue(qty: Column | str = "order_qty", price: Column | str = "unit_price",
                discount: Column | str = "unit_price_discount") -> Column:
    """Gross minus gross x discount, exact: ``decimal(38,8)``.

    The discount is a fraction below 10, so it is narrowed to ``decimal(5,4)``
    first; multiplying two wide decimals would make Spark cut the scale to 6.
    """
    qty = F.col(qty) if isinstance(qty, str) else qty
    price = F.col(price) if isinstance(price, str) else price
    discount = F.col(discount) if isinstance(discount, str) else discount
    gross = qty * price
    return (gross - gross * discount.cast("decimal(5,4)")).cast("decimal(38,8)")
