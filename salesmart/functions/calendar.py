"""Calendar parts of order dates, fixed to English names and Sunday = 1."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reporting_day(as_of: dt.date | None = None) -> Column:
    """The day that recency is counted to: ``as_of``, or today."""
    return F.current_date() if as_of is None else F.lit(as_of).cast("date")


def sales_year(c: Column | str = "order_date") -> Column:
    return F.year(_c(c))


def sales_month(c: Column | str = "order_date") -> Column:
    return F.month(_c(c))


def sales_quarter(c: Column | str = "order_date") -> Column:
    return F.quarter(_c(c))


def month_name(year: Column | str, month: Column | str) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(F.make_date(_c(year), _c(month), F.lit(1)), "MMMM")


def day_name(c: Column | str = "order_date") -> Column:
    """Full English weekday name, e.g. ``Sunday``."""
    return F.date_format(_c(c), "EEEE")


def weekday_number(c: Column | str = "order_date") -> Column:
    """1 for Sunday through 7 for Saturday."""
    return F.dayofweek(_c(c))


def month_start(c: Column | str = "order_date") -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(F.to_date(_c(c)), "month")


def quarter_start(c: Column | str = "order_date") -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(F.to_date(_c(c)), "quarter")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(F.to_date(_c(end)), F.to_date(_c(start)))
