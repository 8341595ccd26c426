"""Calendar attributes of business dates, independent of the session time zone.

Dates are ``DateType`` and carry no zone. Where a timestamp must become a day
(``utc_date``) the conversion goes through epoch seconds, so the result is the
UTC calendar day whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before the date (ISO weeks run Monday to Sunday)."""
    return F.date_sub(_col(d), F.weekday(_col(d)))


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyymmdd."""
    c = _col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number, 1..53 (2024-12-30 is week 1)."""
    return F.weekofyear(_col(d))


def iso_weekday(d: Column | str) -> Column:
    """1 for Monday .. 7 for Sunday."""
    return (F.weekday(_col(d)) + 1).cast("int")


def day_name(d: Column | str) -> Column:
    """English full weekday name, 'Monday' .. 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday."""
    return F.weekday(_col(d)) >= 5


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(_col(later), _col(earlier)).cast("int")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months between the months of two dates."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")
