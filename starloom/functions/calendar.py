"""Calendar helpers for the date dimension and the monthly mart."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(day: Column | str) -> Column:
    """The date written yyyyMMdd, as an integer; NULL for a NULL date."""
    d = _col(day)
    return (F.year(d) * F.lit(10000) + F.month(d) * F.lit(100) + F.dayofmonth(d)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(day), "month")


def month_start_from_date_key(key: Column | str) -> Column:
    """First day of the month of a yyyyMMdd integer key, without a join to the date dimension."""
    k = _col(key)
    return F.make_date(
        (k / F.lit(10000)).cast("int"),
        ((k / F.lit(100)).cast("int") % F.lit(100)),
        F.lit(1),
    )
