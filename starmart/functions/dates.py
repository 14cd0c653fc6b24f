"""Date helpers: integer ``yyyymmdd`` dates, month starts, ages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: str | Column, strict: bool = False) -> Column:
    """Parse an integer ``yyyymmdd`` date.

    NULL, a decimal text that is not 8 characters, or an impossible calendar
    date give NULL. With ``strict`` an impossible 8-digit date raises
    instead, which fails the job (the older, procedural load behaved so).

    The digits are split arithmetically and the day is checked against the
    month's last day, which keeps parsing as cheap as the scan itself (no
    text formatting or pattern parsing per row).
    """
    v = _col(c)
    year = F.floor(v / 10000).cast("int")
    month = (F.floor(v / 100) % 100).cast("int")
    day = (v % 100).cast("int")
    eight = v.between(10000000, 99999999)
    safe_month = F.least(F.greatest(month, F.lit(1)), F.lit(12))
    month_days = F.dayofmonth(F.last_day(F.make_date(year, safe_month, F.lit(1))))
    valid = eight & month.between(1, 12) & day.between(F.lit(1), month_days)
    parsed = F.when(valid, F.make_date(year, month, day))
    if not strict:
        return parsed
    return F.when(
        eight & ~valid, F.raise_error(F.concat(F.lit("invalid yyyymmdd date: "), v.cast("string"))).cast("date")
    ).otherwise(parsed)


def month_start(c: str | Column) -> Column:
    """First day of the month of a date (NULL stays NULL)."""
    return F.trunc(_col(c), "month")


def whole_years_between(born: str | Column, on: str | Column) -> Column:
    """Whole years completed between two dates (age on a day)."""
    b, d = _col(born), _col(on)
    years = F.year(d) - F.year(b)
    before_birthday = (F.month(d) < F.month(b)) | ((F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return years - F.when(before_birthday, 1).otherwise(0)
