"""Calendar helpers over date and timestamp columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_day(c: Column | str) -> Column:
    """The calendar day of a date or timestamp; the time of day is dropped."""
    return F.to_date(F.col(c) if isinstance(c, str) else c)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(calendar_day(c), "month")


def date_parts(c: Column | str, names=("year", "month", "day")) -> list[Column]:
    """Year, month and day of month as ints, named by ``names``."""
    d = calendar_day(c)
    return [F.year(d).alias(names[0]), F.month(d).alias(names[1]),
            F.dayofmonth(d).alias(names[2])]


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(calendar_day(later), calendar_day(earlier))
