"""Calendar expressions: month keys, weekdays and English names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]
# English day names, Sunday first (weekday 0 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def year_month(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(d, "yyyy-MM")


def weekday(d: Column) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(d) - 1


def month_name(month: Column) -> Column:
    """English name of a month number 1-12."""
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month.cast("int"))


def day_name(wd: Column) -> Column:
    """English name of a weekday 0 (Sunday) - 6."""
    return F.element_at(F.array(*[F.lit(n) for n in DAY_NAMES]), wd.cast("int") + 1)
