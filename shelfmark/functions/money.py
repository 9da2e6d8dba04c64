"""Exact decimal arithmetic for money and percentages.

Money is never floating point.  Spark's ``round`` on decimals rounds half
away from zero, which is the rounding every report uses.  Divisions go
through ``try_divide`` so a zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

LINE_MONEY = DecimalType(14, 2)
#: Sums before a division: with few whole digits, Spark keeps 10 or more decimals of the quotient.
DIVIDED = DecimalType(24, 6)


def rounded(expr: Column, scale: int = 0, precision: int = 18) -> Column:
    """Round half away from zero to ``scale`` decimals and fix the decimal type."""
    return F.round(expr, scale).cast(DecimalType(precision, scale))


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num.cast(DIVIDED), den)


def pct(num: Column, den: Column, scale: int = 1, precision: int = 7) -> Column:
    """100 x num / den rounded to ``scale`` decimals; NULL when den is 0."""
    return rounded(F.try_divide(num.cast(DIVIDED) * F.lit(100), den), scale, precision)


def gross(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price, rounded to cents."""
    return F.round(quantity * unit_price, 2).cast(LINE_MONEY)


def net(quantity: Column, unit_price: Column, discount: Column) -> Column:
    """quantity x unit_price x (1 - discount), computed exactly, rounded to cents."""
    return F.round(quantity * unit_price * (F.lit(1) - discount), 2).cast(LINE_MONEY)


def margin(quantity: Column, unit_price: Column, discount: Column, unit_cost: Column) -> Column:
    """quantity x (unit_price x (1 - discount) - unit_cost), exact, rounded to cents."""
    return F.round(quantity * (unit_price * (F.lit(1) - discount) - unit_cost), 2).cast(LINE_MONEY)
