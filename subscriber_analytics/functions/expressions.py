"""Column builders shared by the reports.

All of them are compositions of built-in Spark SQL functions, so they stay
inside whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from subscriber_analytics.schemas import MONEY

# Inclusive upper ages of age bands 1, 2 and 3.  Anything above the last
# bound, and a missing age, falls into band 4; minors are in band 1.
AGE_BAND_UPPER = (25, 40, 65)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_band(age: str | Column = "age", upper: tuple[int, ...] = AGE_BAND_UPPER) -> Column:
    """Band number of an age: 1 up to 25, 2 for 26-40, 3 for 41-65, else 4."""
    age = _col(age)
    branches = [(age <= bound, band) for band, bound in enumerate(upper, start=1)]
    return case_when(branches, default=len(upper) + 1).cast("int")


def case_when(branches: list[tuple[Column, object]], default=None) -> Column:
    """The value of the first branch whose condition is true; a NULL
    condition falls through; ``default`` (NULL unless given) otherwise."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def text_contains(c: str | Column, needle: str) -> Column:
    """Literal, case-sensitive substring test (pushed to Parquet scans)."""
    return _col(c).contains(needle)


def day_of_month(d: str | Column) -> Column:
    return F.dayofmonth(_col(d))


def round_decimal(c: str | Column, scale: int = 2) -> Column:
    """Round half up to ``scale`` decimals by casting to decimal."""
    return _col(c).cast(f"decimal(17,{scale})")


def in_range(c: str | Column, lo, hi) -> Column:
    """Inclusive range test."""
    return _col(c).between(lo, hi)


def month_start(month: str) -> date:
    """First day of a ``yyyy-MM`` month."""
    year, mon = (int(p) for p in month.split("-"))
    return date(year, mon, 1)


def shift_month(month: str, delta: int) -> str:
    """The ``yyyy-MM`` month ``delta`` months after ``month``."""
    start = month_start(month)
    index = start.year * 12 + start.month - 1 + delta
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def in_month(c: str | Column, month: str) -> Column:
    """Date in the given ``yyyy-MM`` month, as a range Parquet can prune on."""
    start = month_start(month)
    end = month_start(shift_month(month, 1))
    c = _col(c)
    return (c >= F.lit(start)) & (c < F.lit(end))


def in_days(c: str | Column, month: str, first_day: int, last_day: int) -> Column:
    """Date within days ``first_day``..``last_day`` of a month, inclusive."""
    start = month_start(month)
    c = _col(c)
    return (c >= F.lit(start.replace(day=first_day))) & (c <= F.lit(start.replace(day=last_day)))


def month_text(c: str | Column) -> Column:
    """The ``yyyy-MM`` text of a date."""
    return F.date_format(_col(c), "yyyy-MM")


def iso_weekday(c: str | Column) -> Column:
    """ISO day of the week: Monday = 1 to Sunday = 7."""
    return (F.weekday(_col(c)) + 1).cast("int")


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def money_times(amount: str | Column, factor: str) -> Column:
    """``amount x factor`` in exact decimal, rounded half up to cents.

    The factor is a decimal literal, never a float, so the product is never
    widened to double.
    """
    return (_col(amount) * F.lit(Decimal(factor))).cast(MONEY)


def adjust_price(amount: str | Column, condition: Column, factor: str) -> Column:
    """Multiply and round where ``condition`` holds, else keep the amount."""
    return F.when(condition, money_times(amount, factor)).otherwise(_col(amount))


def round_half_up_div(numerator: str | Column, denominator: str | Column, scale: int = 2) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``scale``.

    Computed in whole numbers, so the result is exact rather than a rounded
    quotient rounded again: ``numerator * 10^scale`` must be whole (a count,
    a sum of integers, or money with at most ``scale`` decimals).  Null when
    the denominator is 0 or null.
    """
    num = (_col(numerator) * F.lit(10 ** scale)).cast("decimal(38,0)")
    den = _col(denominator).cast("decimal(38,0)")
    quotient = floor_div(F.abs(num) * 2 + den, den * 2)
    signed = F.when(num < 0, -quotient).otherwise(quotient)
    unit = F.lit(Decimal(1).scaleb(-scale))
    return F.when(den != 0, (signed * unit).cast(f"decimal(17,{scale})"))


def floor_div(a: Column, b: Column) -> Column:
    """Floor of ``a / b`` for whole-number decimals with ``b > 0``.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the decimal division that
    follows is exact and no intermediate rounding can move the floor.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def weighted_sum(weighted: list[tuple[Column, float]]) -> Column:
    """``w1*c1 + w2*c2 + ...`` added left to right."""
    total = None
    for column, weight in weighted:
        term = column * F.lit(weight)
        total = term if total is None else total + term
    return total


def midnight_after_days(d: str | Column, days: int) -> Column:
    """The timestamp of midnight starting ``d + days`` (no time zone)."""
    return F.to_timestamp_ntz(F.date_add(_col(d), days).cast("string"))
