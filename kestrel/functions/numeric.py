"""Exact numeric expressions.

Money and temperatures are handled as decimals so a result never depends on
how rows were split across tasks (floating-point sums are order-sensitive).
Means of integers are rounded from the exact quotient with integer arithmetic,
which avoids the double rounding a fixed-scale decimal division would add.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_decimal(col: Column | str, scale: int = 3, precision: int = 18) -> Column:
    """A double or float read as the decimal it prints as, at ``scale`` places."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(f"decimal({precision},{scale})")


def rounded_mean(total: Column, count: Column, scale: int | None = 2) -> Column:
    """``total / count`` rounded half away from zero to ``scale`` places, as double.

    ``total`` and ``count`` are integers.  With ``scale`` None the plain quotient
    is returned.  A zero count gives NULL.
    """
    if scale is None:
        return F.when(count > 0, total.cast("double") / count.cast("double"))
    return F.when(count > 0, scaled_round(total, count, scale).cast("double") / F.lit(10 ** scale))


def scaled_round(total: Column, count: Column, scale: int) -> Column:
    """round_half_away(total / count * 10**scale) as an exact integer (decimal(38,0))."""
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    m = F.lit(10 ** scale).cast("decimal(38,0)")
    magnitude = F.floor((F.abs(t) * m * 2 + n) / (n * 2))
    return F.when(t < 0, -magnitude).otherwise(magnitude).cast("decimal(38,0)")


def rounded_mean_decimal(total: Column, count: Column, precision: int = 8, scale: int = 2) -> Column:
    """Exact mean rounded half away from zero, typed ``DECIMAL(precision, scale)``."""
    scaled = scaled_round(total, count, scale)
    return F.when(count > 0, (scaled / F.lit(10 ** scale)).cast(f"decimal({precision},{scale})"))


def truncated_mean(total: Column, count: Column) -> Column:
    """Integer quotient rounded toward zero (as Java and SQL ``div`` do); NULL for a zero count."""
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    magnitude = (F.abs(t) - F.abs(t) % n) / n
    return F.when(count > 0, F.when(t < 0, -magnitude).otherwise(magnitude).cast("bigint"))


def tenths_celsius_to_fahrenheit(col: Column | str, scale: int = 2) -> Column:
    """Tenths of a degree Celsius to Fahrenheit: ``v x 0.1 x 9/5 + 32``, exact, rounded."""
    v = exact_decimal(col, scale=3, precision=12)
    return F.round(v * F.lit(0.18).cast("decimal(4,2)") + F.lit(32), scale).cast(f"decimal(10,{scale})")
