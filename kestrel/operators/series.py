"""Time series without gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_series(readings: DataFrame, keys: Sequence[str], day: str, value: str) -> DataFrame:
    """``(keys, day, value, filled)``: one row per day from a key's first reading to its last.

    ``readings`` has one row per key and day.  A missing day gets the point on the straight line between the readings
    around it and is marked as filled.  A key's readings meet in one task, at most one for each day of its history.
    """
    by_day = Window.partitionBy(*keys).orderBy(day)
    after, next_value = F.lead(day).over(by_day), F.lead(value).over(by_day)
    spans = readings.select(*keys, day, value, F.datediff(after, F.col(day)).alias("__days"), next_value.alias("__next"))
    steps = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("__days") - 1, F.lit(0)))).alias("__i")
    point = F.col(value) + (F.col("__next") - F.col(value)) * F.col("__i") / F.col("__days")
    return spans.select("*", steps).select(
        *keys, F.date_add(day, F.col("__i")).alias(day),
        F.when(F.col("__i") == 0, F.col(value)).otherwise(point).alias(value), (F.col("__i") > 0).alias("filled"))
