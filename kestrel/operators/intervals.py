"""Merging intervals that follow each other closely, and finding the interval that holds a point."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def merge_close(rows: DataFrame, keys: Sequence[str], gap: int, totals: Sequence[Column], start: str = "start",
                end: str = "end", bucket: int | None = DAY) -> DataFrame:
    """One row per run of intervals of which each starts less than ``gap`` after all before it have ended.

    ``start``, ``end``, ``gap`` and ``bucket`` are whole numbers in one unit.  ``totals`` are aggregates that keep their
    column's name and can be applied to their own results, such as sums.  Intervals are merged within buckets of time
    first, so that only a few for each bucket meet in one task, however many a key has.  Without ``bucket`` they move only
    once, which suits keys whose intervals overlap little.  Null keys are keys; intervals without start or end must be
    left out before.
    """

    def merged(df: DataFrame, parts: list[str]) -> DataFrame:
        order = Window.partitionBy(*parts).orderBy(start, end)
        before = F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1))
        opens = F.coalesce(F.col(start) - before >= gap, F.lit(True)).cast("long")
        return (df.withColumn("_opens", opens)
                .withColumn("_run", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(*parts, "_run").agg(F.min(start).alias(start), F.max(end).alias(end), *totals).drop("_run"))

    if bucket is None:
        return merged(rows, list(keys))
    in_buckets = merged(rows.withColumn("_bucket", F.floor(F.col(start) / bucket)), [*keys, "_bucket"])
    return merged(in_buckets.drop("_bucket"), list(keys))


def join_within(points: DataFrame, at: str, intervals: DataFrame, start: str, end: str, block: int) -> DataFrame:
    """Points with the columns of every interval for which ``start <= at < end``.

    Both sides are cut into blocks of ``block`` units and joined on the block's number, so no pair outside a common
    block is looked at.  Points and intervals must have no column name in common.
    """
    last = F.greatest(F.col(start), F.col(end) - 1)
    spread = intervals.withColumn("_block", F.explode(F.sequence(F.floor(F.col(start) / block), F.floor(last / block))))
    return (points.withColumn("_block", F.floor(F.col(at) / block)).join(spread, "_block")
            .filter((F.col(at) >= F.col(start)) & (F.col(at) < F.col(end))).drop("_block"))
