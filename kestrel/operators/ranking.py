"""Distributed positions, top-k and contiguous folds.

A window with an ORDER BY and no PARTITION BY moves every row into one task.
``global_position`` numbers rows 1..n in a total order without that: rows are
range-partitioned on the sort keys (balanced by sampling), numbered inside each
range, and shifted by the row counts of the earlier ranges.  The offsets table
holds one row per range partition, so broadcasting it is always safe.  The
numbered ranges are checkpointed before the offsets are taken, because two
executions of a sampled range partitioning may draw different bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

_PID = "__range_pid"
_LOCAL = "__local_pos"


def _cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_position(df: DataFrame, order: Sequence[Column | str], out_col: str = "position",
                    num_partitions: int | None = None, with_total: str | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order``.

    ``order`` should be a total order (ties broken by key); rows equal in every
    sort key get consecutive positions in an unspecified order.  With
    ``with_total`` set, the total row count is added under that name.
    """
    keys = _cols(order)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id())
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(_PID).orderBy(*keys)))
    # Range bounds come from sampling the input, and a shuffled input can be
    # sampled differently by two executions; the sizes and the local positions
    # must come from one execution, so it is materialised once.
    checkpoint_root(spark)
    local = local.checkpoint(eager=True)
    sizes = local.groupBy(_PID).agg(F.max(_LOCAL).alias("__size"))
    offsets = sizes.select(
        _PID,
        (F.sum("__size").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
        F.sum("__size").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding,
                                                             Window.unboundedFollowing)).alias("__total"),
    )
    out = local.join(F.broadcast(offsets), _PID).withColumn(
        out_col, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_LOCAL)).cast("bigint"))
    if with_total:
        out = out.withColumn(with_total, F.col("__total").cast("bigint"))
    return out.drop(_PID, _LOCAL, "__offset", "__total")


def top_k(df: DataFrame, order: Sequence[Column | str], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their rank 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by one merge of
    at most ``k`` rows per partition, so only ``k`` rows ever meet in one task.
    """
    keys = _cols(order)
    head = df.orderBy(*keys).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*keys)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of every group, ranked 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial per-partition
    group limit before the shuffle, so a hot group sends at most ``k`` rows per
    input partition across the network.
    """
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def ntile_fold(position: Column, total: Column, k: int) -> Column:
    """Fold 1..k of a 1-based position among ``total`` rows, as SQL ``ntile(k)`` assigns it."""
    q = (total / F.lit(k)).cast("bigint")
    rem = total - q * F.lit(k)
    big = rem * (q + 1)
    first = ((position - 1) / (q + 1)).cast("bigint") + 1
    rest = rem + ((position - big - 1) / F.greatest(q, F.lit(1))).cast("bigint") + 1
    return F.when(position <= big, first).otherwise(rest).cast("int")
