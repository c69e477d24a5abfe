"""Evaluation splits of rating tables: per-user hold-out and contiguous k-fold.

Both are defined on a total order of the rows.  Neither uses a window without
PARTITION BY: the per-user hold-out ranks only the first ``stop`` rows of each
user (Spark limits each group per partition before the shuffle), and the
k-fold split numbers rows with the range-partitioned ``global_position``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_position, ntile_fold, top_k_per_group


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols],
                           *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in cols])


def holdout_per_user(ratings: DataFrame, order: Sequence[Column], start: int = 1, stop: int = 10,
                     max_test: int = 0, user: str = "user_id", split_col: str = "split") -> DataFrame:
    """Label each row ``test`` or ``train``: positions ``start..stop`` of each user are test.

    ``order`` orders one user's rows.  Identical rows are interchangeable, so a
    test row is matched back by value and multiplicity: the test candidates are
    counted per distinct row, and only that many copies of the row turn test.
    With ``max_test > 0`` only the first ``max_test`` test rows in
    (user, position) order stay test.
    """
    cols = ratings.columns
    ranked = top_k_per_group(ratings, [user], order, stop, rank_col="__pos")
    test = ranked.filter(F.col("__pos") >= start)
    if max_test > 0:
        test = global_position(test, [F.col(user), F.col("__pos")], "__gpos").filter(F.col("__gpos") <= max_test)
    quota = test.groupBy(*cols).agg(F.count(F.lit(1)).alias("__quota"))
    tagged = _null_safe_join(ratings, quota, cols, "left")
    matched = tagged.filter(F.col("__quota").isNotNull())
    copy_no = F.row_number().over(Window.partitionBy(*cols).orderBy(F.lit(1)))
    matched = matched.withColumn(
        split_col, F.when(copy_no <= F.col("__quota"), F.lit("test")).otherwise(F.lit("train")))
    unmatched = tagged.filter(F.col("__quota").isNull()).withColumn(split_col, F.lit("train"))
    return matched.select(*cols, split_col).unionByName(unmatched.select(*cols, split_col))


def kfold_split(df: DataFrame, order: Sequence[Column], k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Assign rows to ``k`` contiguous folds in ``order`` with sizes as ``ntile(k)`` gives them."""
    if k < 1:
        raise ValueError("k must be at least 1")
    positioned = global_position(df, order, "__pos", with_total="__n")
    return positioned.withColumn(fold_col, ntile_fold(F.col("__pos"), F.col("__n"), k)).drop("__pos", "__n")


def train_test_split(df: DataFrame, key: str, weights: tuple[float, float] = (0.5, 0.5),
                     seed: int = 42, split_col: str = "split") -> DataFrame:
    """Repeatable random split on a key: the same key and seed always land on the same side.

    A hash of (seed, key) replaces ``randomSplit``, whose result depends on
    partitioning and row order.
    """
    total = float(sum(weights))
    cut = weights[0] / total
    u = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.withColumn(split_col, F.when(u < cut, F.lit("train")).otherwise(F.lit("test")))
