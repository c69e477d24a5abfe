"""Grouped statistics, histograms, previews and joins with a dimension table.

All aggregates are Spark built-ins, so every ``groupBy`` runs as a partial
aggregate in each task, a shuffle of one row per key and task, and a final
merge: a hot key costs no more network than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.numeric import (exact_decimal, rounded_mean, rounded_mean_decimal,
                                       tenths_celsius_to_fahrenheit, truncated_mean)
from kestrel.operators.ranking import global_position, top_k


def value_histogram(df: DataFrame, col: str, count_col: str = "count") -> DataFrame:
    """Rows per distinct value of ``col`` (NULL is a value), ascending, NULL first."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
            .orderBy(F.col(col).asc_nulls_first()))


def integer_mean_by(df: DataFrame, key: str, value: str, out_col: str = "avg_value") -> DataFrame:
    """Per non-NULL key: sum(value) div count(value), truncated toward zero."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(value).alias("__s"), F.count(value).alias("__n"))
            .select(key, truncated_mean(F.col("__s"), F.col("__n")).alias(out_col))
            .orderBy(key))


def mean_by(df: DataFrame, key: str, value: str, scale: int | None = 2,
            out_col: str = "avg_value") -> DataFrame:
    """Per non-NULL key: exact mean of the non-NULL integer values, rounded half away from zero."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(value).alias("__s"), F.count(value).alias("__n"))
            .select(key, rounded_mean(F.col("__s"), F.col("__n"), scale).alias(out_col))
            .orderBy(key))


def summarize_by(df: DataFrame, key: str, value: str, id_col: str, name_col: str,
                 scale: int = 2, out_prefix: str = "friends") -> DataFrame:
    """Rounded mean of ``value``, greatest id and greatest name per key, ordered by the mean."""
    mean_col = f"avg_{out_prefix}"
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(value).alias("__s"), F.count(value).alias("__n"),
                              F.max(id_col).alias(f"max_{id_col}"),
                              F.max(name_col).alias(f"max_{name_col}"))
            .select(key, rounded_mean(F.col("__s"), F.col("__n"), scale).alias(mean_col),
                    f"max_{id_col}", f"max_{name_col}")
            .orderBy(F.col(mean_col).asc_nulls_first(), F.col(key)))


def decimal_mean_by(df: DataFrame, key: str, value: str, precision: int = 8, scale: int = 2,
                    out_col: str = "avg_value") -> DataFrame:
    """Exact mean per key as ``DECIMAL(precision, scale)``, largest first, NULL last."""
    return (df.filter(F.col(key).isNotNull())
            .groupBy(key).agg(F.sum(value).alias("__s"), F.count(value).alias("__n"))
            .select(key, rounded_mean_decimal(F.col("__s"), F.col("__n"), precision, scale).alias(out_col))
            .orderBy(F.col(out_col).desc_nulls_last(), F.col(key)))


def extreme_reading(df: DataFrame, kind: str, largest: bool, station: str = "station_id",
                    kind_col: str = "kind", value: str = "value", missing: float = -9999,
                    out_col: str = "temp_f") -> DataFrame:
    """Lowest or highest reading of one kind per station, converted to Fahrenheit.

    The conversion runs after the aggregate, once per station instead of once
    per row; ``min``/``max`` commute with the increasing conversion.
    """
    agg = F.max(value) if largest else F.min(value)
    return (df.filter((F.col(kind_col) == kind) & (F.col(value) != F.lit(missing)))
            .groupBy(station).agg(agg.alias("__v"))
            .select(station, tenths_celsius_to_fahrenheit(F.col("__v")).alias(out_col)))


def total_spend(df: DataFrame, customer: str = "cust_id", amount: str = "amount",
                scale: int | None = 2, out_col: str = "total_spent") -> DataFrame:
    """Exact decimal sum of non-NULL amounts per customer, rounded half away from zero."""
    total = F.sum(exact_decimal(amount, scale=3))
    if scale is not None:
        total = F.round(total, scale).cast(f"decimal(18,{scale})")
    return df.groupBy(customer).agg(total.alias(out_col))


def spend_ranking(df: DataFrame, customer: str = "cust_id", amount: str = "amount",
                  out_col: str = "total_spent") -> DataFrame:
    """Every customer numbered by total spend ascending (NULL last, ties by id)."""
    totals = total_spend(df, customer, amount, out_col=out_col)
    ranked = global_position(totals, [F.col(out_col).asc_nulls_last(), F.col(customer)])
    return ranked.select("position", customer, out_col)


def count_by(df: DataFrame, key: str, count_col: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_col))


def popular_items(ratings: DataFrame, k: int = 10, item: str = "item_id") -> DataFrame:
    """The ``k`` items with the most rating rows, ties by id, ranked 1..k."""
    counts = count_by(ratings, item, "num_ratings")
    return top_k(counts, [F.col("num_ratings").desc(), F.col(item)], k).select("rank", item, "num_ratings")


def with_names(df: DataFrame, names: DataFrame, key: str, name_col: str = "title") -> DataFrame:
    """Left-join a name onto each row by ``key``; ids without a name keep a NULL name.

    The names side is de-duplicated on the key first, so a repeated dictionary
    entry can never multiply rows.  Spark broadcasts it when its measured size
    is under the broadcast threshold and shuffles both sides otherwise.
    """
    dim = names.select(key, name_col).dropDuplicates([key])
    return df.join(dim, key, "left")


def popularity_with_names(ratings: DataFrame, titles: DataFrame, item: str = "item_id") -> DataFrame:
    """Rating count per item with its title, least rated first (ties by id)."""
    counts = count_by(ratings, item, "num_ratings")
    return (with_names(counts, titles, item)
            .select(item, "title", "num_ratings")
            .orderBy("num_ratings", item))


def rating_stats(ratings: DataFrame, titles: DataFrame, item: str = "item_id",
                 rating: str = "rating") -> DataFrame:
    """Count, mean, min and max of the non-NULL ratings per item, with its title."""
    stats = (ratings.filter(F.col(rating).isNotNull()).groupBy(item)
             .agg(F.count(F.lit(1)).alias("num_ratings"), F.avg(rating).alias("avg_rating"),
                  F.min(rating).alias("min_rating"), F.max(rating).alias("max_rating")))
    return with_names(stats, titles, item).select(item, "title", "num_ratings", "avg_rating",
                                                  "min_rating", "max_rating")


def first_rows(df: DataFrame, n: int, order: Sequence[Column | str], position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based position."""
    out = top_k(df, order, n, rank_col=position_col)
    return out.select(position_col, *df.columns)


def run_sql(spark, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run SQL text over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def lookup_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` appears in ``keys`` (a semi join: each row at most once)."""
    return df.join(keys.select(key).distinct(), key, "left_semi")


def update_matched(df: DataFrame, updates: DataFrame, key: str, condition: Column | None,
                   values: dict[str, Column]) -> DataFrame:
    """Rows of ``df`` whose key has a match in ``updates`` (and meet ``condition``) take new values.

    ``updates`` is reduced to its distinct keys first, so a key listed twice can
    never multiply rows; the result has exactly the rows of ``df``.  The match
    and every new value are evaluated on the row as it was before the update.
    """
    matched_keys = updates.select(F.col(key).alias("__k")).distinct().withColumn("__hit", F.lit(True))
    joined = df.join(matched_keys, F.col(key) == F.col("__k"), "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    flagged = joined.withColumn("__apply", hit)
    return flagged.select(*[F.when(F.col("__apply"), values[c]).otherwise(F.col(c)).alias(c) if c in values
                            else F.col(c) for c in df.columns])


def daily_readings(observations: DataFrame, kinds: Sequence[str], missing: int = -9999) -> DataFrame:
    """One row per station and date with a column per kind of reading, in whole units; missing ones are NULL."""
    value = F.when(F.col("value") != missing, F.col("value") / 10)
    return (observations.filter(F.col("kind").isin(list(kinds))).groupBy("station_id", "obs_date")
            .agg(*[F.max(F.when(F.col("kind") == kind, value)).alias(kind) for kind in kinds])
            .withColumn("day", F.to_date(F.col("obs_date").cast("string"), "yyyyMMdd")))
