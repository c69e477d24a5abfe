"""Streaming jobs over a post stream (``post_id``, ``created_at``, ``text``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import windows


def post_text(posts: DataFrame) -> DataFrame:
    """Every post's id, time and text as it arrives (append mode)."""
    return posts.select("post_id", "created_at", "text")


def hashtags(posts: DataFrame) -> DataFrame:
    """Space-separated tokens starting with ``#``, kept as written (case and punctuation matter)."""
    tok = F.explode(F.split(F.col("text"), " ")).alias("tag")
    return (posts.filter(F.col("text").isNotNull()).select(tok, "created_at")
            .filter(F.col("tag").startswith("#")))


def hashtag_slots(batch: DataFrame, slide_seconds: int = 1) -> DataFrame:
    return windows.count_by_slot(hashtags(batch), ["tag"], "created_at", slide_seconds)


def trending_hashtags(slot_counts: DataFrame, size_seconds: int = 300, slide_seconds: int = 1,
                      k: int = 10) -> DataFrame:
    """Per trailing window, the ``k`` most used hashtags (ties by tag), ranked 1..k."""
    ranked = windows.top_per_sliding_window(slot_counts, "tag", size_seconds, slide_seconds, k)
    return ranked.select("window_end", "rank", "tag", "count")


def running_text_length(posts: DataFrame) -> DataFrame:
    """Streaming global aggregate: posts with text and their total length in code points."""
    rows = posts.filter(F.col("text").isNotNull())
    return rows.agg(F.count(F.lit(1)).alias("num_posts"),
                    F.coalesce(F.sum(F.length("text")), F.lit(0)).cast("bigint").alias("total_chars"))


def with_means(totals: DataFrame) -> DataFrame:
    """Truncated and exact mean length from the running totals."""
    n = F.col("num_posts")
    t = F.col("total_chars")
    return totals.select(n.cast("bigint").alias("num_posts"), t.alias("total_chars"),
                         F.when(n > 0, ((t - F.pmod(t, n)) / n).cast("bigint")).alias("mean_truncated"),
                         F.when(n > 0, t.cast("double") / n.cast("double")).alias("mean_exact"))
