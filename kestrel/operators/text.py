"""Word counts over a text column.

Tokens are made with ``split`` + ``explode`` inside whole-stage code
generation, and counted with a partial-then-final aggregate, so a very common
word costs one row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_position

# Anything other than an ASCII letter, digit or underscore separates words.
NON_WORD = r"[^A-Za-z0-9_]+"


def tokens(df: DataFrame, col: str, pattern: str = " ", lowercase: bool = False,
           keep_empty: bool = False) -> DataFrame:
    """One row per token of the non-NULL texts, split on ``pattern`` (a regex)."""
    tok = F.explode(F.split(F.col(col), pattern)).alias("word")
    out = df.filter(F.col(col).isNotNull()).select(tok)
    if not keep_empty:
        out = out.filter(F.col("word") != "")
    if lowercase:
        out = out.select(F.lower("word").alias("word"))
    return out


def word_count(df: DataFrame, col: str = "text", lowercase: bool = False) -> DataFrame:
    """Occurrences of each token split on single spaces; empty tokens dropped; case kept by default."""
    return tokens(df, col, " ", lowercase).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_normalized(df: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of lower-cased tokens split on every non-word (non-ASCII-word) character."""
    return tokens(df, col, NON_WORD, lowercase=True).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_ranking(df: DataFrame, col: str = "text") -> DataFrame:
    """Normalised word counts numbered from rarest to most frequent, ties by word."""
    counts = word_count_normalized(df, col)
    return global_position(counts, [F.col("count"), F.col("word")]).select("position", "word", "count")
