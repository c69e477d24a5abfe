"""Batch queries over ``posts`` texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators import text
from kestrel.sources.tables import read_table


def word_count(spark: SparkSession, base_dir: str, lowercase: bool = False) -> DataFrame:
    """Words of post texts split on single spaces, case kept."""
    return text.word_count(read_table(spark, base_dir, "posts"), "text", lowercase)


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts WHERE text IS NOT NULL) t
WHERE word <> '' GROUP BY word
"""


def word_count_normalized(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased words split on every character that is not an ASCII letter, digit or underscore."""
    return text.word_count_normalized(read_table(spark, base_dir, "posts"), "text")


WORD_COUNT_NORMALIZED_SQL = """
SELECT lower(word) AS word, count(*) AS count
FROM (SELECT unnest(string_split_regex(text, '[^A-Za-z0-9_]+')) AS word FROM posts WHERE text IS NOT NULL) t
WHERE word <> '' GROUP BY lower(word)
"""


def word_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised word counts numbered from rarest to most frequent."""
    return text.word_ranking(read_table(spark, base_dir, "posts"), "text")


WORD_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY count, word) AS position, word, count FROM ({WORD_COUNT_NORMALIZED_SQL}) c
"""
