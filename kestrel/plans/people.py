"""Queries over the ``people`` table: friends per age, histograms, filters, SQL, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import relational
from kestrel.sources.tables import read_table


def _people(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "people")


def friends_by_age_truncated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean friends per age as the pair-count job computes it: sum div count, truncated."""
    return relational.integer_mean_by(_people(spark, base_dir), "age", "friends", out_col="avg_friends")


FRIENDS_BY_AGE_TRUNCATED_SQL = """
SELECT age, CAST(CASE WHEN count(friends) > 0
                      THEN CAST(sum(friends) AS BIGINT) // count(friends) END AS BIGINT) AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""


def friends_by_age_rounded(spark: SparkSession, base_dir: str, scale: int | None = 2) -> DataFrame:
    """True mean friends per age, rounded half away from zero to ``scale`` decimals."""
    return relational.mean_by(_people(spark, base_dir), "age", "friends", scale=scale, out_col="avg_friends")


_ROUNDED_MEAN = ("CAST(CASE WHEN count(friends) > 0 THEN sign(sum(friends)) * "
                 "((2 * abs(CAST(sum(friends) AS HUGEINT)) * 100 + count(friends)) // (2 * count(friends))) "
                 "END AS DOUBLE) / 100.0")

FRIENDS_BY_AGE_ROUNDED_SQL = f"""
SELECT age, {_ROUNDED_MEAN} AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY age
"""


def friends_by_age_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rounded mean friends, highest id and greatest name per age, ordered by the mean."""
    return relational.summarize_by(_people(spark, base_dir), "age", "friends", "id", "name")


FRIENDS_BY_AGE_SUMMARY_SQL = f"""
SELECT age, {_ROUNDED_MEAN} AS avg_friends, max(id) AS max_id, max(name) AS max_name
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY avg_friends NULLS FIRST, age
"""


def friends_by_age_decimal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean friends per age as DECIMAL(8,2), largest first."""
    return relational.decimal_mean_by(_people(spark, base_dir), "age", "friends", out_col="avg_friends")


FRIENDS_BY_AGE_DECIMAL_SQL = """
SELECT age, CAST(CAST(CASE WHEN count(friends) > 0 THEN sign(sum(friends)) *
            ((2 * abs(CAST(sum(friends) AS HUGEINT)) * 100 + count(friends)) // (2 * count(friends))) END
            AS DECIMAL(20,0)) / 100 AS DECIMAL(8,2)) AS avg_friends
FROM people WHERE age IS NOT NULL GROUP BY age ORDER BY avg_friends DESC NULLS LAST, age
"""


def people_count_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per age value, NULL age included as its own row."""
    return relational.value_histogram(_people(spark, base_dir), "age", "num_people")


PEOPLE_COUNT_BY_AGE_SQL = """
SELECT age, count(*) AS num_people FROM people GROUP BY age ORDER BY age NULLS FIRST
"""


def people_under_21(spark: SparkSession, base_dir: str, max_age: int = 21) -> DataFrame:
    """Name and age ten years on for every person younger than ``max_age``."""
    people = _people(spark, base_dir)
    return (people.filter(F.col("age") < max_age)
            .select("id", "name", "age", (F.col("age") + 10).alias("age_plus_10")))


PEOPLE_UNDER_21_SQL = """
SELECT id, name, age, age + 10 AS age_plus_10 FROM people WHERE age < 21
"""

TEENAGERS_QUERY = "SELECT id, name, age, friends FROM people WHERE age >= 13 AND age <= 19"


def teenagers_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL text over a temporary view of people: everyone aged 13 to 19."""
    _people(spark, base_dir).createOrReplaceTempView("people")
    return spark.sql(TEENAGERS_QUERY)


TEENAGERS_SQL = TEENAGERS_QUERY


def first_people_rows(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` people by id (then name, age, friends, NULL first) with a position."""
    order = [F.col(c).asc_nulls_first() for c in ("id", "name", "age", "friends")]
    return relational.first_rows(_people(spark, base_dir), n, order)


FIRST_PEOPLE_ROWS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id, name NULLS FIRST, age NULLS FIRST,
                                friends NULLS FIRST) AS INTEGER) AS position, id, name, age, friends
FROM people ORDER BY position LIMIT 10
"""
