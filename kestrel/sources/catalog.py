"""Catalog tables: overwrite-only saves and keyed, bucketed tables.

Tables are created with an explicit ``LOCATION`` so their files live on the
cluster's shared storage and a re-run replaces them instead of adding rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from kestrel.operators.keyed import check_keyed_rows


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def save_table(df: DataFrame, name: str, location: str, query: str | None = None) -> DataFrame:
    """Drop the table if it exists, create it, overwrite it with ``df`` and read it back with SQL."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(df)}) USING parquet LOCATION '{location}'")
    df.write.insertInto(name, overwrite=True)
    return spark.sql(query or f"SELECT * FROM {name}")


def write_keyed_table(df: DataFrame, name: str, key: str, required: Sequence[str], location: str,
                      buckets: int = 2, quarantine: str | None = None) -> DataFrame:
    """A table keyed by ``key``, hash-partitioned into ``buckets``, holding only valid rows.

    Rows with a NULL key or required column, and every copy of a repeated key,
    are rejected (written to ``quarantine`` when given).  Bucketing on the key
    lets later joins and aggregations on it skip the shuffle.
    """
    spark = df.sparkSession
    accepted, rejected = check_keyed_rows(df, [key], required)
    if quarantine:
        rejected.write.mode("overwrite").parquet(quarantine)
    return write_bucketed_table(accepted, name, key, location, buckets)


def write_bucketed_table(df: DataFrame, name: str, key: str, location: str, buckets: int = 2) -> DataFrame:
    """A table of rows whose ``key`` is known to be unique, hash-partitioned and sorted by it."""
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    (df.write.mode("overwrite").format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", location).saveAsTable(name))
    return spark.table(name)


def query_table(spark: SparkSession, table: str, view: str, sql: str) -> DataFrame:
    """Expose a table (or any connector's table) as a view and query it with SQL text."""
    spark.table(table).createOrReplaceTempView(view)
    return spark.sql(sql)


def query_connector(spark: SparkSession, fmt: str, options: dict[str, str], view: str, sql: str) -> DataFrame:
    """Load an external table through a connector format, register it as a view, run SQL over it."""
    spark.read.format(fmt).options(**options).load().createOrReplaceTempView(view)
    return spark.sql(sql)
