"""Reading the input tables.

Tables are Parquet files or folders named ``<name>.parquet`` under one base
folder.  Reads stay lazy: column pruning and filters written later in a job are
pushed into the Parquet scan by Catalyst, so callers never need to pre-select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch scan of one input table."""
    return spark.read.parquet(table_path(base_dir, name))
