"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import scratch_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write the rows once to the session's shared checkpoint folder and continue from there.

    Parquet takes about a third of the space of a checkpoint.  The files go when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.parquet(path)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it.

    Inside the lambda of an array function, a plain column expression would be computed again for every
    element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_count(text: Column) -> Column:
    """Number of words; null counts as none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def map_batches(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | dict | None],
                schema: str) -> DataFrame:
    """Apply ``work`` to each Arrow batch; it returns the output columns by name, or None for no rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                out = work(batch)
                if out is not None:
                    yield out if isinstance(out, pa.RecordBatch) else pa.RecordBatch.from_pydict(out)

    return df.mapInArrow(run, schema)


def before_in_group(df: DataFrame, group: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier in a shuffled order.

    The order is that of a hash of the ``order`` columns.  Every group is cut into 1,024 ranges of the hash, summed
    separately and shifted by the sums of the earlier ranges, so that no group needs one task.  Null is a group of
    its own.  ``df`` must give the same rows each time it is read.
    """
    keyed = (df.withColumn("_value", value).withColumn("_hash", F.xxhash64(*order))
             .withColumn("_range", F.shiftright("_hash", 54)))
    rows = Window.unboundedPreceding, -1
    own = Window.partitionBy(group, "_range").orderBy("_hash", *order).rowsBetween(*rows)
    sums = keyed.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).agg(F.sum("_value").alias("_sum"))
    shift = F.coalesce(F.sum("_sum").over(Window.partitionBy("_group").orderBy("_at").rowsBetween(*rows)), F.lit(0))
    shifts = sums.select("_group", "_at", shift.alias("_shift"))
    return (keyed.withColumn("_before", F.coalesce(F.sum("_value").over(own), F.lit(0)))
            .join(shifts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_at")))
            .withColumn(out, F.col("_before") + F.col("_shift"))
            .drop("_value", "_hash", "_range", "_group", "_at", "_before", "_shift"))
