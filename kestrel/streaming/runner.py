"""Running streaming queries and landing their micro-batches exactly once.

Micro-batch outputs are written under ``<folder>/batch_id=<n>`` with overwrite.
After a failure Spark replays the last uncommitted batch with the same id and
the same input, so the rewrite replaces a partial earlier attempt: the landed
folder holds each batch exactly once.  Readers get the union of all batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BatchFn = Callable[[DataFrame, int], None]

# Characters that would end or garble a line of an archived text, and how they are written.
ARCHIVE_CODES = [("%", "%25"), ("\n", "%0A"), ("\r", "%0D")]


def start(stream: DataFrame, on_batch: BatchFn | None, checkpoint: str, *, output_mode: str = "append",
          trigger: dict | None = None, query_name: str | None = None, sink_format: str | None = None,
          sink_path: str | None = None) -> StreamingQuery:
    """Start a streaming query with a checkpoint folder of its own.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default
    ``availableNow``: process what is there, then stop).  Either ``on_batch``
    (a ``foreachBatch`` callback) or ``sink_format``/``sink_path`` is used.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if query_name:
        writer = writer.queryName(query_name)
    if on_batch is not None:
        writer = writer.foreachBatch(on_batch)
        return writer.start()
    writer = writer.format(sink_format or "parquet")
    return writer.start(sink_path) if sink_path else writer.start()


def run_available(stream: DataFrame, on_batch: BatchFn | None, checkpoint: str, **kwargs) -> None:
    """Process everything available now, then return (raises if the query failed)."""
    query = start(stream, on_batch, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_every(stream: DataFrame, on_batch: BatchFn, checkpoint: str, interval: str) -> None:
    """Start a micro-batch every ``interval`` until nothing new is left, then stop."""
    query = start(stream, on_batch, checkpoint, trigger={"processingTime": interval})
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def land_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``folder/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch_id={batch_id}")


def lander(folder: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """A ``foreachBatch`` callback landing ``transform(batch)`` for every batch."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        land_batch(transform(batch) if transform else batch, folder, batch_id)
    return on_batch


def land_once(folder: str, key: list[str], time_col: str) -> BatchFn:
    """A ``foreachBatch`` callback landing each record once, however often it is delivered.

    A redelivery has the time of its original, so only landed rows of the batch's time span are looked up and no
    state is kept.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min(time_col).alias("low"), F.max(time_col).alias("high")).first()
        landed = read_landed(batch.sparkSession, folder, batch.schema, before=batch_id).filter(
            F.col(time_col).between(span.low, span.high) | F.col(time_col).isNull())
        land_batch(batch.dropDuplicates(key).join(landed.select(*key), key, "left_anti").select(*batch.columns),
                   folder, batch_id)
    return on_batch


def read_landed(spark: SparkSession, folder: str, schema=None, before: int | None = None) -> DataFrame:
    """All landed batches, or those before a batch id, as one DataFrame (without the ``batch_id`` column)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.parquet(folder)
    except Exception as exc:
        if schema is None or "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.filter(F.col("batch_id") < before)
    return df.drop("batch_id")


def latest_landed(spark: SparkSession, folder: str, schema=None) -> DataFrame:
    """Rows of the newest landed batch only (for sinks that land a full table each batch).

    When nothing was landed (an empty source never triggers a batch) the result
    is empty, with ``schema`` when given.
    """
    try:
        df = spark.read.parquet(folder)
    except Exception as exc:
        if schema is None or ("PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER" not in str(exc)):
            raise
        return spark.createDataFrame([], schema)
    newest = df.agg({"batch_id": "max"}).first()[0]
    return df.filter(df["batch_id"] == newest).drop("batch_id")


def micro_batch_sql(sql: str, view: str, folder: str) -> BatchFn:
    """A ``foreachBatch`` callback running SQL over each micro-batch alone, landing the result.

    The batch is registered as the temporary view ``view``; the SQL sees only
    that batch's rows.
    """
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        land_batch(batch.sparkSession.sql(sql), folder, batch_id)
    return on_batch


def archive_stream(stream: DataFrame, folder: str, checkpoint: str, stop_after: int | None = 1000,
                   text_col: str = "text", trigger: dict | None = None,
                   max_wait_seconds: float | None = None) -> StreamingQuery:
    """Save each non-empty batch's text as its own folder; stop once the total passes ``stop_after``, if given.

    Each text is one line, its line breaks and per cent signs written as %0A, %0D and %25; ``read_archive`` undoes
    this.  NULL texts are not saved.

    The running total is kept beside the batch outputs (one count per batch
    id), so a restarted query keeps counting from what was saved.  A batch
    that starts after the total has passed the limit archives nothing, so the
    archive holds exactly the batches up to the one that crossed it.  The call
    returns when the total passes the limit, when the query ends by itself
    (e.g. an ``availableNow`` trigger), or after ``max_wait_seconds``.
    """
    import time

    spark = stream.sparkSession
    counts = f"{folder.rstrip('/')}/_counts"

    def saved_total(before: int | None = None) -> int:
        try:
            saved = spark.read.parquet(counts)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER" in str(exc):
                return 0
            raise
        if before is not None:
            saved = saved.filter(F.col("batch_id") < before)
        return int(saved.agg(F.sum("n")).first()[0] or 0)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if stop_after is not None and saved_total(before=batch_id) > stop_after:
            return
        line = F.col(text_col)
        for char, code in ARCHIVE_CODES:
            line = F.replace(line, F.lit(char), F.lit(code))
        rows = batch.select(line.alias("value")).filter("value IS NOT NULL").persist()
        try:
            n = rows.count()
            if n:
                rows.write.mode("overwrite").text(f"{folder.rstrip('/')}/batch-{batch_id:012d}")
                spark.createDataFrame([(n,)], "n long").write.mode("overwrite") \
                    .parquet(f"{counts}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    query = start(stream, on_batch, checkpoint, trigger=trigger or {"processingTime": "1 second"})
    deadline = None if max_wait_seconds is None else time.monotonic() + max_wait_seconds
    while query.isActive:
        if (stop_after is not None and saved_total() > stop_after) or (deadline is not None and time.monotonic() > deadline):
            query.stop()
            break
        query.awaitTermination(1)
    return query


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """All texts that ``archive_stream`` saved under ``folder``."""
    try:
        saved = spark.read.text(f"{folder.rstrip('/')}/batch-*")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "text string")
    text = F.col("value")
    for char, code in reversed(ARCHIVE_CODES):
        text = F.replace(text, F.lit(code), F.lit(char))
    return saved.select(text.alias("text"))
