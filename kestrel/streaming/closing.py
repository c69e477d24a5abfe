"""Traffic per period of event time, published once when the period is closed.

The clock of the stream is the newest arrival so far.  A period closes ``delay`` after its end; a line that arrives
then or later is late and is counted apart.  Of the open periods only the sums are kept, one row each, and a period's
row leaves with its publication.  Every file belongs to the id of a micro-batch, so a repeated batch replaces its own
output, and a restarted stream neither loses nor publishes anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import logs, windows
from kestrel.streaming import runner

MICROS = 1_000_000
ARRIVED = "period long, requests long, total_bytes long, late_requests long, newest long"
OPEN = "period long, requests long, total_bytes long, clock long"
PUBLISHED = "period long, requests long, total_bytes long"


class ClosingTraffic:
    """Requests and bytes of access-log lines per period, in files under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, period_seconds: int = 3600, delay_seconds: int = 3600):
        self.spark, self.folder, self.seconds = spark, folder, period_seconds
        self.period, self.delay = period_seconds * MICROS, delay_seconds * MICROS

    def _closes(self) -> F.Column:
        return (F.col("period") + 1) * self.period + self.delay

    def _open_after(self, batch: int) -> DataFrame:
        """Open periods after a batch, and a row without a period that keeps the clock."""
        if batch < 0:
            return self.spark.createDataFrame([], OPEN)
        return self.spark.read.schema(OPEN).parquet(f"{self.folder}/open/batch_id={batch}")

    def add(self, lines: DataFrame, batch: int) -> None:
        """Count the lines of a micro-batch, publish the periods that it closes and keep the open ones."""
        before = self._open_after(batch - 1)
        clock = before.agg(F.max("clock")).first()[0]
        parsed, _ = logs.parse_access_log(lines, keep=("received_at",))
        arrival = F.unix_micros("received_at")
        rows = parsed.filter("event_time IS NOT NULL").select(
            windows.slot_of(F.col("event_time"), self.seconds).alias("period"), "bytes", arrival.alias("arrival"))
        late = F.coalesce(F.greatest("arrival", F.lit(clock).cast("long")) >= self._closes(), F.lit(False))
        sums = rows.withColumn("late", late).groupBy("period").agg(
            F.count(F.when(~F.col("late"), 1)).alias("requests"),
            F.coalesce(F.sum(F.when(~F.col("late"), F.col("bytes"))), F.lit(0)).alias("total_bytes"),
            F.count(F.when(F.col("late"), 1)).alias("late_requests"), F.max("arrival").alias("newest"))
        runner.land_batch(sums, f"{self.folder}/arrived", batch)

        arrived = self.spark.read.schema(ARRIVED).parquet(f"{self.folder}/arrived/batch_id={batch}")
        newest = arrived.agg(F.max("newest")).first()[0]
        clock = max((t for t in (clock, newest) if t is not None), default=None)
        kept = (before.filter("period IS NOT NULL").drop("clock")
                .unionByName(arrived.filter("requests > 0").select("period", "requests", "total_bytes"))
                .groupBy("period").agg(F.sum("requests").alias("requests"), F.sum("total_bytes").alias("total_bytes")))
        closed = F.coalesce(self._closes() <= F.lit(clock).cast("long"), F.lit(False))
        runner.land_batch(kept.filter(closed), f"{self.folder}/published", batch)
        keeper = self.spark.createDataFrame([(None, 0, 0)], PUBLISHED)
        still_open = kept.filter(~closed).unionByName(keeper).withColumn("clock", F.lit(clock).cast("long"))
        runner.land_batch(still_open.coalesce(1), f"{self.folder}/open", batch)

    def published(self) -> DataFrame:
        """``(period, requests, total_bytes)`` of the closed periods."""
        return runner.read_landed(self.spark, f"{self.folder}/published", PUBLISHED)

    def open_periods(self) -> DataFrame:
        """The same of the periods that are still open."""
        return runner.latest_landed(self.spark, f"{self.folder}/open", OPEN).filter("period IS NOT NULL").drop("clock")

    def totals(self, ended: bool = False) -> DataFrame:
        """``(period_start, requests, total_bytes, late_requests)`` of closed periods; all are once the stream has ended."""
        on_time = self.published().unionByName(self.open_periods()) if ended else self.published()
        late = (runner.read_landed(self.spark, f"{self.folder}/arrived", ARRIVED).filter("late_requests > 0")
                .select("period", "late_requests"))
        both = on_time.unionByName(late, allowMissingColumns=True).groupBy("period").agg(
            *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("requests", "total_bytes", "late_requests")])
        return both.select(windows.slot_start(F.col("period"), self.seconds).alias("period_start"), "requests",
                           "total_bytes", "late_requests")
