"""A table kept up to date by streaming micro-batches, at a cost in proportion to what each batch brings.

A batch writes its own rows as a new segment, a folder named after the batches it covers, and touches no other.
Reading merges the segments.  After a batch, neighbouring segments of similar size are merged into one, so a table of
any size consists of a few segments, each about twice as large as the next, and every row is rewritten only as often
as the table doubles.  A segment counts once Spark's ``_SUCCESS`` marker is there, and replaying a batch after a
failure writes the same segments again from the same older ones, so each batch applies exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kestrel.operators.keyed import latest_per_key

# Merge the newest segments as long as an older one is at most so many times as large as all that follow it.
GROWTH = 2
# A segment that never needs more than one file holds at most so many bytes for each of its files.
FILE_BYTES = 128 << 20


class MergedTable:
    """A table of segments under ``folder``; ``merge`` turns the union of segments into current rows.

    ``merge`` must give the same result whether rows are merged at once or part by part.  ``seed`` holds rows that the
    table starts with; they stay where they are.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str, merge: Callable[[DataFrame], DataFrame],
                 seed: DataFrame | None = None):
        self.spark, self.folder, self.merge, self.seed = spark, folder.rstrip("/"), merge, seed
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self.files = self.path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.written: set[tuple[int, int]] = set()

    def _place(self, segment: tuple[int, int]) -> str:
        return f"{self.folder}/{segment[0]}-{segment[1]}"

    def _size(self, segment: tuple[int, int]) -> int:
        return self.files.getContentSummary(self.path(self._place(segment))).getLength()

    def segments(self, before: int | None = None) -> list[tuple[int, int]]:
        """The fewest committed segments that together cover all batches (older than ``before``), oldest first."""
        root = self.path(self.folder)
        names = [s.getPath().getName() for s in self.files.listStatus(root)] if self.files.exists(root) else []
        found = [tuple(map(int, name.split("-"))) for name in names]
        found = [s for s in found if (before is None or s[1] < before)
                 and self.files.exists(self.path(self._place(s), "_SUCCESS"))]
        chosen: list[tuple[int, int]] = []
        for segment in sorted(found, key=lambda s: (-s[1], s[0])):
            if not chosen or segment[1] < chosen[-1][0]:
                chosen.append(segment)
        return chosen[::-1]

    def _read(self, segments: list[tuple[int, int]]) -> DataFrame:
        if not segments:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._place, segments))

    def _write(self, rows: DataFrame, segment: tuple[int, int], size: int = 0) -> None:
        rows.coalesce(size // FILE_BYTES + 1).write.mode("overwrite").parquet(self._place(segment))
        self.written.add(segment)

    def add(self, rows: DataFrame, batch: int, merged: bool = False) -> None:
        """Add the rows of micro-batch number ``batch``; adding the same batch again changes nothing.

        ``merged`` says that ``merge`` would leave these rows as they are, which saves calling it.
        """
        older = self.segments(before=batch)
        self._drop_merged(older)
        rows = rows if merged else self.merge(rows)
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self._place((batch, batch)))
        self.written.add((batch, batch))
        together, size = [(batch, batch)], self._size((batch, batch))
        for segment in reversed(older):
            more = self._size(segment)
            if more > GROWTH * size:
                break
            together, size = [segment, *together], size + more
        if len(together) > 1:
            self._write(self.merge(self._read(together)).select(*self.schema.fieldNames()), (together[0][0], batch), size)

    def _drop_merged(self, current: list[tuple[int, int]]) -> None:
        """Delete segments that this object wrote and that a wider one has replaced.

        This waits for the next batch, since a replay of the last one reads them again.
        """
        for old in [s for s in self.written if any(c != s and c[0] <= s[0] and s[1] <= c[1] for c in current)]:
            self.files.delete(self.path(self._place(old)), True)
            self.written.discard(old)

    def current(self) -> DataFrame:
        """The table as it stands."""
        rows = self._read(self.segments())
        return self.merge(rows if self.seed is None else rows.unionByName(self.seed.select(*self.schema.fieldNames())))


def latest_rows(spark: SparkSession, folder: str, schema: StructType | str, key: Sequence[str], order: Sequence[Column],
                seed: DataFrame | None = None) -> MergedTable:
    """A keyed table: of each key the row that is greatest in ``order`` stays, nulls lowest."""
    return MergedTable(spark, folder, schema, lambda rows: latest_per_key(rows, key, order), seed)
