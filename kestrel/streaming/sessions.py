"""Sessions of a live request stream, right whatever order the requests arrive in.

Each micro-batch is reduced to session pieces: first and last request, number of requests and the first URLs with their
times.  The pieces go into a merged table, where pieces of one address that come close enough join into one session, so
a late request can extend a session or close the gap between two.  What is kept of an address is one short row per
session, never its requests.  Deliveries are counted once: repeats are recognised as long as their arrival time is
within ``delay`` of the newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.intervals import merge_close
from kestrel.operators.sessions import MICROS, finished_sessions, session_pieces
from kestrel.streaming.store import MergedTable

PIECES = ("ip string, start long, end long, requests long, "
          "firsts array<struct<t: long, msg_offset: long, url: string>>")


def session_table(spark: SparkSession, folder: str, timeout_seconds: int = 1800, max_urls: int = 10) -> MergedTable:
    """The table that session pieces are merged in."""
    firsts = F.slice(F.array_sort(F.flatten(F.collect_list("firsts"))), 1, max_urls).alias("firsts")
    totals = [F.sum("requests").alias("requests"), firsts]
    # Within a segment the sessions of an address lie apart, so merging by days first would hardly make them fewer.
    return MergedTable(spark, folder, PIECES,
                       lambda rows: merge_close(rows, ["ip"], timeout_seconds * MICROS, totals, bucket=None))


def first_deliveries(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """The stream without repeated deliveries; keys older than ``delay`` leave the state."""
    return stream.withWatermark("received_at", delay).dropDuplicates(["msg_offset", "received_at"])


def add_sessions(table: MergedTable, requests: DataFrame, batch: int, timeout_seconds: int = 1800,
                 max_urls: int = 10) -> None:
    """Merge the requests ``(ip, event_time, msg_offset, url)`` of one micro-batch into the table."""
    table.add(session_pieces(requests, timeout_seconds, max_urls), batch, merged=True)


def current_sessions(table: MergedTable, timeout_seconds: int = 1800) -> DataFrame:
    """All sessions so far: (ip, session_start, session_end, requests, first_urls)."""
    return finished_sessions(table.current(), timeout_seconds)
