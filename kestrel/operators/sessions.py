"""Gap-based sessions per client, computed without gathering a client into one task.

A session of one address is a run of requests (ordered by event time, then
delivery offset) in which no gap reaches ``timeout``.  A naive
``Window.partitionBy(ip)`` would sort every request of a busy address (a
crawler can send a third of all traffic) in a single task.  Instead rows are
split by (ip, time bucket):

1. One window pass per (ip, bucket) ranks the rows and finds the sessions that
   start inside the bucket after its first row (gap to the previous row of the
   bucket at least ``timeout``).  The pass is checkpointed, since steps 2 and 3
   both read it.
2. A per-bucket summary (one row per (ip, bucket), so bounded by the time
   span, not by the traffic) decides whether each bucket's first row starts a
   session (gap to the previous bucket's last row), which session is still
   open when a bucket begins, and how many of that session's rows came before.
3. The summary is joined back (the rows are already partitioned on
   (ip, bucket), so only the summary moves) to give every row its session
   start and its position inside the session.
4. One aggregate per session counts requests, finds the last one and keeps
   the URLs at positions ``1..max_urls`` — a list that never holds more than
   ``max_urls`` entries per session and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.keyed import with_previous
from kestrel.session import checkpoint_root

MICROS = 1_000_000


def sessionize(requests: DataFrame, timeout_seconds: int = 1800, max_urls: int = 10,
               bucket_seconds: int = 3600, key: str = "ip", ts: str = "event_time",
               tie: str = "msg_offset", url: str = "url") -> DataFrame:
    """One row per session: key, session_start, session_end (last + timeout), requests, first_urls."""
    pieces = session_pieces(requests, timeout_seconds, max_urls, bucket_seconds, key, ts, tie, url)
    return finished_sessions(pieces, timeout_seconds, key, url)


def finished_sessions(pieces: DataFrame, timeout_seconds: int = 1800, key: str = "ip", url: str = "url") -> DataFrame:
    """Session pieces as sessions, with times as timestamps and URLs alone."""
    return pieces.select(
        key, F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros(F.col("end") + timeout_seconds * MICROS).alias("session_end"), "requests",
        F.transform("firsts", lambda s: s[url]).alias("first_urls"))


def session_pieces(requests: DataFrame, timeout_seconds: int = 1800, max_urls: int = 10,
                   bucket_seconds: int = 3600, key: str = "ip", ts: str = "event_time",
                   tie: str = "msg_offset", url: str = "url") -> DataFrame:
    """One row per session: key, start and end (times of its first and last request in microseconds), requests, and
    ``firsts``, time, ``tie`` and URL of the first ones in order."""
    rows = requests_in_sessions(requests, timeout_seconds, bucket_seconds, key, ts, tie, url)
    # 4. One aggregate per session.
    first = F.array_sort(F.collect_list(F.when(F.col("__pos") <= max_urls, F.struct(F.col("__t").alias("t"), tie, url))))
    out = rows.groupBy(key, "__sess").agg(F.max("__t").alias("end"), F.count(F.lit(1)).cast("bigint").alias("requests"),
                                          first.alias("firsts"))
    return out.select(key, F.col("__sess").alias("start"), "end", "requests", "firsts")


def requests_in_sessions(requests: DataFrame, timeout_seconds: int = 1800, bucket_seconds: int = 3600, key: str = "ip",
                         ts: str = "event_time", tie: str = "msg_offset", url: str = "url") -> DataFrame:
    """Every request with its time ``__t``, its session's start ``__sess`` (both in microseconds) and its place ``__pos``
    in the session, from 1."""
    timeout = F.lit(timeout_seconds * MICROS)
    width = F.lit(bucket_seconds * MICROS)
    t = F.unix_micros(F.col(ts))
    # Under a name of its own the key is the same column in the optimised plan, so the checkpoint stays partitioned by it.
    rows = (requests.select(F.col(key).alias("__key"), tie, url, t.alias("__t"))
            .withColumn("__b", ((F.col("__t") - F.pmod(F.col("__t"), width)) / width).cast("bigint")))

    # 1. Rank inside the bucket; sessions starting after the bucket's first row.
    w = Window.partitionBy("__key", "__b").orderBy("__t", tie)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__rank", F.row_number().over(w))
    rows = rows.withColumn("__start_in", (F.col("__rank") > 1) & (F.col("__t") - F.lag("__t").over(w) >= timeout))
    rows = (rows.withColumn("__local_start", F.max(F.when(F.col("__start_in"), F.col("__t"))).over(upto))
            .withColumn("__local_rank", F.max(F.when(F.col("__start_in"), F.col("__rank"))).over(upto)))
    # Both the summary and the rows read this pass; a reliable checkpoint in the
    # shared folder computes it once (parsing included) and cuts the lineage.
    checkpoint_root(requests.sparkSession)
    rows = rows.checkpoint(eager=True)

    # 2. Per-bucket summary and the carry-over between buckets of one key.
    summary = rows.groupBy("__key", "__b").agg(
        F.min("__t").alias("__first_t"), F.max("__t").alias("__last_t"), F.count(F.lit(1)).alias("__n"),
        F.max(F.when(F.col("__start_in"), F.col("__t"))).alias("__last_in_t"),
        F.max(F.when(F.col("__start_in"), F.col("__rank"))).alias("__last_in_rank"))
    by_key = Window.partitionBy("__key").orderBy("__b")
    prev_last = F.lag("__last_t").over(by_key)
    summary = summary.withColumn("__first_start", prev_last.isNull() | (F.col("__first_t") - prev_last >= timeout))
    summary = summary.withColumn(
        "__open_start", F.coalesce(F.col("__last_in_t"), F.when(F.col("__first_start"), F.col("__first_t"))))
    summary = summary.withColumn("__carried", F.last("__open_start", ignorenulls=True).over(
        by_key.rowsBetween(Window.unboundedPreceding, -1)))
    has_start = F.col("__first_start") | F.col("__last_in_t").isNotNull()
    summary = summary.withColumn("__seg", F.sum(has_start.cast("int")).over(
        by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    tail = F.col("__n") - F.coalesce(F.col("__last_in_rank"), F.lit(1)) + 1
    summary = summary.withColumn("__run", F.sum(tail).over(
        Window.partitionBy("__key", "__seg").orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = summary.withColumn("__before", F.coalesce(F.lag("__run").over(by_key), F.lit(0)))
    summary = summary.select("__key", "__b", "__first_t", "__first_start", "__carried", "__before")

    # 3. Session start and position of every row.
    rows = rows.join(summary, ["__key", "__b"])
    sess = F.coalesce(F.col("__local_start"), F.when(F.col("__first_start"), F.col("__first_t")),
                      F.col("__carried"))
    pos = (F.when(F.col("__local_start").isNotNull(), F.col("__rank") - F.col("__local_rank") + 1)
           .when(F.col("__first_start"), F.col("__rank"))
           .otherwise(F.col("__before") + F.col("__rank")))
    return rows.select(F.col("__key").alias(key), tie, url, "__t", sess.alias("__sess"), pos.alias("__pos"))


def session_url(request: F.Column) -> F.Column:
    """The second space-separated part of a request, or ``empty`` when there is none."""
    parts = F.split(request, " ")
    return F.when(F.size(parts) >= 2, F.get(parts, 1)).otherwise(F.lit("empty"))


def transitions(requests: DataFrame, timeout_seconds: int = 1800) -> DataFrame:
    """``(from_url, to_url, transitions)``: how often a URL directly follows another in the same session."""
    rows = requests.withColumn("hour", F.floor(F.unix_seconds("event_time") / 3600))
    rows = with_previous(rows, ["ip"], "hour", ["event_time", "msg_offset"], ["url", "event_time"])
    gap = F.unix_micros("event_time") - F.unix_micros("previous.event_time")
    return (rows.filter(gap < timeout_seconds * MICROS)
            .groupBy(F.col("previous.url").alias("from_url"), F.col("url").alias("to_url"))
            .agg(F.count(F.lit(1)).alias("transitions")))


def site_section(url: F.Column) -> F.Column:
    """The first part of a URL's path: ``/cart/add?x=1`` gives ``cart``; NULL for a URL without a leading slash."""
    return F.when(F.startswith(url, F.lit("/")), F.regexp_extract(url, "^/([^/?#]*)", 1))


def daily_funnel(requests: DataFrame, steps: tuple[str, str, str] = ("products", "cart", "checkout"),
                 timeout_seconds: int = 1800) -> DataFrame:
    """``(day, sessions, first_step, second_step, third_step)``: sessions by the UTC day of their start, and how many of
    them visit one, two and all three sections in this order.

    Other requests may lie between.  The first visit to the first section and the last one to the third come from one
    aggregate; a session gets through if it also visits the second between the two, which a join on its visits there
    decides.  No session's requests are gathered in one task.
    """
    first, second, third = steps
    sections = requests.withColumn("url", site_section(F.col("url")))
    rows = requests_in_sessions(sections, timeout_seconds).withColumnRenamed("url", "section")
    session = ["ip", "__sess"]
    place = {step: F.when(F.col("section") == step, F.col("__pos")) for step in steps}
    ends = rows.groupBy(*session).agg(F.min(place[first]).alias("seen"), F.max(place[second]).alias("last_second"),
                                      F.max(place[third]).alias("last_third"))
    through = (rows.filter(F.col("section") == second).join(ends.filter("seen < last_second AND seen < last_third"), session)
               .filter("__pos > seen AND __pos < last_third").select(*session).distinct().withColumn("through", F.lit(1)))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("__sess") / (86400 * MICROS)).cast("int"))
    return (ends.join(through, session, "left").groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count("seen").alias("first_step"),
                 F.count(F.when(F.col("seen") < F.col("last_second"), 1)).alias("second_step"),
                 F.count("through").alias("third_step")))
