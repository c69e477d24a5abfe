"""Streaming queries, replayed over the input tables.

Each query reads its table as a stream (``availableNow``: everything present,
then stop), runs the streaming job with a checkpoint folder of its own under
the shared checkpoint root, and returns the job's final table as a batch
DataFrame.  Pointing the same jobs at a live source (``kestrel.streaming.sources``)
and a processing-time trigger runs them continuously.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from kestrel.operators import windows
from kestrel.plans.access_log import (CLASSIFY_STATUS_SQL, DEDUP_LOG_DELIVERIES_SQL, LENIENT_PARTS_SQL, LINE_PARTS_SQL,
                                       LOG_REQUESTS_SQL, PARSE_ACCESS_LOG_SQL, session_requests)
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table
from kestrel.streaming import logs as slogs
from kestrel.streaming import posts as sposts
from kestrel.streaming import closing, runner, sessions, store, topics
from kestrel.streaming.sources import table_stream


def _land_slots(spark: SparkSession, base_dir: str, table: str, job: str,
                transform: Callable[[DataFrame], DataFrame], key: str, key_type=StringType()) -> DataFrame:
    folder = scratch_path(spark, job)
    stream = table_stream(spark, base_dir, table)
    runner.run_available(stream, runner.lander(f"{folder}/slots", transform), f"{folder}/checkpoint")
    schema = StructType([StructField(key, key_type), StructField("slot", LongType()),
                         StructField("count", LongType())])
    return runner.read_landed(spark, f"{folder}/slots", schema)


def running_status_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of log lines per status; the full table is emitted after each batch."""
    folder = scratch_path(spark, "running_status_counts")
    stream = table_stream(spark, base_dir, "access_log")
    runner.run_available(slogs.running_status_counts(stream), runner.lander(f"{folder}/tables"),
                         f"{folder}/checkpoint", output_mode="complete")
    return runner.latest_landed(spark, f"{folder}/tables", "status int, count bigint")


def hourly_status_counts(spark: SparkSession, base_dir: str, size: str = "1 hour") -> DataFrame:
    """Valid lines per status in tumbling event-time windows; late rows count in their own window."""
    seconds = windows.duration_seconds(size)
    slots = _land_slots(spark, base_dir, "access_log", "hourly_status_counts",
                        lambda b: slogs.hourly_status_slots(b, seconds), "status", key_type=IntegerType())
    return slogs.hourly_status_counts(slots, seconds)


def endpoint_window_counts(spark: SparkSession, base_dir: str, size: str = "30 seconds",
                           slide: str = "10 seconds") -> DataFrame:
    """Requests per endpoint in sliding arrival-time windows, all windows sorted by count."""
    size_s, slide_s = windows.duration_seconds(size), windows.duration_seconds(slide)
    slots = _land_slots(spark, base_dir, "access_log", "endpoint_window_counts",
                        lambda b: slogs.endpoint_slots(b, slide_s), "endpoint")
    return slogs.endpoint_window_counts(slots, size_s, slide_s)


def top_urls_window(spark: SparkSession, base_dir: str, size: str = "300 seconds", slide: str = "1 second",
                    k: int = 10) -> DataFrame:
    """Top ``k`` URLs of every trailing window of arrival time."""
    size_s, slide_s = windows.duration_seconds(size), windows.duration_seconds(slide)
    slots = _land_slots(spark, base_dir, "access_log", "top_urls_window",
                        lambda b: slogs.url_slots(b, slide_s), "url")
    return slogs.top_urls(slots, size_s, slide_s, k)


def error_alarm(spark: SparkSession, base_dir: str, size: str = "300 seconds", slide: str = "1 second",
                min_events: int = 100, ratio: float = 0.5) -> DataFrame:
    """Per sliding window: successes, failures and an alarm verdict."""
    size_s, slide_s = windows.duration_seconds(size), windows.duration_seconds(slide)
    slots = _land_slots(spark, base_dir, "access_log", "error_alarm",
                        lambda b: slogs.status_class_slots(b, slide_s), "status_class")
    return slogs.error_alarm(slots, size_s, slide_s, min_events, ratio)


def endpoint_error_rate_windows(spark: SparkSession, base_dir: str, size: str = "300 seconds",
                                slide: str = "10 seconds") -> DataFrame:
    """Share of server errors per endpoint and sliding window, to point the error alarm at the failing endpoint."""
    size_s, slide_s = windows.duration_seconds(size), windows.duration_seconds(slide)
    folder = scratch_path(spark, "endpoint_error_rate_windows")
    runner.run_available(table_stream(spark, base_dir, "access_log"),
                         runner.lander(f"{folder}/slots", lambda b: slogs.endpoint_error_slots(b, slide_s)),
                         f"{folder}/checkpoint")
    slots = runner.read_landed(spark, f"{folder}/slots", "endpoint string, slot bigint, requests bigint, errors bigint")
    return slogs.endpoint_error_rates(slots, size_s, slide_s)


def agent_counts_per_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL over each one-second batch alone: requests per user agent."""
    folder = scratch_path(spark, "agent_counts_per_batch")
    stream = table_stream(spark, base_dir, "access_log")
    runner.run_available(stream, runner.lander(f"{folder}/batches", slogs.agent_counts_batch),
                         f"{folder}/checkpoint")
    schema = StructType([StructField("batch_time", TimestampType()), StructField("agent", StringType()),
                         StructField("count", LongType())])
    return slogs.agent_counts(runner.read_landed(spark, f"{folder}/batches", schema))


def latest_request_by_ip(spark: SparkSession, base_dir: str, every: str = "10 seconds") -> DataFrame:
    """The latest request per client address, upserted into a keyed store by a batch every ten seconds."""
    folder = scratch_path(spark, "latest_request_by_ip")
    table = slogs.latest_requests_table(spark, f"{folder}/store")
    runner.run_every(table_stream(spark, base_dir, "access_log"),
                     lambda batch, number: table.add(slogs.latest_request_updates(batch), number),
                     f"{folder}/checkpoint", every)
    return table.current().select("ip", "url", "status", "agent", "event_time")


def sessionize_requests(spark: SparkSession, base_dir: str, timeout_seconds: int = 1800, max_urls: int = 10) -> DataFrame:
    """Sessions per client address: requests and first URLs, closed after 30 idle minutes."""
    folder = scratch_path(spark, "sessionize_requests")
    table = sessions.session_table(spark, f"{folder}/sessions", timeout_seconds, max_urls)
    runner.run_available(
        sessions.first_deliveries(table_stream(spark, base_dir, "access_log")),
        lambda batch, number: sessions.add_sessions(table, session_requests(batch), number, timeout_seconds, max_urls),
        f"{folder}/checkpoint")
    return sessions.current_sessions(table, timeout_seconds)


def incident_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents of the log stream: runs of error alarms with their length, failures and worst URL."""
    folder = scratch_path(spark, "incident_report")
    runner.run_available(table_stream(spark, base_dir, "access_log"),
                         runner.lander(f"{folder}/slots", slogs.status_url_slots), f"{folder}/checkpoint")
    slots = runner.read_landed(spark, f"{folder}/slots", "status_class string, url string, slot long, count long")
    return slogs.incidents(slots)


def hourly_traffic_final(spark: SparkSession, base_dir: str, delay: str = "1 hour") -> DataFrame:
    """Requests and bytes of each hour, published once when it is closed, and the lines that came too late for it."""
    folder = scratch_path(spark, "hourly_traffic_final")
    traffic = closing.ClosingTraffic(spark, folder, delay_seconds=windows.duration_seconds(delay))
    runner.run_available(sessions.first_deliveries(table_stream(spark, base_dir, "access_log")), traffic.add,
                         f"{folder}/checkpoint")
    return traffic.totals(ended=True).withColumnRenamed("period_start", "hour_start")


def trending_hashtags(spark: SparkSession, base_dir: str, size: str = "300 seconds", slide: str = "1 second",
                      k: int = 10) -> DataFrame:
    """Top ``k`` hashtags of every trailing window of post time."""
    size_s, slide_s = windows.duration_seconds(size), windows.duration_seconds(slide)
    slots = _land_slots(spark, base_dir, "posts", "trending_hashtags",
                        lambda b: sposts.hashtag_slots(b, slide_s), "tag")
    return sposts.trending_hashtags(slots, size_s, slide_s, k)


def running_post_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running post count, total characters and mean length."""
    folder = scratch_path(spark, "running_post_length")
    stream = table_stream(spark, base_dir, "posts")
    runner.run_available(sposts.running_text_length(stream), runner.lander(f"{folder}/tables"),
                         f"{folder}/checkpoint", output_mode="complete")
    totals = runner.latest_landed(spark, f"{folder}/tables", "num_posts bigint, total_chars bigint")
    if totals.isEmpty():
        totals = spark.createDataFrame([(0, 0)], "num_posts bigint, total_chars bigint")
    return sposts.with_means(totals)


def stream_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post's text as it arrives, landed in a Parquet folder by the file sink."""
    folder = scratch_path(spark, "stream_post_text")
    stream = table_stream(spark, base_dir, "posts")
    runner.run_available(sposts.post_text(stream), None, f"{folder}/checkpoint", sink_format="parquet",
                         sink_path=f"{folder}/out")
    return spark.read.parquet(f"{folder}/out")


def archive_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every post's text, archived as text files batch by batch and read back."""
    folder = scratch_path(spark, "archive_posts")
    runner.archive_stream(table_stream(spark, base_dir, "posts"), f"{folder}/archive", f"{folder}/checkpoint",
                          stop_after=None, trigger={"availableNow": True})
    return runner.read_archive(spark, f"{folder}/archive")


ARCHIVE_POSTS_SQL = "SELECT text FROM posts WHERE text IS NOT NULL"


def user_events_ingest(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Decode user-event JSON from the topic and land it in Parquet, one row per record."""
    folder = out_path or scratch_path(spark, "user_events_ingest")
    stream = topics.of_topic(table_stream(spark, base_dir, "topic_records"), "user-events")
    decoded = topics.decode_user_events(stream)
    runner.run_available(decoded, runner.land_once(f"{folder}/out", ["kpartition", "msg_offset"], "ts"),
                         f"{folder}/checkpoint")
    return runner.read_landed(spark, f"{folder}/out", decoded.schema)


def users_latest_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest user-event record per user id, upserted into a keyed table each batch."""
    folder = scratch_path(spark, "users_latest_state")
    stream = topics.of_topic(table_stream(spark, base_dir, "topic_records"), "user-events")
    order = [F.col("ts"), F.col("kpartition"), F.col("msg_offset")]
    columns = ["id", *topics.USER_EVENT_FIELDS[1:], "ts", "kpartition", "msg_offset"]

    def events(records: DataFrame) -> DataFrame:
        return topics.decode_user_events(records).filter(F.col("id").isNotNull()).select(*columns)

    schema = events(read_table(spark, base_dir, "topic_records").limit(0)).schema
    table = store.latest_rows(spark, f"{folder}/store", schema, ["id"], order)
    runner.run_available(stream, lambda batch, number: table.add(events(batch), number), f"{folder}/checkpoint")
    return table.current().select(*topics.USER_EVENT_FIELDS, "ts")


def title_updates_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """CSV title messages upserted into the keyed catalogue, starting from the titles table."""
    folder = scratch_path(spark, "title_updates_upsert")
    titles = spark.read.parquet(f"{base_dir}/titles.parquet")
    seed = titles.select("item_id", "title", "subtitle", "release_date", "director",
                         F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("int").alias("kpartition"),
                         F.lit(None).cast("bigint").alias("msg_offset"))
    stream = topics.of_topic(table_stream(spark, base_dir, "topic_records"), "title-updates")
    order = [F.col("ts"), F.col("kpartition"), F.col("msg_offset")]

    table = store.latest_rows(spark, f"{folder}/store", seed.schema, ["item_id"], order, seed)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = topics.decode_title_updates(batch)
        runner.land_batch(rejected, f"{folder}/quarantine", batch_id)
        table.add(accepted, batch_id)

    runner.run_available(stream, on_batch, f"{folder}/checkpoint")
    return table.current().select("item_id", "title", "subtitle", "release_date", "director")


# ---------------------------------------------------------------- expected results as SQL (brute force)

RUNNING_STATUS_COUNTS_SQL = f"SELECT status, count(*) AS count FROM ({LENIENT_PARTS_SQL}) l GROUP BY 1"

HOURLY_STATUS_COUNTS_SQL = f"""
SELECT status, date_trunc('hour', event_time) AS window_start,
       date_trunc('hour', event_time) + INTERVAL 1 HOUR AS window_end, count(*) AS count
FROM ({PARSE_ACCESS_LOG_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1, 2, 3
"""


def _sliding_sql(keyed_rows: str, key: str, ts: str, size: int, slide: int) -> str:
    """Every row copied into each window that holds it, then counted: the plain definition."""
    n = size // slide
    return f"""
SELECT make_timestamp(j * {slide * 1_000_000}) AS window_start,
       make_timestamp(j * {slide * 1_000_000} + {size * 1_000_000}) AS window_end, {key}, count(*) AS count
FROM (SELECT {key}, epoch_us({ts}) // {slide * 1_000_000} - i AS j
      FROM ({keyed_rows}) r CROSS JOIN range(0, {n}) t(i) WHERE {ts} IS NOT NULL) w
GROUP BY j, {key}
"""


_ENDPOINT_ROWS = f"SELECT received_at, endpoint FROM ({LENIENT_PARTS_SQL}) l"
ENDPOINT_WINDOW_COUNTS_SQL = _sliding_sql(_ENDPOINT_ROWS, "endpoint", "received_at", 30, 10)

_URL_ROWS = LOG_REQUESTS_SQL.replace("SELECT msg_offset,", "SELECT received_at,")


def _top_sql(counts: str, key: str, k: int) -> str:
    return f"""
SELECT window_end, CAST(rank AS INTEGER) AS rank, {key}, count FROM (
  SELECT window_end, {key}, count,
         row_number() OVER (PARTITION BY window_start ORDER BY count DESC, {key}) AS rank FROM ({counts}) c
) x WHERE rank <= {k}
"""


TOP_URLS_WINDOW_SQL = _top_sql(_sliding_sql(_URL_ROWS, "url", "received_at", 300, 1), "url", 10)

_CLASS_ROWS = CLASSIFY_STATUS_SQL
ERROR_ALARM_SQL = f"""
SELECT window_start, window_end, successes, failures,
       CASE WHEN successes + failures > 100 AND failures > 0.5 * successes THEN 'ALARM'
            WHEN successes + failures > 100 THEN 'OK' ELSE 'NONE' END AS verdict
FROM (SELECT window_start, window_end,
             CAST(sum(CASE WHEN status_class = 'Success' THEN count ELSE 0 END) AS BIGINT) AS successes,
             CAST(sum(CASE WHEN status_class = 'Failure' THEN count ELSE 0 END) AS BIGINT) AS failures
      FROM ({_sliding_sql(_CLASS_ROWS, "status_class", "received_at", 300, 1)}) c
      GROUP BY window_start, window_end) w
"""

ENDPOINT_ERROR_RATE_WINDOWS_SQL = f"""
SELECT make_timestamp(j * 10000000) AS window_start, make_timestamp(j * 10000000 + 300000000) AS window_end, endpoint,
       count(*) AS requests, count(*) FILTER (status BETWEEN 500 AND 599) AS errors,
       count(*) FILTER (status BETWEEN 500 AND 599) / count(*) AS error_share
FROM (SELECT epoch_us(received_at) // 10000000 - i AS j, status,
             CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] ELSE '[error]' END AS endpoint
      FROM ({PARSE_ACCESS_LOG_SQL}) p CROSS JOIN range(0, 30) t(i) WHERE received_at IS NOT NULL) w
GROUP BY j, endpoint
"""

AGENT_COUNTS_PER_BATCH_SQL = f"""
SELECT date_trunc('second', received_at) AS batch_time,
       CASE WHEN valid THEN q[5] ELSE 'error' END AS agent, count(*) AS count
FROM ({LINE_PARTS_SQL}) l GROUP BY 1, 2
"""

LATEST_REQUEST_BY_IP_SQL = f"""
SELECT ip, url, status, agent, event_time FROM (
  SELECT p.ip, CASE WHEN len(string_split(p.request, ' ')) = 3 THEN string_split(p.request, ' ')[2] ELSE '[error]' END AS url, p.status, p.agent, p.event_time,
         row_number() OVER (PARTITION BY p.ip ORDER BY p.event_time DESC NULLS LAST, p.msg_offset DESC) AS rn
  FROM ({PARSE_ACCESS_LOG_SQL}) p WHERE p.ip IS NOT NULL) x
WHERE rn = 1
"""

_TAG_ROWS = ("SELECT created_at, tag FROM (SELECT created_at, unnest(string_split(text, ' ')) AS tag FROM posts "
             "WHERE text IS NOT NULL) t WHERE starts_with(tag, '#')")
TRENDING_HASHTAGS_SQL = _top_sql(_sliding_sql(_TAG_ROWS, "tag", "created_at", 300, 1), "tag", 10)

RUNNING_POST_LENGTH_SQL = """
SELECT count(*) AS num_posts, CAST(coalesce(sum(length(text)), 0) AS BIGINT) AS total_chars,
       CAST(CASE WHEN count(*) > 0 THEN coalesce(sum(length(text)), 0) // count(*) END AS BIGINT) AS mean_truncated,
       CASE WHEN count(*) > 0 THEN coalesce(sum(length(text)), 0) / count(*) END AS mean_exact
FROM posts WHERE text IS NOT NULL
"""

STREAM_POST_TEXT_SQL = "SELECT post_id, created_at, text FROM posts"

INCIDENT_REPORT_SQL = f"""
WITH alarms AS (SELECT window_start, window_end FROM ({ERROR_ALARM_SQL}) a WHERE verdict = 'ALARM'),
marked AS (SELECT *, coalesce(window_start - lag(window_start) OVER w >= INTERVAL 30 MINUTE, true) AS opens
           FROM alarms WINDOW w AS (ORDER BY window_start)),
runs AS (SELECT min(window_start) AS s, max(window_end) AS e, count(*) AS alarm_windows
         FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY window_start) AS run FROM marked) m GROUP BY run),
failed AS (SELECT s, e, alarm_windows,
                  CASE WHEN len(string_split(q[1], ' ')) > 1 THEN string_split(q[1], ' ')[2] ELSE '[error]' END AS url, count(*) AS n
           FROM runs JOIN ({LINE_PARTS_SQL}) l ON received_at >= s AND received_at < e AND valid AND numbers[2][1] = '5'
           GROUP BY 1, 2, 3, 4)
SELECT s AS incident_start, e AS incident_end, alarm_windows, CAST(sum(n) AS BIGINT) AS failures,
       first(url ORDER BY n DESC, url) AS worst_endpoint, max(n) AS worst_failures
FROM failed GROUP BY s, e, alarm_windows
"""

HOURLY_TRAFFIC_FINAL_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) FILTER (NOT late) AS requests,
       CAST(coalesce(sum(bytes) FILTER (NOT late), 0) AS BIGINT) AS total_bytes, count(*) FILTER (late) AS late_requests
FROM (SELECT *, received_at >= date_trunc('hour', event_time) + INTERVAL 2 HOUR AS late
      FROM ({PARSE_ACCESS_LOG_SQL.replace("FROM access_log", "FROM (" + DEDUP_LOG_DELIVERIES_SQL + ") d")}) p
      WHERE event_time IS NOT NULL) l
GROUP BY 1
"""
