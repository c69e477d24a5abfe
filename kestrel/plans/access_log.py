"""Batch queries over ``access_log`` deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import logs, sessions
from kestrel.session import scratch_path
from kestrel.sources.tables import read_table


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "access_log")


def parse_access_log(spark: SparkSession, base_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed fields of every strictly valid line; invalid lines are written to a quarantine folder.

    ``quarantine_path`` defaults to a new folder under the shared checkpoint root.
    """
    parsed, bad = logs.parse_access_log(_log(spark, base_dir))
    target = quarantine_path or scratch_path(spark, "parse_access_log_quarantine")
    bad.write.mode("overwrite").parquet(target)
    return parsed


# Lines cut at spaces, at the end of the time and at quotes.  No field may hold a quote here.
LINE_PARTS_SQL = """
SELECT *, string_split(line, ' ') AS w, substr(line, length(w[1]) + length(w[2]) + length(w[3]) + 4) AS rest,
       strpos(rest, '] "') AS closed, string_split(substr(rest, closed + 3), '"') AS q, string_split(q[2], ' ') AS numbers,
       coalesce(len(w) > 3 AND (w[1] = '' OR len(string_split(w[1], '.')) = 4 AND list_bool_and(
                  [regexp_full_match(x, '[0-9]{1,3}') FOR x IN string_split(w[1], '.')]))
                AND regexp_full_match(w[2], '\\S+') AND regexp_full_match(w[3], '\\S+') AND rest[1] = '[' AND closed > 2
                AND len(q) = 6 AND regexp_full_match(q[2], ' [0-9]{3} \\S+ ') AND q[4] = ' ' AND q[6] = '', false) AS valid
FROM access_log
"""

PARSE_ACCESS_LOG_SQL = f"""
SELECT msg_offset, received_at, NULLIF(w[1], '') AS ip, w[2] AS client, w[3] AS "user",
       CAST(try_strptime(substr(rest, 2, closed - 2), '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS event_time,
       q[1] AS request, CAST(numbers[2] AS INTEGER) AS status,
       CASE WHEN regexp_full_match(numbers[3], '[0-9]+') THEN TRY_CAST(numbers[3] AS BIGINT) END AS bytes,
       q[3] AS referer, q[5] AS agent
FROM ({LINE_PARTS_SQL}) l WHERE valid
"""


def extract_log_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lenient host, time, request parts, status and size of every line."""
    return logs.extract_log_fields(_log(spark, base_dir))


LENIENT_PARTS_SQL = """
SELECT *, regexp_split_to_array(line, '\\s') AS w, string_split(line, '"') AS q,
       CASE WHEN len(w) > 1 AND contains(w[1], '.') THEN w[1] ELSE '' END AS host,
       coalesce([x[1:26] FOR x IN string_split(line, '[')[2:]
                 IF translate(x[1:27], '123456789-', '000000000+') LIKE '00/___/0000:00:00:00 +0000]'
                    AND regexp_full_match(x[4:6], '[A-Za-z]+')][1], '') AS time,
       regexp_split_to_array([x FOR x IN q[2:-2] IF regexp_full_match(x, '\\S+\\s\\S+(\\s+\\S+|\\s*)')][1], '\\s') AS r,
       coalesce(r[1], '') AS method, coalesce(r[2], '') AS endpoint, CASE WHEN len(r) > 2 THEN r[-1] ELSE '' END AS protocol,
       list_position([regexp_full_match(x, '[0-9]{3}') FOR x IN w[2:-2]], true) AS place,
       CASE WHEN place > 0 THEN CAST(w[place + 1] AS INTEGER) END AS status,
       CASE WHEN place > 0 THEN TRY_CAST(NULLIF(regexp_extract(w[place + 2], '^[0-9]*'), '') AS BIGINT) END AS content_size
FROM access_log
"""

EXTRACT_LOG_FIELDS_SQL = f"""
SELECT msg_offset, host, time, method, endpoint, protocol, status, content_size FROM ({LENIENT_PARTS_SQL}) l
"""


def log_requests(spark: SparkSession, base_dir: str, strict: bool = True) -> DataFrame:
    """(ip, url, status, agent) per line with sentinel values for invalid lines."""
    return logs.log_requests(_log(spark, base_dir), strict)


LOG_REQUESTS_SQL = f"""
SELECT msg_offset, CASE WHEN valid THEN NULLIF(w[1], '') END AS ip,
       CASE WHEN valid AND len(string_split(q[1], ' ')) = 3 THEN string_split(q[1], ' ')[2] ELSE '[error]' END AS url,
       CASE WHEN valid THEN CAST(numbers[2] AS INTEGER) END AS status, CASE WHEN valid THEN q[5] END AS agent
FROM ({LINE_PARTS_SQL}) l
"""


def classify_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Success / Failure / Other per line by status code."""
    return logs.classify_status(_log(spark, base_dir))


CLASSIFY_STATUS_SQL = f"""
SELECT msg_offset, received_at, CASE WHEN valid AND numbers[2][1] = '2' THEN 'Success'
                                     WHEN valid AND numbers[2][1] = '5' THEN 'Failure' ELSE 'Other' END AS status_class
FROM ({LINE_PARTS_SQL}) l
"""


def dedup_log_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per delivery offset; replays removed, retries kept."""
    return logs.dedup_deliveries(_log(spark, base_dir))


DEDUP_LOG_DELIVERIES_SQL = "SELECT DISTINCT ON (msg_offset) msg_offset, received_at, shipper, line FROM access_log"


def daily_traffic_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: requests, distinct clients, bytes served, client and server errors."""
    return logs.daily_traffic(_log(spark, base_dir))


DAILY_TRAFFIC_REPORT_SQL = f"""
SELECT CAST(event_time AS DATE) AS day, count(*) AS requests, count(DISTINCT ip) AS distinct_clients,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM ({PARSE_ACCESS_LOG_SQL.replace("FROM access_log", "FROM (" + DEDUP_LOG_DELIVERIES_SQL + ") d")}) p
WHERE event_time IS NOT NULL GROUP BY 1
"""

# Exact per-hour distinct clients, the value the estimate is held against.
EXACT_CLIENTS_PER_HOUR_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(DISTINCT ip) AS clients
FROM ({PARSE_ACCESS_LOG_SQL}) p WHERE ip IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
"""


def approx_distinct_clients_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct client addresses per hour of event time."""
    return logs.approx_clients_per_hour(_log(spark, base_dir))


def approx_bytes_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of response size per status."""
    return logs.bytes_quantiles(_log(spark, base_dir))


def session_requests(access_log: DataFrame) -> DataFrame:
    """Deliveries once each, valid lines with an address and an event time, as (ip, event_time, msg_offset, url)."""
    rows = logs.valid_requests(access_log).filter(F.col("ip").isNotNull())
    rows = rows.select("msg_offset", "ip", "event_time", "request").dropDuplicates(["msg_offset"])
    return rows.select("ip", "event_time", "msg_offset", sessions.session_url(F.col("request")).alias("url"))


SESSIONIZE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT ip, event_time, msg_offset,
         CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] ELSE 'empty' END AS url
  FROM ({PARSE_ACCESS_LOG_SQL.replace("FROM access_log", "FROM (" + DEDUP_LOG_DELIVERIES_SQL + ") d")}) p
  WHERE ip IS NOT NULL AND event_time IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                   OR event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM r WINDOW w AS (PARTITION BY ip ORDER BY event_time, msg_offset)),
h AS (SELECT *, sum(s) OVER (PARTITION BY ip ORDER BY event_time, msg_offset ROWS UNBOUNDED PRECEDING) AS sid
      FROM g)
SELECT ip, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS requests, list(url ORDER BY event_time, msg_offset)[1:10] AS first_urls
FROM h GROUP BY ip, sid
"""


def referer_traffic_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests and distinct clients per UTC day and referer host, from valid de-duplicated lines."""
    return logs.referer_traffic(_log(spark, base_dir))


_VALID_DEDUP_SQL = PARSE_ACCESS_LOG_SQL.replace("FROM access_log", "FROM (" + DEDUP_LOG_DELIVERIES_SQL + ") d")

REFERER_TRAFFIC_BY_DAY_SQL = f"""
SELECT CAST(event_time AS DATE) AS day,
       coalesce(NULLIF(lower(regexp_extract(referer, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)', 1)), ''), '-')
         AS referer_host,
       count(*) AS requests, count(DISTINCT ip) AS distinct_clients
FROM ({_VALID_DEDUP_SQL}) p WHERE event_time IS NOT NULL GROUP BY 1, 2
"""


def crawler_share_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC hour, the busiest client address and its share of the hour's requests."""
    return logs.busiest_client_share(_log(spark, base_dir))


CRAWLER_SHARE_BY_HOUR_SQL = f"""
WITH per_ip AS (
  SELECT date_trunc('hour', event_time) AS hour_start, ip, count(*) AS n
  FROM ({_VALID_DEDUP_SQL}) p WHERE event_time IS NOT NULL AND ip IS NOT NULL GROUP BY 1, 2),
ranked AS (
  SELECT *, sum(n) OVER (PARTITION BY hour_start) AS requests,
         row_number() OVER (PARTITION BY hour_start ORDER BY n DESC, ip) AS rk FROM per_ip)
SELECT hour_start, CAST(requests AS BIGINT) AS requests, ip AS top_client, n AS top_client_requests,
       n / requests AS top_client_share
FROM ranked WHERE rk = 1
"""


def page_transitions(spark: SparkSession, base_dir: str, timeout_seconds: int = 1800) -> DataFrame:
    """How often one page is requested directly after another within a session; reloads count."""
    return sessions.transitions(session_requests(_log(spark, base_dir)), timeout_seconds)


PAGE_TRANSITIONS_SQL = f"""
SELECT from_url, url AS to_url, count(*) AS transitions FROM (
  SELECT url, event_time, lag(url) OVER w AS from_url, lag(event_time) OVER w AS before
  FROM (SELECT ip, event_time, msg_offset,
               CASE WHEN len(string_split(request, ' ')) >= 2 THEN string_split(request, ' ')[2] ELSE 'empty' END AS url
        FROM ({_VALID_DEDUP_SQL}) p WHERE ip IS NOT NULL AND event_time IS NOT NULL) r
  WINDOW w AS (PARTITION BY ip ORDER BY event_time, msg_offset)) t
WHERE event_time - before < INTERVAL 30 MINUTE GROUP BY 1, 2
"""


def checkout_funnel(spark: SparkSession, base_dir: str, timeout_seconds: int = 1800) -> DataFrame:
    """Visits per day, and how many of them get from a product page to the cart and on to checkout."""
    steps = sessions.daily_funnel(session_requests(_log(spark, base_dir)), timeout_seconds=timeout_seconds)
    return steps.withColumnsRenamed({"first_step": "product_sessions", "second_step": "cart_sessions",
                                     "third_step": "checkout_sessions"})


CHECKOUT_FUNNEL_SQL = f"""
WITH r AS (SELECT ip, event_time, msg_offset, string_split(request, ' ') AS words,
                  coalesce(event_time - lag(event_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
           FROM ({_VALID_DEDUP_SQL}) p WHERE ip IS NOT NULL AND event_time IS NOT NULL
           WINDOW w AS (PARTITION BY ip ORDER BY event_time, msg_offset)),
s AS (SELECT *, regexp_extract(words[2], '^/([^/?#]*)', 1) AS section, count(*) FILTER (opens) OVER w AS visit,
             row_number() OVER w AS n FROM r WINDOW w AS (PARTITION BY ip ORDER BY event_time, msg_offset)),
a AS (SELECT ip, visit, min(event_time) AS start, min(n) FILTER (section = 'products') AS seen FROM s GROUP BY ip, visit),
b AS (SELECT ip, visit, min(n) AS added FROM s JOIN a USING (ip, visit) WHERE section = 'cart' AND n > seen GROUP BY ip, visit),
c AS (SELECT DISTINCT ip, visit, 1 AS paid FROM s JOIN b USING (ip, visit) WHERE section = 'checkout' AND n > added)
SELECT CAST(start AS DATE) AS day, count(*) AS sessions, count(seen) AS product_sessions, count(added) AS cart_sessions,
       count(paid) AS checkout_sessions
FROM a LEFT JOIN b USING (ip, visit) LEFT JOIN c USING (ip, visit) GROUP BY 1
"""
