"""Access-log jobs: strict and lenient parsing, request summaries, de-duplication, reports.

Every job takes a DataFrame holding the raw ``line`` (plus delivery columns)
and works unchanged on a batch table or a streaming source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions import logs as L


def _read_lines(df: DataFrame, line_col: str, keep: tuple[str, ...], wanted: Column | None = None) -> DataFrame:
    """The ``keep`` columns and ``_parts`` (null for invalid lines) of the ``wanted`` lines, each read once.

    The parts come out of a generator, since Spark would move a filter on a plain column below it and read twice.
    """
    rows = L.with_parts(df, line_col)
    parts = F.array("_parts")
    return rows.select(*keep, F.explode(parts if wanted is None else F.when(wanted, parts)).alias("_parts"))


def parse_access_log(df: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ("msg_offset", "received_at")) -> tuple[DataFrame, DataFrame]:
    """Strictly parse combined-format lines.

    Returns ``(parsed, quarantined)``: typed fields of every valid line (with
    the ``keep`` columns in front), and ``msg_offset`` + ``line`` of every line
    that does not match.
    """
    parsed = _read_lines(df, line_col, keep, F.col("_valid")).select(
        *keep, "_parts.ip", "_parts.client", "_parts.user", L.log_time_to_timestamp(F.col("_parts.time")).alias("event_time"),
        "_parts.request", F.col("_parts.status").try_cast("int").alias("status"),
        L.digits_to_long(F.col("_parts.size")).alias("bytes"), "_parts.referer", "_parts.agent")
    keys = [c for c in keep if c == "msg_offset"]
    quarantined = _read_lines(df, line_col, (*keys, line_col), ~F.col("_valid")).drop("_parts")
    return parsed, quarantined


def extract_log_fields(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """Lenient field searches on every line; a missing text is empty, a missing number null, and nothing is dropped."""
    line = F.col(line_col)
    steps = (df.withColumn("_words", F.split(line, L.WHITE)).withColumn("_pieces", F.split(line, '"'))
             .withColumn("_request", L.lenient_request(F.col("_pieces")))
             .withColumn("_at", L.lenient_status_place(F.col("_words"))))
    request = [F.when(line.isNotNull(), F.coalesce(part, F.lit(""))) for part in (
        F.get("_request", F.lit(0)), F.get("_request", F.lit(1)),
        F.when(F.size("_request") > 2, F.element_at("_request", -1)))]
    size = F.regexp_extract(F.get("_words", F.col("_at") + 1), "^[0-9]*", 0)
    return steps.select(
        *keep, F.when(line.isNotNull(), L.lenient_host(F.col("_words"))).alias("host"),
        F.when(line.isNotNull(), L.lenient_time(line)).alias("time"), request[0].alias("method"),
        request[1].alias("endpoint"), request[2].alias("protocol"), F.get("_words", "_at").cast("int").alias("status"),
        L.digits_to_long(size).alias("content_size"))


def log_requests(df: DataFrame, strict: bool = True, line_col: str = "line",
                 keep: tuple[str, ...] = ("msg_offset",)) -> DataFrame:
    """(ip, url, status, agent) per line with sentinels for invalid lines.

    Strict: invalid lines give ip NULL, url ``[error]``, status NULL, agent NULL.
    Lenient: invalid lines give ``error``, ``error``, 0, ``error``.
    """
    valid = F.col("_parts").isNotNull()
    missing = (None, "[error]", None, None) if strict else ("error", "error", 0, "error")
    values = (F.col("_parts.ip"), L.request_url(F.col("_parts.request"), strict), F.col("_parts.status").try_cast("int"),
              F.col("_parts.agent"))
    return _read_lines(df, line_col, keep).select(*keep, *[
        F.when(valid, value).otherwise(F.lit(other)).alias(name)
        for name, value, other in zip(("ip", "url", "status", "agent"), values, missing)])


def classify_status(df: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ("msg_offset", "received_at")) -> DataFrame:
    """``Success`` / ``Failure`` / ``Other`` per line by its status code."""
    rows = _read_lines(df, line_col, keep)
    return rows.select(*keep, L.status_class(F.col("_parts").isNotNull(), F.col("_parts.status").try_cast("int"))
                       .alias("status_class"))


def status_and_url(df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(received_at, status_class, url)`` per line, the URL taken leniently."""
    valid = F.col("_parts").isNotNull()
    return _read_lines(df, line_col, ("received_at",)).select(
        "received_at", L.status_class(valid, F.col("_parts.status").try_cast("int")).alias("status_class"),
        F.when(valid, L.request_url(F.col("_parts.request"), False)).otherwise("error").alias("url"))


def dedup_deliveries(df: DataFrame, key: str = "msg_offset") -> DataFrame:
    """One row per delivery key; replays of a delivery are identical, so any copy will do."""
    return df.dropDuplicates([key])


def valid_requests(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed valid lines with a known event time (the input of time-based reports)."""
    parsed, _ = parse_access_log(df, line_col, keep=("msg_offset",))
    return parsed.filter(F.col("event_time").isNotNull())


def unique_requests(df: DataFrame, line_col: str, *columns: str) -> DataFrame:
    """These fields of every valid request, one row per delivery.

    A replay repeats its delivery in all columns, so it is enough to compare the few typed ones that are used.
    """
    return valid_requests(df, line_col).select("msg_offset", *columns).distinct()


def daily_traffic(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Per UTC day of event time (independent of the session time zone): requests, distinct clients,
    bytes and 4xx / 5xx counts."""
    rows = unique_requests(df, line_col, "ip", "event_time", "bytes", "status")
    return (rows.groupBy(L.utc_day(F.col("event_time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.countDistinct("ip").alias("distinct_clients"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"),
                 F.count(F.when(F.col("status").between(400, 499), 1)).alias("client_errors"),
                 F.count(F.when(F.col("status").between(500, 599), 1)).alias("server_errors")))


def approx_clients_per_hour(df: DataFrame, line_col: str = "line", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per UTC hour of event time.

    The sketches merge across tasks, so the shuffle carries one fixed-size
    sketch per hour and task however many addresses there are.
    """
    rows = valid_requests(df, line_col).filter(F.col("ip").isNotNull())
    return (rows.groupBy(L.utc_truncate(F.col("event_time"), 3600).alias("hour_start"))
            .agg(F.approx_count_distinct("ip", rsd).cast("bigint").alias("clients_estimate")))


def bytes_quantiles(df: DataFrame, line_col: str = "line", accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of response size per status (mergeable sketches)."""
    parsed, _ = parse_access_log(df, line_col, keep=())
    rows = parsed.filter(F.col("bytes").isNotNull())
    q = F.percentile_approx("bytes", [0.5, 0.95], accuracy)
    return (rows.groupBy("status").agg(q.alias("__q"))
            .select("status", F.col("__q")[0].cast("bigint").alias("p50"),
                    F.col("__q")[1].cast("bigint").alias("p95")))


def referer_host(referer: F.Column) -> F.Column:
    """Host part of an absolute referer URL (lower-cased); ``-`` when there is none."""
    host = F.lower(F.regexp_extract(referer, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]+)", 1))
    return F.when(host != "", host).otherwise(F.lit("-"))


def referer_traffic(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Per UTC day and referer host: requests and distinct client addresses of valid, de-duplicated lines."""
    rows = unique_requests(df, line_col, "ip", "event_time", "referer")
    return (rows.groupBy(L.utc_day(F.col("event_time")).alias("day"), referer_host(F.col("referer")).alias("referer_host"))
            .agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("ip").alias("distinct_clients")))



def busiest_client_share(df: DataFrame, line_col: str = "line") -> DataFrame:
    """Per UTC hour: requests, the busiest client address, its requests and its share of the hour.

    Requests are counted per (hour, ip) first — a partial-then-final aggregate,
    so a crawler sending a third of all traffic is one row per task — and the
    busiest address per hour is picked with ``min_by`` on (-requests, ip), so
    ties go to the lowest address.
    """
    rows = unique_requests(df, line_col, "ip", "event_time").filter(F.col("ip").isNotNull())
    per_ip = rows.groupBy(L.utc_truncate(F.col("event_time"), 3600).alias("hour_start"), "ip").agg(
        F.count(F.lit(1)).alias("n"))
    hourly = per_ip.groupBy("hour_start").agg(
        F.sum("n").cast("bigint").alias("requests"),
        F.min_by(F.struct("ip", "n"), F.struct((-F.col("n")).alias("neg"), F.col("ip"))).alias("__top"))
    return hourly.select("hour_start", "requests", F.col("__top.ip").alias("top_client"),
                         F.col("__top.n").cast("bigint").alias("top_client_requests"),
                         (F.col("__top.n") / F.col("requests")).alias("top_client_share"))
