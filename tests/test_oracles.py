"""Each query with a SQL statement of its result must return the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from kestrel.plans import access_log, members, streams
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows


LOG_CASES = {
    "parse_access_log": (access_log.parse_access_log, access_log.PARSE_ACCESS_LOG_SQL),
    "extract_log_fields": (access_log.extract_log_fields, access_log.EXTRACT_LOG_FIELDS_SQL),
    "log_requests": (access_log.log_requests, access_log.LOG_REQUESTS_SQL),
    "classify_status": (access_log.classify_status, access_log.CLASSIFY_STATUS_SQL),
    "dedup_log_deliveries": (access_log.dedup_log_deliveries, access_log.DEDUP_LOG_DELIVERIES_SQL),
    "daily_traffic_report": (access_log.daily_traffic_report, access_log.DAILY_TRAFFIC_REPORT_SQL),
    "referer_traffic_by_day": (access_log.referer_traffic_by_day, access_log.REFERER_TRAFFIC_BY_DAY_SQL),
    "crawler_share_by_hour": (access_log.crawler_share_by_hour, access_log.CRAWLER_SHARE_BY_HOUR_SQL),
}


@pytest.mark.parametrize("name", sorted(LOG_CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_log_query_matches_sql(spark, name, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    query, sql = LOG_CASES[name]
    got = spark_rows(query(spark, base))
    want = duck_rows(duck_for(base), sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sessionize_matches_sql(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    got = spark_rows(streams.sessionize_requests(spark, base))
    want = duck_rows(duck_for(base), access_log.SESSIONIZE_REQUESTS_SQL)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_sessionize_small_buckets_agree(spark, which, sf001, odd_dir):
    """Bucketing is an execution detail: 5-minute and 1-day buckets give the same sessions."""
    from kestrel.operators import sessions
    base = sf001 if which == "sf0.001" else odd_dir
    reqs = access_log.session_requests(spark.read.parquet(f"{base}/access_log.parquet"))
    a = spark_rows(sessions.sessionize(reqs, bucket_seconds=300))
    b = spark_rows(sessions.sessionize(reqs, bucket_seconds=86400))
    assert_same_rows(a, b)


MEMBER_CASES = {
    "load_members": (members.load_members, members.LOAD_MEMBERS_SQL),
    "member_latest_snapshot": (members.member_latest_snapshot, members.MEMBER_LATEST_SNAPSHOT_SQL),
    "member_to_cells": (members.member_to_cells, members.MEMBER_TO_CELLS_SQL),
    "export_date_shards": (members.export_date_shards, members.EXPORT_DATE_SHARDS_SQL),
    "save_people_table": (members.save_people_table, members.SAVE_PEOPLE_TABLE_SQL),
    "write_files_roundtrip": (members.write_files_roundtrip, members.WRITE_FILES_ROUNDTRIP_SQL),
    "keyed_title_table": (members.keyed_title_table, members.KEYED_TITLE_TABLE_SQL),
}


@pytest.mark.parametrize("name", sorted(MEMBER_CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_member_query_matches_sql(spark, name, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    query, sql = MEMBER_CASES[name]
    got = spark_rows(query(spark, base))
    want = duck_rows(duck_for(base), sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_member_documents_match_sql(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    got = spark_rows(members.member_to_documents(spark, base))
    cols = spark.read.parquet(f"{base}/member_export.parquet").columns
    want = duck_rows(duck_for(base), members.member_documents_sql(cols))
    assert_same_rows(got, want)


def test_day_and_hour_buckets_ignore_session_time_zone(spark, odd_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = spark_rows(access_log.daily_traffic_report(spark, odd_dir))
        hours = {r["hour_start"] for r in access_log.approx_distinct_clients_per_hour(spark, odd_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_same_rows(got, duck_rows(duck_for(odd_dir), access_log.DAILY_TRAFFIC_REPORT_SQL))
    with_utc = {r["hour_start"] for r in access_log.approx_distinct_clients_per_hour(spark, odd_dir).collect()}
    assert hours == with_utc
