"""Streaming queries replayed over the tables must equal the plain (brute-force) definitions."""

from __future__ import annotations

import pytest

from kestrel.plans import streams
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows

CASES = {
    "running_status_counts": (streams.running_status_counts, streams.RUNNING_STATUS_COUNTS_SQL),
    "hourly_status_counts": (streams.hourly_status_counts, streams.HOURLY_STATUS_COUNTS_SQL),
    "endpoint_window_counts": (streams.endpoint_window_counts, streams.ENDPOINT_WINDOW_COUNTS_SQL),
    "top_urls_window": (streams.top_urls_window, streams.TOP_URLS_WINDOW_SQL),
    "error_alarm": (streams.error_alarm, streams.ERROR_ALARM_SQL),
    "agent_counts_per_batch": (streams.agent_counts_per_batch, streams.AGENT_COUNTS_PER_BATCH_SQL),
    "latest_request_by_ip": (streams.latest_request_by_ip, streams.LATEST_REQUEST_BY_IP_SQL),
    "trending_hashtags": (streams.trending_hashtags, streams.TRENDING_HASHTAGS_SQL),
    "running_post_length": (streams.running_post_length, streams.RUNNING_POST_LENGTH_SQL),
    "stream_post_text": (streams.stream_post_text, streams.STREAM_POST_TEXT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stream_matches_sql(spark, name, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    query, sql = CASES[name]
    got = spark_rows(query(spark, base))
    want = duck_rows(duck_for(base), sql)
    assert_same_rows(got, want)


def test_running_queries_on_an_empty_stream(spark, sf001, tmp_path):
    empty = str(tmp_path)
    for name in ("posts", "access_log"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert [tuple(r) for r in streams.running_post_length(spark, empty).collect()] == [(0, 0, None, None)]
    assert streams.running_status_counts(spark, empty).count() == 0


def test_file_sink_queries_on_an_empty_stream(spark, sf001, tmp_path):
    empty = str(tmp_path)
    for name in ("posts", "topic_records"):
        spark.read.parquet(f"{sf001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert streams.stream_post_text(spark, empty).count() == 0
    assert streams.user_events_ingest(spark, empty).count() == 0
