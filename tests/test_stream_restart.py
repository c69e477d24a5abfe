"""Streaming jobs stopped and restarted on their checkpoint: nothing lost, nothing counted twice."""

from __future__ import annotations

import datetime as dt
import pathlib

from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators import sessions
from kestrel.plans.access_log import session_requests
from kestrel.session import scratch_path
from kestrel.streaming import runner, store, topics
from kestrel.streaming import sessions as live
from tests.conftest import assert_same_rows, spark_rows


def _split_files(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one folder drop per part."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("__part") == p).drop("__part").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/drop={p:03d}")


def _stream(spark, folder, schema, pattern):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/{pattern}")


def test_keyed_store_exactly_once_across_restart(spark, sf001):
    records = spark.read.parquet(f"{sf001}/topic_records.parquet")
    root = scratch_path(spark, "test_restart_store")
    _split_files(spark, records, f"{root}/in", 5, "ts")
    order = [F.col("ts"), F.col("kpartition"), F.col("msg_offset")]
    cols = ["id", *topics.USER_EVENT_FIELDS[1:], "ts", "kpartition", "msg_offset"]

    def events(rows):
        return topics.decode_user_events(topics.of_topic(rows, "user-events")).filter(F.col("id").isNotNull()).select(*cols)

    def table():
        return store.latest_rows(spark, f"{root}/store", events(records).schema, ["id"], order)

    def run(pattern):
        of = table()
        runner.run_available(_stream(spark, f"{root}/in", records.schema, pattern),
                             lambda batch, number: of.add(events(batch), number), f"{root}/ck")

    run("drop=00[123]")
    run("drop=*")
    # Batches 0-2 took drops 1-3, batches 3-4 drops 4-5; replaying batch 4 must change nothing.
    table().add(events(spark.read.parquet(f"{root}/in/drop=005")), 4)
    assert_same_rows(spark_rows(table().current()), spark_rows(store.latest_per_key(events(records), ["id"], order)))


def _bytes(folder):
    return {f: f.stat().st_size for f in pathlib.Path(folder.removeprefix("file:")).rglob("*.parquet")}


def test_a_small_batch_writes_little_to_a_large_store(spark):
    folder = scratch_path(spark, "test_store_cost")
    table = store.latest_rows(spark, folder, "id long, v long", ["id"], [F.col("v")])
    table.add(spark.range(200_000).selectExpr("id", "0L AS v"), 0)
    for batch in range(1, 10):
        before = _bytes(folder)
        table.add(spark.range(batch, batch + 2).selectExpr("id", f"{batch}L AS v"), batch)
        written = sum(size for file, size in _bytes(folder).items() if file not in before)
        assert written < sum(before.values()) / 50
    assert len(table.segments()) <= 5
    got = {r.id: r.v for r in table.current().filter("id < 13").collect()}
    assert got == {i: min(i, 9) if i < 11 else 0 for i in range(13)} and table.current().count() == 200_000


def test_live_sessions_join_late_requests_across_a_restart(spark):
    t0 = dt.datetime(2025, 6, 2, 0, 0, 0)
    # Made-up log lines: the late ones extend a session, close the gap between two and repeat a delivery.
    drops = [[("10.0.0.1", 0), ("10.0.0.1", 40), ("10.0.0.2", 0), ("10.0.0.2", 30)],
             [("10.0.0.1", 20), ("10.0.0.2", 100)], [("10.0.0.1", -10), ("10.0.0.2", 99)]]
    rows = [(number, *request) for number, drop in enumerate(drops) for request in drop]
    lines = [(drop, i, t0 + dt.timedelta(days=1, seconds=i),
              f'{ip} - - [{t0 + dt.timedelta(minutes=m):%d/%b/%Y:%H:%M:%S} +0000] "GET /{m} HTTP/1.1" 200 1 "-" "a"')
             for i, (drop, ip, m) in enumerate(rows)]
    lines.append((2, *lines[0][1:]))
    log = spark.createDataFrame(lines, "drop int, msg_offset long, received_at timestamp, line string")
    root = scratch_path(spark, "test_live_sessions")
    log.repartition(1).write.partitionBy("drop").parquet(f"{root}/in")

    def run(pattern):
        table = live.session_table(spark, f"{root}/sessions")
        stream = live.first_deliveries(_stream(spark, f"{root}/in", log.drop("drop").schema, pattern))
        runner.run_available(stream, lambda b, n: live.add_sessions(table, session_requests(b), n), f"{root}/ck")
        return live.current_sessions(table)

    assert len(run("drop=[01]").collect()) == 4
    got = {(r.ip, r.session_start.minute, r.requests, tuple(r.first_urls)) for r in run("drop=*").collect()}
    assert got == {("10.0.0.1", 50, 4, ("/-10", "/0", "/20", "/40")), ("10.0.0.2", 0, 1, ("/0",)),
                   ("10.0.0.2", 30, 1, ("/30",)), ("10.0.0.2", 39, 2, ("/99", "/100"))}
    assert_same_rows(spark_rows(run("drop=*")), spark_rows(sessions.sessionize(session_requests(log))))


def _requests(spark):
    rows = [("a", 0, 1, "/1"), ("a", 3500, 2, "/2"), ("a", 3700, 3, "/3"), ("a", 5499, 4, "/4"), ("a", 7300, 5, "/5"), ("b", 9, 6, "/6"),
            ("b", 9, 7, "/7"), (None, 9, 8, "/8"), ("a", None, 9, "/9")]
    times = spark.createDataFrame(rows, "ip string, s long, msg_offset long, url string")
    return times.select("ip", F.timestamp_seconds("s").alias("event_time"), "msg_offset", "url").dropDuplicates(["msg_offset"])


def test_new_sessions_of_a_batch_are_not_merged_again(spark):
    table = live.session_table(spark, scratch_path(spark, "test_session_pieces"))
    merge, merged = table.merge, []
    table.merge = lambda rows: merged.append(1) or merge(rows)
    live.add_sessions(table, _requests(spark), 0)
    assert not merged
    found = spark_rows(table.current())
    assert_same_rows(found, spark_rows(merge(merge(sessions.session_pieces(_requests(spark))))))
    assert len(found) == 4


def test_requests_do_not_move_again_once_their_sessions_are_begun(spark, capsys):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # as in the micro-batches of a stream
    try:
        sessions.requests_in_sessions(_requests(spark)).explain()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # one row for each address and hour, there and back
