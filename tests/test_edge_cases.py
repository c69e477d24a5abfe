"""Hand-built edge cases: boundaries, odd rows and the decisions taken where behaviours differ.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kestrel.operators import graph, logs, relational, sessions, text
from kestrel.sources import cells


def _utc(*args):
    return dt.datetime(*args)


# ---------------------------------------------------------------- aggregates

def test_means_truncated_rounded_and_decimal(spark):
    people = spark.createDataFrame(
        [(1, "a", 20, 1), (2, "b", 20, 2), (3, "c", 30, None), (4, "d", None, 5), (5, "e", 40, 1),
         (6, "f", 40, 1), (7, "g", 40, 2)], "id bigint, name string, age int, friends int")
    trunc = {r["age"]: r["avg"] for r in relational.integer_mean_by(people, "age", "friends", "avg").collect()}
    assert trunc == {20: 1, 30: None, 40: 1}
    rounded = {r["age"]: r["avg"] for r in relational.mean_by(people, "age", "friends", 2, "avg").collect()}
    assert rounded == {20: 1.5, 30: None, 40: 1.33}
    dec = {r["age"]: r["avg"] for r in relational.decimal_mean_by(people, "age", "friends", out_col="avg").collect()}
    assert dec == {20: Decimal("1.50"), 30: None, 40: Decimal("1.33")}


def test_half_away_from_zero_on_exact_quotients(spark):
    # 1/8 = 0.125 rounds up to 0.13; 401 and 0 average to exactly 200.5
    df = spark.createDataFrame([(1, 1)] + [(1, 0)] * 7 + [(2, 401), (2, 0)] * 1, "k int, v int")
    got = {r["k"]: r["avg"] for r in relational.mean_by(df, "k", "v", 2, "avg").collect()}
    assert got[1] == 0.13
    assert got[2] == 200.5


def test_total_spend_is_exact_with_half_cents_and_refunds(spark):
    df = spark.createDataFrame([(1, 1, 0.005), (1, 2, 0.005), (1, 3, -0.005), (2, 1, None), (3, 1, 10.125)],
                               "cust_id bigint, item_id bigint, amount double")
    got = {r["cust_id"]: r["total_spent"] for r in relational.total_spend(df).collect()}
    assert got == {1: Decimal("0.01"), 2: None, 3: Decimal("10.13")}


def test_temperature_extremes_skip_missing_and_handle_negatives(spark):
    obs = spark.createDataFrame([("S1", "TMIN", -123.0), ("S1", "TMIN", -9999.0), ("S1", "TMAX", 50.0),
                                 ("S2", "TMIN", -9999.0)], "station_id string, kind string, value float")
    got = {r["station_id"]: r["t"] for r in relational.extreme_reading(obs, "TMIN", False, out_col="t").collect()}
    assert got == {"S1": Decimal("9.86")}


# ---------------------------------------------------------------- text

def test_word_count_spaces_and_case(spark):
    posts = spark.createDataFrame([(" a  b ",), ("A b\tc",), (None,), ("",)], "text string")
    got = {r["word"]: r["count"] for r in text.word_count(posts).collect()}
    assert got == {"a": 1, "b": 1, "A": 1, "b\tc": 1}
    norm = {r["word"]: r["count"] for r in text.word_count_normalized(
        spark.createDataFrame([("Café café's #Tag 🙂 x_1",)], "text string")).collect()}
    assert norm == {"caf": 2, "s": 1, "tag": 1, "x_1": 1}


# ---------------------------------------------------------------- graph

def test_adjacency_edges_keep_every_neighbour(spark):
    lines = spark.createDataFrame([("1 2 3 ",), ("1  4",), ("5",), ("",), ("6 x",), ("7 7 7",)], "line string")
    got = sorted(tuple(r) for r in graph.adjacency_to_edges(lines).collect())
    assert got == [(1, 2), (1, 3), (1, 4), (7, 7), (7, 7)]
    counts = {r["id"]: r["connections"] for r in graph.connection_counts(lines).collect()}
    assert counts == {1: 3, 5: 0, 7: 2}


def test_names_need_a_quoted_name(spark):
    lines = spark.createDataFrame([('1 "A B"',), ("2 nameless",), ('3 "SL/ASH"',), ('x "Y"',)], "line string")
    got = sorted(tuple(r) for r in graph.load_vertices(lines).collect())
    assert got == [(1, "A B"), (3, "SL/ASH")]


def test_bfs_cycle_chain_unreachable_and_depth_cap(spark):
    chain = [(i, i + 1) for i in range(1, 12)]
    edges = spark.createDataFrame(chain + [(2, 1), (50, 51)], "src bigint, dst bigint")
    hops = {r["id"]: r["hops"] for r in graph.shortest_hops(edges, 1, 10).collect()}
    assert hops[1] == 0 and hops[11] == 10 and hops[12] is None and hops[50] is None
    sep = graph.degrees_of_separation(edges, 1, 11, 10).collect()[0]
    assert (sep["degrees"], sep["hits"]) == (10, 1)
    assert graph.degrees_of_separation(edges, 1, 51, 10).collect()[0]["degrees"] is None
    same = graph.degrees_of_separation(edges, 3, 3, 10).collect()[0]
    assert (same["degrees"], same["hits"]) == (0, 0)
    diamond = spark.createDataFrame([(1, 2), (1, 3), (2, 4), (3, 4)], "src bigint, dst bigint")
    d = graph.degrees_of_separation(diamond, 1, 4).collect()[0]
    assert (d["degrees"], d["hits"]) == (2, 2)


# ---------------------------------------------------------------- similarity


# ---------------------------------------------------------------- logs

# Made-up access-log lines covering the format variants.
LINES = [
    '10.0.0.1 - - [02/Jun/2025:11:40:49 +0530] "GET /a HTTP/1.1" 200 10 "-" "agent x"',
    'host.example - - [02/Jun/2025:11:40:49 +0000] "GET /b HTTP/1.1" 200 10 "-" "agent"',
    '10.0.0.2 - - [02/Jun/2025:11:40:49 -0500] "GET /c HTTP/1.1" 503 - "-" "agent"',
    '10.0.0.3 - - [02/Jun/2025:11:40:49 +0000] "GET /d HTTP/1.1" 404 7',
    '10.0.0.4 - - [02/Jun/2025:11:40:49 +0000] "GET" 200 1 "-" "a"',
    ' - - [02/Jun/2025:11:40:49 +0000] "POST /e HTTP/2.0" 201 5 "-" "b"',
    'junk',
]


def test_strict_parse_and_sentinels(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "msg_offset bigint, line string")
    parsed, bad = logs.parse_access_log(df, keep=("msg_offset",))
    p = {r["msg_offset"]: r for r in parsed.collect()}
    assert set(p) == {0, 2, 4, 5}
    assert p[0]["event_time"] == _utc(2025, 6, 2, 6, 10, 49)
    assert p[2]["event_time"] == _utc(2025, 6, 2, 16, 40, 49) and p[2]["bytes"] is None
    assert p[5]["ip"] is None and p[5]["status"] == 201
    assert sorted(r["msg_offset"] for r in bad.collect()) == [1, 3, 6]
    strict = {r["msg_offset"]: tuple(r)[1:] for r in logs.log_requests(df, strict=True).collect()}
    assert strict[4] == ("10.0.0.4", "[error]", 200, "a")
    assert strict[6] == (None, "[error]", None, None)
    lenient = {r["msg_offset"]: tuple(r)[1:] for r in logs.log_requests(df, strict=False).collect()}
    assert lenient[6] == ("error", "error", 0, "error")
    classes = {r["msg_offset"]: r["status_class"] for r in logs.classify_status(df, keep=("msg_offset",)).collect()}
    assert classes == {0: "Success", 1: "Other", 2: "Failure", 3: "Other", 4: "Success", 5: "Success",
                       6: "Other"}


def test_where_a_line_may_be_cut(spark):
    # Made-up lines: quotes inside quotes, a line end after the agent, double spaces and an empty time.
    cases = {
        '1.2.3.4 - "bob" [t] "GET /a "b" c" 200 5 "r" "x "y""': ('GET /a "b" c', "r", 'x "y"'),
        '1.2.3.4 - - [t] "" 200 5 "" ""': ("", "", ""),
        '1.2.3.4 - - [t] "q" 200 5 "r" "a"\r': None, '1.2.3.4 - - [t] "q" 200 5 "r" "a"\n': None,
        '1.2.3.4  - - [t] "q" 200 5 "r" "a"': None, '1.2.3.4 - - [] "q" 200 5 "r" "a"': None,
        '1.2.3 - - [t] "q" 200 5 "r" "a"': None, '1.2.3.4 - - [t] "q" 2000 5 "r" "a"': None,
    }
    df = spark.createDataFrame(list(enumerate(cases)), "msg_offset bigint, line string")
    got = {r.msg_offset: (r.request, r.referer, r.agent) for r in logs.parse_access_log(df, keep=("msg_offset",))[0].collect()}
    assert got == {i: want for i, want in enumerate(cases.values()) if want}


def test_lenient_fields(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "msg_offset bigint, line string")
    got = {r["msg_offset"]: r for r in logs.extract_log_fields(df).collect()}
    assert got[1]["host"] == "host.example" and got[3]["content_size"] == 7
    assert got[2]["time"] == "02/Jun/2025:11:40:49 -0500" and got[2]["content_size"] is None
    assert (got[4]["method"], got[4]["endpoint"]) == ("", "")
    assert got[6]["status"] is None and got[6]["host"] == ""


# ---------------------------------------------------------------- windows


# ---------------------------------------------------------------- sessions

def test_session_gap_exactly_timeout_splits(spark):
    t0 = _utc(2025, 6, 2, 0, 0, 0)
    rows = [("ip", t0 + dt.timedelta(minutes=m), i, f"/u{i}") for i, m in enumerate(
        [0, 10, 40, 69, 70, 71, 72, 73, 74, 75, 76, 77, 78])]
    df = spark.createDataFrame(rows, "ip string, event_time timestamp, msg_offset bigint, url string")
    got = sorted((r["session_start"], r["requests"], len(r["first_urls"]))
                 for r in sessions.sessionize(df, bucket_seconds=600).collect())
    assert got == [(t0, 2, 2), (t0 + dt.timedelta(minutes=40), 11, 10)]


# ---------------------------------------------------------------- cells

def test_cells_prefix_gaps_text_order_and_empty_scan(spark):
    rows = spark.createDataFrame([("1", "A", None, "9"), ("2", None, "X", "10")],
                                 "id string, nickname string, city string, mbr_point_cnt string")
    c = cells.rows_to_cells(rows, "id", {"personal": ["nickname", "city"], "professional": ["mbr_point_cnt"]})
    wide = cells.cells_to_rows(c.filter(~((F.col("row_key") == "Key_1") & (F.col("qualifier") == "city"))),
                               "Key", ["nickname", "city", "mbr_point_cnt"], sort_by="mbr_point_cnt")
    assert [tuple(r) for r in wide.collect()] == [("Key_2", "NULL", "X", "10"), ("Key_1", "A", "", "9")]
    assert cells.cells_to_rows(c, "Nope", ["city"]).count() == 0
    hits = cells.filter_cells(c, "professional:mbr_point_cnt", "greater", "5", "rows_without_column")
    assert sorted((r["row_key"], r["qualifier"]) for r in hits.collect()) == [("Key_1", "city"),
                                                                              ("Key_1", "nickname")]


@pytest.mark.parametrize("value,expected", [("null", None), (None, "NULL"), ("", "")])
def test_documents_null_rules(spark, value, expected):
    from kestrel.sources import documents
    df = spark.createDataFrame([("1", value)], "mbr_id string, nickname string")
    doc = documents.rows_to_documents(df, "mbr_id").collect()[0]["doc"]
    assert doc.get("nickname") == expected


# ---------------------------------------------------------------- small helpers


def test_update_matched_and_lookup(spark):
    df = spark.createDataFrame([(1, 5, "W"), (2, 9999, "W"), (3, 9999, "W")], "id int, dist int, color string")
    updates = spark.createDataFrame([(2,), (2,), (4,)], "id int")
    out = relational.update_matched(df, updates, "id", F.col("dist") == 9999,
                                    {"dist": F.lit(1), "color": F.lit("G")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 5, "W"), (2, 1, "G"), (3, 9999, "W")]
    assert sorted(r["id"] for r in relational.lookup_keys(df, updates, "id").collect()) == [2]


def test_run_sql(spark):
    df = spark.createDataFrame([(1, 13), (2, 20)], "id int, age int")
    assert [r["id"] for r in relational.run_sql(spark, "SELECT id FROM p WHERE age < 19", p=df).collect()] == [1]


def test_decode_json_records(spark):
    from kestrel.streaming import topics
    # Made-up message payloads: a good one, a cut-off one and one with a wrong-typed field.
    df = spark.createDataFrame([(bytearray(b'{"id": 1, "name": "a"}'),), (bytearray(b'{"id": 2, "na'),),
                                (bytearray(b'{"id": "3", "name": "c"}'),)], "value binary")
    got = [tuple(r) for r in topics.decode_json_records(df, "id int, name string").collect()]
    assert got == [(1, "a"), (None, None), (None, "c")]


def test_archive_stream_stops_after_limit(spark, tmp_path):
    from kestrel.streaming import runner
    src = tmp_path / "in"
    for i in range(4):
        spark.createDataFrame([(f"post {i}-{j}",) for j in range(3)], "text string").coalesce(1) \
            .write.parquet(str(src / f"f={i}"))
    stream = spark.readStream.schema("text string").option("maxFilesPerTrigger", "1").parquet(str(src / "f=*"))
    runner.archive_stream(stream, str(tmp_path / "out"), str(tmp_path / "ck"), stop_after=4,
                          trigger={"availableNow": True})
    import os
    batches = sorted(d for d in os.listdir(tmp_path / "out") if d.startswith("batch-"))
    # 3 rows per batch: the second batch takes the total to 6 > 4, so exactly two are archived.
    assert len(batches) == 2
    assert spark.read.text(str(tmp_path / "out" / "batch-*")).count() == 6


def test_micro_batch_sql_sees_one_batch(spark, tmp_path):
    from kestrel.streaming import runner
    src = tmp_path / "in"
    for i in range(2):
        spark.createDataFrame([("a",), ("b",)] if i == 0 else [("a",)], "agent string").coalesce(1) \
            .write.parquet(str(src / f"f={i}"))
    stream = spark.readStream.schema("agent string").option("maxFilesPerTrigger", "1").parquet(str(src / "f=*"))
    job = runner.micro_batch_sql("SELECT agent, count(*) AS n FROM requests GROUP BY agent", "requests",
                                 str(tmp_path / "out"))
    runner.run_available(stream, job, str(tmp_path / "ck"))
    got = sorted((r["batch_id"], r["agent"], r["n"]) for r in spark.read.parquet(str(tmp_path / "out")).collect())
    assert got == [(0, "a", 1), (0, "b", 1), (1, "a", 1)]


def test_json_with_trailing_text_or_wrong_types_gives_nulls(spark):
    from kestrel.streaming import topics
    # Made-up message payloads.
    texts = ['{"id": 7, "name": "a"} tail', '{"id": 1, "name": 12345}', '{"id": 2, "name": {"a": 1}}', "[1]", None]
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    got = [tuple(r) for r in topics.decode_json_records(df, "id int, name string").collect()]
    assert got == [(None, None), (1, None), (2, None), (None, None), (None, None)]


def test_kmeans_starts_come_from_all_points_and_wait_for_them(spark):
    from kestrel.streaming import online
    schema = "seq long, features array<double>"
    assert online.seed_centres(spark.createDataFrame([], schema), 2, 1, 1) == []
    far = spark.createDataFrame([(i, [float(i % 2) * 1e6 + i]) for i in range(200)], schema)
    low, high = sorted(c[0] for c in online.seed_centres(far, 2, 1, 1))
    assert low < 1e3 < 1e5 < high
    moved, weights = online.kmeans_update([[0.0], [5.0]], [2.0, 1.0], {0: [6.0]}, {0: 1}, 0.5)
    assert moved == [[3.0], [5.0]] and weights == [2.0, 0.5]


def test_log_line_fields_by_hand(spark):
    from kestrel.operators import logs as jobs
    # A made-up request line.
    line = '1.2.3.4 - bob [02/Jun/2025:10:00:00 +0200] "GET /a HTTP/1.1" 200 12 "-" "agent x"'
    df = spark.createDataFrame([(1, line), (2, line[8:]), (3, line + " more")], "msg_offset long, line string")
    parsed, bad = jobs.parse_access_log(df, keep=("msg_offset",))
    got = {r["msg_offset"]: r for r in parsed.withColumn("event_time", F.col("event_time").cast("string")).collect()}
    assert tuple(got[1]) == (1, "1.2.3.4", "-", "bob", "2025-06-02 08:00:00", "GET /a HTTP/1.1", 200, 12, "-", "agent x")
    assert sorted([*got, *(r["msg_offset"] for r in bad.collect())]) == [1, 2, 3]
