"""Histories, gap filling, influence and forecasts against plain Python versions."""

from __future__ import annotations

from itertools import groupby

import pytest

from kestrel.operators import graph
from kestrel.plans import characters, records, shop, streams
from kestrel.streaming import runner
from tests.conftest import assert_same_rows, data_root, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def base(request, sf001, odd_dir) -> str:
    return sf001 if request.param == "sf0.001" else odd_dir


def _events_by_id(spark, base):
    rows = [r for r in streams.user_events_ingest(spark, base).collect() if r.id is not None]
    rows.sort(key=lambda r: (r.id, r.ts, r.kpartition, r.msg_offset))
    return {key: list(group) for key, group in groupby(rows, key=lambda r: r.id)}


def test_field_changes(spark, base):
    want = []
    for key, rows in _events_by_id(spark, base).items():
        want.append((key, len(rows), *[sum(a[f] != b[f] for a, b in zip(rows, rows[1:])) for f in records.USER_FIELDS]))
    assert_same_rows(spark_rows(records.user_events_field_changes(spark, base)), want)


def test_state_history(spark, base):
    want = []
    for key, rows in _events_by_id(spark, base).items():
        last_at = {r.ts: tuple(r[f] for f in records.USER_FIELDS) for r in rows}
        states = [(ts, state) for i, (ts, state) in enumerate(last_at.items())
                  if i == 0 or state != list(last_at.values())[i - 1]]
        ends = [ts for ts, _ in states[1:]] + [None]
        want += [(key, *state, ts, end) for (ts, state), end in zip(states, ends)]
    assert_same_rows(spark_rows(records.user_state_history(spark, base)), want)


def test_title_gaps_keep_known_values(spark, base):
    titles = spark.read.parquet(f"{base}/titles.parquet").select("item_id", "title", "subtitle", "release_date", "director")
    filled = records.fill_title_gaps(spark, base)
    assert filled.count() == titles.count()
    assert filled.select("item_id", "title").exceptAll(titles.select("item_id", "title")).isEmpty()
    for field in ("subtitle", "release_date", "director"):
        known = titles.filter(f"{field} IS NOT NULL").select("item_id", field)
        assert known.exceptAll(filled.select("item_id", field)).isEmpty()


def test_title_gaps_take_the_latest_value_of_each_field(spark, tmp_path):
    (spark.createDataFrame([(1, "A", None, None, "Known"), (2, "B", "", None, None)],
                           "item_id long, title string, subtitle string, release_date string, director string")
     .write.parquet(f"{tmp_path}/titles.parquet"))
    messages = [("1,A,old,2001,X", 1), ("1,A,new,,Y", 2), ("x,A,bad,2002,Z", 3), ("9,C,other,2003,W", 4)]
    (spark.createDataFrame([(text, i) for text, i in messages], "text string, i int")
     .selectExpr("'title-updates' AS topic", "0 AS kpartition", "CAST(i AS BIGINT) AS msg_offset",
                 "CAST(NULL AS BINARY) AS key", "encode(text, 'UTF-8') AS value", "timestamp_seconds(i) AS ts")
     .write.parquet(f"{tmp_path}/topic_records.parquet"))
    assert_same_rows(spark_rows(records.fill_title_gaps(spark, str(tmp_path))),
                     [(1, "A", "new", "2001", "Known"), (2, "B", "", None, None)])


def test_influence_solves_its_equation(spark):
    edges = [(1, 2), (2, 1), (3, 1), (3, 3), (1, 4), (5, 1)]
    got = {r.id: r.influence for r in graph.influence(spark.createDataFrame(edges, "src long, dst long")).collect()}
    exact = dict.fromkeys(range(1, 6), 1.0)
    for _ in range(300):
        exact = {v: 0.15 + 0.85 * sum(exact[a] / sum(x == a for x, _ in edges) for a, b in edges if b == v) for v in exact}
    assert got == pytest.approx(exact, rel=1e-3)


def test_every_character_on_an_edge_has_an_influence(spark, odd_dir):
    ends = characters.character_edges(spark, odd_dir).selectExpr("explode(array(src, dst)) AS id").distinct()
    ranks = characters.character_pagerank(spark, odd_dir)
    assert_same_rows(spark_rows(ranks.select("id")), spark_rows(ends))


def test_forecast_beats_the_training_mean(spark):
    base = f"{data_root()}/sf0.01"
    rows = shop.next_day_temperature(spark, base).collect()
    assert rows and all(r.obs_date >= 20250401 for r in rows)
    earlier = spark.read.parquet(f"{base}/weather_obs.parquet").filter(
        "kind = 'TMAX' AND value <> -9999 AND obs_date <= 20250401")
    mean = earlier.selectExpr("avg(value) / 10").first()[0]
    assert sum((r.label - r.prediction) ** 2 for r in rows) < 0.64 * sum((r.label - mean) ** 2 for r in rows)
    assert shop.next_day_temperature(spark, base, split_date=20240101).count() == 0


def test_archived_texts_survive(spark, tmp_path):
    texts = ["", " a ", "two\nlines\r\n", "100%0A", "é x", None, "same", "same"]
    spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).write.parquet(f"{tmp_path}/in")
    for _ in range(2):
        stream = spark.readStream.schema("text string").parquet(f"{tmp_path}/in")
        runner.archive_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck", stop_after=None, trigger={"availableNow": True})
    assert_same_rows(spark_rows(runner.read_archive(spark, f"{tmp_path}/out")), [(t,) for t in texts if t is not None])


def test_redelivered_events_land_once(spark, tmp_path):
    schema = "kpartition int, msg_offset long, ts timestamp"
    for drop in (1, 2):
        (spark.range(3 * drop).selectExpr("1 AS kpartition", "id AS msg_offset", "timestamp_seconds(id) AS ts").coalesce(1)
         .write.mode("append").parquet(f"{tmp_path}/in"))
        runner.run_available(spark.readStream.schema(schema).parquet(f"{tmp_path}/in"),
                             runner.land_once(f"{tmp_path}/out", ["kpartition", "msg_offset"], "ts"), f"{tmp_path}/ck")
    assert sorted(r.msg_offset for r in runner.read_landed(spark, f"{tmp_path}/out").collect()) == list(range(6))
