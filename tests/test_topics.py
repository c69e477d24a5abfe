"""Topic-record queries against plain-Python versions of the same rules."""

from __future__ import annotations

import csv
import io
import json

import pyarrow.parquet as pq
import pytest

from kestrel.plans import streams
from tests.conftest import assert_same_rows, spark_rows

INT_FIELDS = {"id", "userStatus"}
STR_FIELDS = ["username", "firstName", "lastName", "email", "password", "phone"]
FIELDS = ["id", "username", "firstName", "lastName", "email", "password", "phone", "userStatus"]


def _records(base: str, topic: str) -> list[dict]:
    rows = pq.read_table(f"{base}/topic_records.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        key = (r["kpartition"], r["msg_offset"])
        if r["topic"] != topic or key in seen:
            continue
        seen.add(key)
        out.append(r)
    return out


def _decode(value: bytes) -> dict:
    try:
        doc = json.loads(value.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return {f: None for f in FIELDS}
    if not isinstance(doc, dict):
        return {f: None for f in FIELDS}
    out = {}
    for f in FIELDS:
        v = doc.get(f)
        if f in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        else:
            ok = isinstance(v, str)
        out[f] = v if ok else None
    return out


def _ts(v):
    return v.replace(tzinfo=None) if v is not None and v.tzinfo is not None else v


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_user_events_ingest(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    want = []
    for r in _records(base, "user-events"):
        d = _decode(r["value"])
        want.append((r["kpartition"], r["msg_offset"], _ts(r["ts"]), *[d[f] for f in FIELDS]))
    got = spark_rows(streams.user_events_ingest(spark, base).select(
        "kpartition", "msg_offset", "ts", *FIELDS))
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_users_latest_state(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    best = {}
    for r in _records(base, "user-events"):
        d = _decode(r["value"])
        if d["id"] is None:
            continue
        order = (_ts(r["ts"]), r["kpartition"], r["msg_offset"])
        if d["id"] not in best or order > best[d["id"]][0]:
            best[d["id"]] = (order, tuple(d[f] for f in FIELDS) + (_ts(r["ts"]),))
    want = [v[1] for v in best.values()]
    got = spark_rows(streams.users_latest_state(spark, base).select(*FIELDS, "ts"))
    assert_same_rows(got, want)


def _csv_record(value: bytes) -> list[str | None] | None:
    text = value.decode("utf-8")
    fields = next(csv.reader(io.StringIO(text)), [""])
    if len(fields) != 5:
        return None
    try:
        int(fields[0])
    except ValueError:
        return None
    return [f if f != "" else None for f in fields]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_title_updates_upsert(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    table = {r["item_id"]: ((None,), (r["item_id"], r["title"], r["subtitle"], r["release_date"], r["director"]))
             for r in pq.read_table(f"{base}/titles.parquet").to_pylist()}
    for r in _records(base, "title-updates"):
        rec = _csv_record(r["value"])
        if rec is None:
            continue
        item = int(rec[0])
        order = (_ts(r["ts"]), r["kpartition"], r["msg_offset"])
        current = table.get(item)
        if current is None or current[0] == (None,) or order > current[0]:
            table[item] = (order, (item, *rec[1:]))
    want = [v[1] for v in table.values()]
    got = spark_rows(streams.title_updates_upsert(spark, base))
    assert_same_rows(got, want)


def test_fields_of_any_length_and_text_after_an_object(spark):
    from kestrel.streaming import topics
    # Made-up messages: a very long quoted title, and JSON text that goes on after its object.
    title = 'a, "" ' * 50_000
    df = spark.createDataFrame([(0, 0, None, f'1,"{title}",,"",x'.encode())],
                               "kpartition int, msg_offset long, ts timestamp, value binary")
    row = topics.decode_title_updates(df)[0].first()
    assert (row.item_id, row.title, row.subtitle, row.release_date, row.director) == (
        1, title.replace('""', '"'), None, None, "x")
    texts = ['{"id": 7}', '{"id": 7}, "end"', '{"id": 7} {}', '[{"id": 7}]']
    found = topics.decode_json_records(spark.createDataFrame([(t,) for t in texts], "value string"), "id int")
    assert [r.id for r in found.collect()] == [7, None, None, None]
