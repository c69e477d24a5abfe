"""Reach in graphs with chains and circles, change feeds, funnels, filled series and periods that close."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from kestrel.operators import graph, series, sessions
from kestrel.session import scratch_path
from kestrel.streaming import closing, runner


def _plain_reach(edges):
    onward = {}
    for a, b in edges:
        if a != b:
            onward.setdefault(a, set()).add(b)
    out = set()
    for start in onward:
        steps, queue = {start: 0}, [start]
        for a in queue:
            for b in onward.get(a, set()) - steps.keys():
                steps[b] = steps[a] + 1
                queue.append(b)
        out.add((start, sum(v == 1 for v in steps.values()), len(steps) - 1, max(steps.values())))
    return out


def test_reach_through_long_chains_and_circles(spark):
    draw = random.Random(4)
    edges = [(f"c{i}", f"c{i + 1}") for i in range(21)] + [("a", "b"), ("b", "c"), ("c", "a"), ("c", "c0"), ("x", "x")]
    edges += [(f"r{draw.randrange(15)}", f"r{draw.randrange(15)}") for _ in range(22)] + edges[:3]
    got = {tuple(r) for r in graph.reach(spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == _plain_reach(edges)
    assert ("c0", 1, 21, 21) in got
    assert graph.reach(spark.createDataFrame([], "src string, dst string")).count() == 0


def test_circles_of_a_hub_and_of_friends(spark):
    hub = [(0, i) for i in range(1, 6)]
    edges = [*hub, (1, 2), (2, 1), (2, 3), (3, 1), (5, 5), (6, 6), (7, 4)]
    got = {r.id: (r.acquaintances, r.linked_pairs, r.closeness)
           for r in graph.close_circles(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {0: (5, 3, 0.3), 1: (3, 3, 1.0), 2: (3, 3, 1.0), 3: (3, 3, 1.0), 4: (2, 0, 0.0), 5: (1, 0, None), 7: (1, 0, None)}


@pytest.mark.parametrize("urls, reached", [
    ("/products/1 /home /cart?x /checkout", 3), ("/cart /products /checkout", 1), ("/checkout /products /cart", 2),
    ("/cart /products /checkout /cart", 2), ("/cart /products /cart#a /checkout /cart", 3), ("/product /Cart products", 0)])
def test_funnel_steps_count_in_order(spark, urls, reached):
    begin = dt.datetime(2025, 6, 1, 23, 0)  # requests every 25 minutes reach the next day and other buckets
    rows = [("10.0.0.1", begin + dt.timedelta(minutes=25 * i), i, url) for i, url in enumerate(urls.split())]
    requests = spark.createDataFrame(rows, "ip string, event_time timestamp, msg_offset long, url string")
    got = sessions.daily_funnel(requests).collect()
    assert [tuple(r) for r in got] == [(begin.date(), 1, *[int(reached > i) for i in range(3)])]


def test_missing_days_lie_on_a_line(spark):
    rows = [("a", dt.date(2024, 2, 27), 1.0), ("a", dt.date(2024, 3, 2), 3.0), ("b", dt.date(2024, 1, 1), -5.0)]
    readings = spark.createDataFrame(rows, "station string, day date, celsius double")
    got = [(r.station, r.day.isoformat(), r.celsius, r.filled)
           for r in series.daily_series(readings, ["station"], "day", "celsius").orderBy("station", "day").collect()]
    assert got == [("a", "2024-02-27", 1.0, False), ("a", "2024-02-28", 1.5, True), ("a", "2024-02-29", 2.0, True),
                   ("a", "2024-03-01", 2.5, True), ("a", "2024-03-02", 3.0, False), ("b", "2024-01-01", -5.0, False)]


def test_periods_close_once_whatever_the_batches(spark):
    day = dt.datetime(2025, 6, 2)
    # Made-up log lines as (minute of the request, minute of arrival, bytes), in order of arrival.
    lines = [(10, 10, 5), (50, 70, 7), (130, 71, 1), (59, 119, 9), (58, 120, 100), (61, 125, 3), (62, 180, 4), (20, 400, 8)]
    text = '1.2.3.4 - - [{:%d/%b/%Y:%H:%M:%S} +0000] "GET / HTTP/1.1" 200 {} "-" "a"'
    rows = [(text.format(day + dt.timedelta(minutes=m), size), day + dt.timedelta(minutes=at)) for m, at, size in lines]
    whole = {(0, 3, 21, 2), (1, 1, 3, 1), (2, 1, 1, 0)}  # an hour closes at the very minute 120, 180 or 240

    def frame(part):
        return spark.createDataFrame(part, "line string, received_at timestamp")

    for cuts in ([8], [1, 4, 4, 5, 8]):
        traffic = closing.ClosingTraffic(spark, scratch_path(spark, "test_closing"))
        start = 0
        for batch, end in enumerate(cuts):
            traffic.add(frame(rows[start:end]), batch)
            if batch % 2:  # a repeated batch replaces its own output
                traffic = closing.ClosingTraffic(spark, traffic.folder)
                traffic.add(frame(rows[start:end]), batch)
            start = end
        got = {(r.period_start.hour, r.requests, r.total_bytes, r.late_requests) for r in traffic.totals(ended=True).collect()}
        assert got == whole
        assert traffic.open_periods().count() == 0 and traffic.published().count() == 3
    assert runner.read_landed(spark, f"{traffic.folder}/published", closing.PUBLISHED).select("period").distinct().count() == 3
