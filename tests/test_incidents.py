"""Merged intervals, interval joins and incidents, on rows with results worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators.intervals import join_within, merge_close
from kestrel.plans import streams
from tests.conftest import assert_same_rows, duck_for, duck_rows, spark_rows


def test_merges_intervals_that_start_within_the_gap(spark):
    rows = [("a", 0, 5), ("a", 14, 20), ("a", 30, 31), ("a", 1, 99), ("b", 0, 1), ("b", 10, 11), ("b", 21, 22), (None, 7, 7)]
    df = spark.createDataFrame(rows, "k string, start long, end long").withColumn("n", F.lit(1))
    for bucket in (3, 1000, None):
        got = {tuple(r) for r in merge_close(df, ["k"], 10, [F.sum("n").alias("n")], bucket=bucket)
               .select("k", "start", "end", "n").collect()}
        assert got == {("a", 0, 99, 4), ("b", 0, 11, 2), ("b", 21, 22, 1), (None, 7, 7, 1)}


def test_joins_points_inside_intervals(spark):
    points = spark.createDataFrame([(i,) for i in range(-5, 40)], "at long")
    spans = spark.createDataFrame([(0, 3), (2, 20), (30, 30), (35, 36)], "s long, e long")
    got = sorted((r["at"], r.s) for r in join_within(points, "at", spans, "s", "e", 7).collect())
    assert got == sorted([(i, 0) for i in range(3)] + [(i, 2) for i in range(2, 20)] + [(35, 35)])


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_incident_report_matches_sql(spark, which, sf001, odd_dir):
    base = sf001 if which == "sf0.001" else odd_dir
    assert_same_rows(spark_rows(streams.incident_report(spark, base)),
                     duck_rows(duck_for(base), streams.INCIDENT_REPORT_SQL))
