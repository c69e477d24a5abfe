"""Searches from both ends of a graph and pairs of busy users, against plain versions."""

from __future__ import annotations

import itertools
import math
import random
import re

import pytest

from kestrel.operators import graph


def plain_degrees(edges, source, target, max_depth):
    level, seen = {source}, {source}
    for depth in range(1, max_depth + 1):
        hits = {a for a, b in edges if a in level and b == target}
        if hits:
            return depth, len(hits)
        level = {b for a, b in edges if a in level} - seen
        seen |= level
    return None, 0


@pytest.mark.parametrize("edges, source, target, max_depth", [
    ([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (4, 6), (5, 7), (6, 7), (7, 1), (2, 2), (8, 7)], 1, 7, 10),  # a cycle
    ([(1, 2), (1, 3), (2, 4), (3, 4), (4, 5), (4, 6), (5, 7), (6, 7)], 1, 7, 3),                          # too far
    ([(2, 1), (2, 3), (3, 2)], 1, 3, 10),                                                               # no way
    ([(1, 9), (1, 9), (1, 2), (2, 9)], 1, 9, 10),                                                       # one hop
    ([(d.randrange(60), d.randrange(60)) for d in [random.Random(3)] for _ in range(110)], 5, 17, 10),
])
def test_separation_is_that_of_one_long_search(spark, edges, source, target, max_depth):
    row = graph.degrees_of_separation(spark.createDataFrame(edges, "src long, dst long"), source, target, max_depth).first()
    assert (row.degrees, row.hits) == plain_degrees(edges, source, target, max_depth)


def test_searches_broadcast_no_level(spark, capsys):
    edges = spark.createDataFrame([(1, 2), (2, 3), (4, 1)], "src long, dst long")
    hops = graph.shortest_hops(edges)
    assert sorted(map(tuple, hops.collect())) == [(1, 0), (2, 1), (3, 2), (4, None)]
    hops.explain()
    assert "Broadcast" not in capsys.readouterr().out
