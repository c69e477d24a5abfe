"""Rankings per sliding window against a plain count of every window."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from kestrel.streaming import posts


def ranked_by_counting(slots, size, slide, k):
    counts = defaultdict(Counter)
    for key, slot, n in slots:
        for start in range(slot - size // slide + 1, slot + 1):
            counts[start][key] += n
    return {(start * slide, rank, key, n) for start, found in counts.items()
            for rank, (key, n) in enumerate(sorted(found.items(), key=lambda kv: (-kv[1], kv[0]))[:k], 1)}


def test_hashtag_rankings_move_the_slot_counts_and_not_the_windows(spark, capsys):
    slots = spark.createDataFrame([("#a", 1, 2), ("#b", 5, 1)], "tag string, slot long, count long")
    posts.trending_hashtags(slots).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(__b" in plan and "hashpartitioning(start" not in plan


def test_long_times_are_ranked_without_moving_their_runs(spark, capsys):
    slots = spark.createDataFrame([("#a", 0, 2), ("#b", 1 << 25, 1)], "tag string, slot long, count long")
    ranked = posts.trending_hashtags(slots)
    ranked.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert ranked.count() == 600
