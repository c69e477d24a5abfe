"""Benchmark passages in documents against a plain search by word lists."""

from __future__ import annotations

import random
import re

import pytest

from kestrel.llm.contamination import find_passages

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(doc, items, window):
    text, hit, found = words(doc), set(), set()
    for item, of in items:
        other = words(of)
        runs = [other[i:i + window] for i in range(max(1, len(other) - window + 1))] if other else []
        for run in runs:
            for at in range(len(text) - len(run) + 1):
                if text[at:at + len(run)] == run:
                    hit |= set(range(at, at + len(run)))
                    found |= {str(item)} - {"None"}
    return len(text), len(hit), sorted(found)


@pytest.mark.parametrize("automaton_words", [1 << 18, 5])
def test_finds_what_a_plain_search_finds(spark, automaton_words):
    draw = random.Random(3)
    some = lambda n: " ".join(draw.choices(["the", "Été", "b2", "c", "ÉTÉ", "don't", "7"], k=n))
    items = [(1, some(9)), (2, some(4)), (2, some(6)), (10, "C."), (None, some(5)), (11, None), (12, "?!"), (13, some(30))]
    texts = [None, "", "...", some(400), "c", "THE the-THE\nété", *[some(draw.randint(1, 40)) for _ in range(40)]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, items string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in find_passages(docs, bench, window=4, automaton_words=automaton_words).collect()}
    for i, text in enumerate(texts):
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == plain(text, items, 4), text
        assert sum(len(words(text[s.start:s.end])) for s in got[i].spans) == got[i].n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b"), (1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_passages(docs, none).collect()] == [(2, 0)] * 3
    assert find_passages(docs.limit(0), none).count() == 0
