"""Leading phrases against plain counting, and the quotient filters by a round trip."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from kestrel.llm import collocations as C


def plain(rows, least, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out: dict = {}
    for (lang, *p), a in found.items():
        if any(100 * b >= 50 * a for (other, *q), b in found.items()
               if other == lang and len(q) > len(p) and p in (q[:2], q[1:])):
            continue
        cuts = []
        for k in range(1, len(p)):
            left, right = counts[lang, *p[:k]], counts[lang, *p[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), left, right))
    return {(lang, i + 1, p.decode(), -a, left, right, totals[lang], -score) for lang, rest in out.items()
            for i, (score, a, p, left, right) in enumerate(sorted(rest)[:top])}


def test_counts_what_plain_counting_counts(spark, monkeypatch):
    monkeypatch.setattr(C, "SLICE_BYTES", 200)
    monkeypatch.setattr(C, "FILTER_PHRASES", 300)
    monkeypatch.setattr(C, "MERGED_PHRASES", 500)
    draw = random.Random(4)
    some = lambda n: "".join(draw.choices(["New ", "york ", "é ", "a\t", "b. ", "c,", "\n", "of the ", "x  y "], k=n))
    rows = [(draw.choice(["en", "fr", None]), some(draw.randint(0, 60))) for _ in range(150)]
    rows += [(None, None), ("en", ""), ("de", "nur einmal"), *[("en", "of the people")] * 400]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, phrase int")
    got = {tuple(r) for r in C.collocations(docs, least=3, top=25).collect()}
    assert got == plain(rows, 3, 25)


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_give_back_what_they_hold():
    draw = np.random.default_rng(5)
    for n, bits, section_bits in [(2, 16, 3), (3, 48, 5), (3, 64, 20), (2, 8, 0)]:
        layout = C.PhraseFilter(n, bits, section_bits)
        words = [draw.integers(1, min(1 << bits, 1 << 62), 5000, dtype=np.uint64) for _ in range(n)]
        words = [np.concatenate([w, w[:700]]) for w in words]
        copies = np.concatenate([np.full(700, 300), np.ones(5000, np.int64)])
        want: Counter = Counter()
        for *phrase, a in zip(*[w.tolist() for w in words], copies.tolist()):
            want[tuple(phrase)] += a
        batch = layout.sections(*layout.counted(layout.permute(words), copies))
        got: Counter = Counter()
        for row in batch.to_pylist():
            keys, counts = layout.read(*[row[c] for c in ("section", "runs", "remainders", "counters", "large")])
            got.update(dict(zip(zip(*[w.tolist() for w in layout.permute(keys)]), counts.tolist())))
        assert got == want


def test_phrases_that_share_their_first_part_stay_apart():
    keys = [np.array([5, 5, 5, 1], np.uint64), np.array([2, 1, 2, 9], np.uint64)]
    rows, counts = C.PhraseFilter.counted(keys, np.array([1, 10, 100, 1000]))
    assert [k.tolist() for k in rows] == [[1, 5, 5], [9, 1, 2]] and counts.tolist() == [1000, 10, 101]
