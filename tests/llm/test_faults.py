"""Unusual input that must neither lose data nor stall a task."""

from __future__ import annotations

import os
import random
import time

import numpy as np
import pytest

from kestrel.llm import language, lines, mixing, packing


def _shingles(line: str) -> set[str]:
    return {("\n" * 7 + line + "\n" * 7)[i:i + 8] for i in range(len(line) + 7)}


def test_groups_of_similar_lines_are_those_of_all_pairs(spark):
    draw = random.Random(9)
    word = lambda: "".join(draw.choices("abcdefgh", k=draw.randint(2, 9)))
    start = " ".join(word() for _ in range(12))
    made = [start + " " + " ".join(word() for _ in range(12)) for _ in range(40)]  # one beginning, different ends
    for line in list(made[:25]):
        for _ in range(4):
            words = line.split(" ")
            words[draw.randrange(len(words))] = word()
            made.append(" ".join(words))
    made += ["short", "short", "short!", "x" * 700_000, "x" * 700_000 + "y"]
    group, sets = list(range(len(made))), [_shingles(line) for line in made]
    for i in range(len(made)):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.n_removed for r in lines.deduplicate_lines(docs).collect()}
    first = {}
    for i, g in enumerate(group):
        first.setdefault(g, i)
    assert len(set(group)) < 70 and got == {i: int(first[g] != i) for i, g in enumerate(group)}


def test_many_lines_that_are_nearly_similar_bring_few_comparisons(spark, monkeypatch):
    # Made-up copies of one line, each with other words in four places: any two stay just below the limit.
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5))
    base, made = [word() for _ in range(60)], []
    for _ in range(300):
        words = list(base)
        for place in draw.sample(range(60), 4):
            words[place] = word()
        made.append(" ".join(words))
    compared, similar = [], lines._similar
    monkeypatch.setattr(lines, "_similar", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert lines.deduplicate_lines(docs).agg({"n_removed": "sum"}).first()[0] < 30
    assert sum(compared) < 10 * len(made)


def test_bands_do_not_depend_on_how_lines_are_sliced(monkeypatch):
    texts = ["", "a", "some longer line of text" * 9, "中文" * 30]
    whole = lines.line_bands(texts)
    monkeypatch.setattr(lines, "SLICE_CHARS", 10)
    assert np.array_equal(lines.line_bands(texts), whole)


def test_a_document_of_very_many_lines(spark):
    text = "\n".join(f"{i} {i * 7919 % 100003} number" for i in range(60_000))
    docs = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    begun = time.monotonic()
    assert {r.doc_id: r.text for r in lines.deduplicate_lines(docs).collect()}[2] == ""
    assert time.monotonic() - begun < 120


def test_unclosed_markup():
    # Made-up pages; reading them again from every open tag would take minutes.
    page = b"<p>one</p><!-- x --><script>no</script >two<STYLE>no</style>three<!--four>five<script six>seven < eight"
    assert language.without_markup(page).split() == [b"one", b"two", b"three", b"five", b"seven", b"<", b"eight"]
    begun = time.monotonic()
    for tag in (b"<!--", b"<script ", b"<style>", b"<"):
        language.without_markup(tag * 200_000)
    assert time.monotonic() - begun < 10


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_both_encoders_give_the_same_ids():
    with open(packing._default_tokenizer(), encoding="utf-8") as file:
        ids = packing.TextIds(file.read())
    texts = ["", "It's a\n\ntest, isn't it?  12345 中文é \t x", "<|endoftext|> as text", " " * 100_000 + "a", "a\u180e b\x85c"]
    for text in texts:
        want = ids.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.of_text(text), "<u4").tolist() == want


def test_documents_without_any_label_stay(spark):
    rows = [(i, f"plain words number {i}", None, "s", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert language.language_stage(spark, docs, "").count() == 5


def test_a_cut_text_keeps_the_words_that_the_mix_takes(spark):
    rows = [(i, "\n\t one two three four five six seven", "en", "s", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    taken = sum(r.taken for r in mixing.mix(docs).collect())
    assert sum(len(r.text.split()) for r in mixing.mix_stage(spark, docs, "").collect()) == taken
