"""Corpus operators against plain versions of what they compute, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm import (components, language, lines, mixing, neighbours, order_minhash, packing, simhash, substrings,
                         suffix_groups, tokens)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, h string, length string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, shared passages, white space and other scripts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé中", k=rng.randint(1, 9))) for _ in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(12)]
    texts += [texts[0], texts[0] + " end", texts[1] + "\n" + texts[0], " ".join(rng.choices(words, k=4000))]
    texts += [None, "", " ", "  two  spaces \t\n mixed▁ <|endoftext|> <s>", "x" * 5000, "a b " * 300, "word"]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", ["s1", "s2", None][i % 3], 0, "k", "h", "l") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def doubled(docs):
    """Repeated rows, an id with two texts and a missing id."""
    return docs.unionByName(docs.filter("doc_id < 3")).unionByName(
        docs.filter("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long"))).unionByName(
        docs.filter("doc_id = 5").withColumn("doc_id", F.lit(6).cast("long")))


def _utf8() -> list[bytes]:
    return [(t or "").encode() for t in _texts()]


def _by_id(df) -> dict:
    return {r[0]: r for r in df.collect()}


def test_repeated_passages(docs):
    got, seen = _by_id(substrings.remove_repeated_words(docs)), set()
    for i, text in enumerate(_utf8()):
        words = text.split()
        gone = [False] * len(words)
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g).decode()
        assert tuple(got[i]) == (i, len(words), sum(gone), kept)


def test_repeated_strings(docs):
    texts, seen = _utf8(), {}
    for text in texts:
        for at in range(len(text) - 199):
            seen[text[at:at + 200]] = seen.get(text[at:at + 200], 0) + 1
    got = _by_id(suffix_groups.remove_repeated_strings(docs))
    for i, text in enumerate(texts):
        gone = bytearray(len(text))
        for at in range(len(text) - 199):
            if seen[text[at:at + 200]] > 1:
                gone[at:at + 200] = b"\1" * 200
        spans = bytes(gone).replace(b"\0", b" ").split()
        assert tuple(got[i]) == (i, len(text), sum(gone), len(spans), bytes(b for b, g in zip(text, gone) if not g))


def test_suffix_order():
    rng = random.Random(1)
    for _ in range(500):
        text = [rng.randint(1, rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 30))] + [0]
        assert suffix_groups.suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


@needs_tokenizers
def test_packing(docs):
    path = os.path.join(TOKENIZERS, packing.TOKENIZER_FILE)
    model = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path).collect()
    for i, text in enumerate(_texts()):
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert sum(r["length"] for r in own) == len(ids) and all(r["length"] == 1024 for r in own[1:])
        for r in own:
            part = np.array(ids[r["start"]:r["start"] + r["length"]], "<u4").tobytes()
            assert zlib.crc32(part) == r["ids_crc32"]
    for sequence in {r["sequence_id"] for r in rows}:
        places = sorted((r["offset"], r["length"]) for r in rows if r["sequence_id"] == sequence)
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 1024


def test_packing_plan_is_as_short_as_can_be():
    assert sum(n for _, n in packing.plan_packing({6: 2, 5: 2, 4: 2, 3: 2, 2: 1}, 10)) == 4
    assert sum(n for _, n in packing.plan_packing({7: 10, 3: 10, 5: 20}, 10)) == 20
    assert packing.plan_packing({}, 10) == []


@needs_tokenizers
def test_token_counts(docs):
    path = os.path.join(TOKENIZERS, tokens.TOKENIZER_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = _by_id(tokens.count_tokens(docs, path))
    for i, text in enumerate(_texts()):
        n = len(model.encode(text or ""))
        assert tuple(got[i]) == (i, len((text or "").encode()), n, n > 4096)
    counter = tokens.TokenCounter(open(path, "rb").read())
    for size in (1, 3, 50):  # chunks of any size compose into the same count
        tokens.CHUNK_CHARS, before = size, tokens.CHUNK_CHARS
        try:
            assert all(counter.of_text(t or "") == len(model.encode(t or "")) for t in _texts() if len(t or "") < 1200)
        finally:
            tokens.CHUNK_CHARS = before


def _fingerprint(text: bytes) -> int:
    words = text.lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(docs):
    prints = [_fingerprint(t) for t in _utf8()]
    group = list(range(len(prints)))
    for _ in prints:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    got = _by_id(simhash.near_duplicates(docs))
    assert [tuple(got[i]) for i in range(len(prints))] == [(i, f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))]


@pytest.mark.parametrize("piece", [3, 10_000])
def test_close_links_connect_all_close_pairs(spark, piece):
    rng = random.Random(2)
    prints = list({b ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for b in (0, (1 << 63) + 5) for _ in range(40)})
    df = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p,) for p in prints], "fingerprint long")
    links = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.close_links(df, 3, piece).collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in links)

    def parts(pairs):
        name = {p: p for p in prints}
        for _ in prints:
            for a, b in pairs:
                name[a] = name[b] = min(name[a], name[b])
        return name

    assert parts(links) == parts([(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3])


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (7, 7), (None, 3)], "a long, b long")
    got = dict(map(tuple, components.connected_components(links).collect()))
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 100: 90}


def test_similar_lines(spark):
    # Made-up lines: an exact and a near copy, another line, a blank one.
    base = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree at night"
    rows = [(1, f"{base}\n\nsomething else entirely"), (2, f"new\n{base}"), (3, base.replace("seven", "eight")), (4, None)]
    got = _by_id(lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [tuple(got[i]) for i in range(1, 5)] == [(1, 3, 0, rows[0][1]), (2, 2, 1, "new"), (3, 1, 1, ""), (4, 0, 0, None)]


def test_similar_lines_without_spaces(spark):
    # Made-up lines: random characters, then the same with one more in front.
    rng = random.Random(6)
    base = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(150)) for _ in range(5)]
    rows = [(i, line) for i, line in enumerate(base)] + [(10 + i, "中" + line) for i, line in enumerate(base)]
    got = _by_id(lines.deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert {i: r["n_removed"] for i, r in got.items()} == {i: int(i >= 10) for i, _ in rows}


def test_neighbours_reach_the_exact_ones(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [0.0] * 16), (940, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(df, k=5).collect()
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(i, int(j)) for i in range(0, 400, 20) for j in np.argsort(-scores[i])[:5]}
    assert len(got) == len(want) and len(want & {(r["query_id"], r["vec_id"]) for r in got}) >= 0.9 * len(want)
    assert all(abs(r["score"] - scores[r["query_id"], r["vec_id"]]) < 1e-9 for r in got)


def test_neighbours_move_single_precision_as_it_is(spark, monkeypatch):
    kept, cut = [], neighbours.cut_lineage
    monkeypatch.setattr(neighbours, "cut_lineage", lambda df: kept.append(dict(df.dtypes)["v"]) or cut(df))
    rows = [(0, [0.1, 0.7]), (1, [0.3, 0.1]), (2, [0.2, 0.9])]
    for kind in ("float", "double"):
        got = neighbours.nearest_neighbours(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), k=1).collect()
        vectors = np.array([v for _, v in rows], "float32" if kind == "float" else float).astype(float)
        assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 2)]
        assert abs(got[0]["score"] - vectors[0] @ vectors[2]) < 1e-15
    assert kept == ["array<float>", "array<double>"]


@pytest.mark.parametrize("kind", ["float", "double"])
def test_neighbours_leave_out_unsound_vectors_and_give_ties_to_smaller_ids(spark, kind):
    inf, nan = float("inf"), float("nan")
    unsound = [None, [], [0.0, -0.0], [1.0, None], [None, None], [1.0, nan], [inf, 1.0], [1.0, -inf], [1.0, 1.0, 1.0]]
    rows = [(i, [1.0, -0.5]) for i in range(40, 0, -1)] + [(20, [1.0, -0.5]), (3, [2.0, 9.0]), (None, [5.0, 5.0]), (50, [-1.0, 0.0])]
    rows += [(100 + i, v) for i, v in enumerate(unsound)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>"), k=4).collect()
    found = {q: [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] for q in (20, 40)}
    assert found == {20: [1, 2, 3, 4], 40: [1, 2, 3, 4]} and len(got) == 8
    assert neighbours.nearest_neighbours(spark.createDataFrame(rows[-9:-1], f"vec_id long, embedding array<{kind}>")).count() == 0


def test_languages_of_texts_and_of_silent_pages(spark):
    # Made-up words for two languages, and noise.
    rng = random.Random(5)
    say = {"aa": "lorem ipsum dolor sit amet".split(), "bb": "zwölf boxkämpfer jagen quer durch".split()}
    rows = [(i, " ".join(rng.choices(say[x], k=30)), x, x) for i, x in enumerate(["aa", "bb"] * 20)]
    rows += [(100, None, "aa", "aa"), (101, "", "bb", "bb"), (102, "%#4$~^" * 40, None, "aa")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language.identify(df, *language.fit_likelihoods(df), declared=F.col("lang"), host=F.col("source"))
    got = {r["doc_id"]: r["lang"] for r in found.collect()}
    assert got == {**{r[0]: r[2] for r in rows[:-1]}, 102: "und"}


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).collect()
    total = sum(r["size"] for r in rows)
    sources = {r["source_size"]: r["target"] for r in rows}
    assert sum(sources.values()) == pytest.approx(1.5 * total)
    for size, target in sources.items():
        own = [r for r in rows if r["source_size"] == size]
        assert target <= 2 * size and abs(sum(r["taken"] for r in own) - target) <= 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)
    places = [r["copies"][0]["position"] for r in rows if r["copies"]]
    assert places == sorted(places) and 0 <= places[0] and places[-1] < 1
    assert rows == mixing.mix(docs.repartition(5)).collect()


def test_fingerprints_follow_edits(docs):
    texts = [t or "" for t in _texts()]
    got = _by_id(order_minhash.edit_sensitivity(docs))
    prints: dict[str, str] = {}
    for i, text in enumerate(texts):
        quarter, after = len(text) // 4, texts[(i + 1) % len(texts)]
        edited = text[:len(text) - quarter] + after[:quarter]
        r = got[i]
        assert r["n_chars"] == len(text) and r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r["fingerprint"]) == r["fingerprint"]
    assert all(got[i]["near_edited"] > got[i]["near_next"] for i in range(8) if len(texts[i]) > 200)


@pytest.mark.parametrize("stage", [lines.line_stage, simhash.keep_one_of_each_group, mixing.mix_stage])
def test_stages_keep_documents_with_missing_and_shared_ids(spark, stage):
    # Made-up texts without a common word; two have no id and two share one.
    texts = [" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar", "elm", "fir")]
    rows = [(i, t, "en", "s", len(t)) for i, t in zip((None, None, 7, 7, 8), texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {(r["doc_id"], r["text"]) for r in stage(spark, df, "").collect()}
    assert {r[:2] for r in rows} <= got


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    # Made-up labels and texts: one large language, one text in many rows, and twenty languages of one text.
    rows = [(f"text number {i}", "large") for i in range(2000)] + [("the same text", "large")] * 1000
    rows += [(f"words of language {i}", f"rare{i}") for i in range(20)]
    df = spark.createDataFrame(rows, "text string, lang string")
    assert language.fit_likelihoods(df, rows=50)[0] == sorted({lang for _, lang in rows})
    assert language.training_texts(df, "text", "lang", 50).count() < 200


def test_fingerprints_outlast_an_insertion_in_text_without_spaces(spark):
    rng = random.Random(7)
    text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(2000))
    df = spark.createDataFrame([(text, "中" + text)], "a string, b string")
    prints = [order_minhash.order_minhash(F.col(c)) for c in ("a", "b")]
    assert df.select(order_minhash.likeness(*prints)).first()[0] > 0.9


def test_language_stage_judges_texts_with_a_shared_id_apart(spark):
    # Made-up words and noise.
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("lorem ipsum dolor sit amet".split(), k=30)), "aa", "aa") for i in range(20)]
    noise = [(3, "%#4$~^" * 40, None, "aa"), (None, "~^%#4$" * 40, None, "aa")]
    df = spark.createDataFrame(rows + noise, "doc_id long, text string, lang string, source string")
    assert sorted(map(tuple, language.language_stage(spark, df, "").collect())) == rows


OPERATORS = {
    "passages": substrings.remove_repeated_words, "strings": suffix_groups.remove_repeated_strings,
    "simhash": simhash.near_duplicates, "lines": lines.deduplicate_lines, "mixing": mixing.mix,
    "fingerprints": order_minhash.edit_sensitivity,
    "tokens": lambda df: tokens.count_tokens(df, os.path.join(TOKENIZERS, tokens.TOKENIZER_FILE)),
    "languages": lambda df: language.identify(df, *language.fit_likelihoods(df), declared=F.col("lang"), host=F.col("source")),
}


@needs_tokenizers
@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(name, doubled):
    assert OPERATORS[name](doubled).count() == doubled.count()
    assert OPERATORS[name](doubled.limit(0)).count() == 0
