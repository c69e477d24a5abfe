"""Language identification that weighs the text together with what surrounds it.

A text's likelihood under each language comes from byte trigrams.  Three more witnesses join it by Bayes' rule: the
language that the markup declares, and prior shares of languages on the page's host, smoothed towards those of its
address suffix and these towards those of all rows.  How far declarations can be trusted and what a host holds are
grouped sums of the text-only verdicts, a row's own left out.  One more class, ``und``, has all trigrams equally
likely and takes what is no language at all.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage, map_batches
from kestrel.sources.tables import read_table

UNKNOWN = "und"
TRIGRAMS = 1 << 15
# The likelihoods are fitted on about this many different labelled texts, shared out among the languages, of which
# each may have ``LEAST_ROWS`` in any case.
TRAINING_ROWS = 20_000
LEAST_ROWS = 100
# Neighbouring trigrams repeat each other's evidence; a text counts as this many independent ones at most.
EVIDENCE = 60.0
# Rows that the wider group's shares weigh in those of a narrower group.
SMOOTHING = 5.0
SLICE_BYTES = 1 << 20
TAG = re.compile(rb"(?i)<(script\b|style\b|!--)?")
ENDS = {b"script": re.compile(rb"(?i)</script\s*>"), b"style": re.compile(rb"(?i)</style\s*>"), b"!--": re.compile(b"-->")}


def without_markup(page: bytes) -> bytes:
    """The text between tags, without scripts, styles and comments; one that is never closed counts as a tag alone."""
    texts, at, unclosed = [], 0, set()
    while tag := TAG.search(page, at):
        kind, end = (tag[1] or b"").lower(), None
        if kind and kind not in unclosed:
            end = ENDS[kind].search(page, tag.end())
            if not end:
                unclosed.add(kind)  # none follows later either, so this is not looked for again
        after = end.end() if end else page.find(b">", tag.end()) + 1
        if not after:
            break
        texts.append(page[at:tag.start()])
        at = after
    return b" ".join([*texts, page[at:]])


def _trigrams(text: bytes) -> np.ndarray:
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint16)
    return ((b[:-2] << 10) ^ (b[1:-1] << 5) ^ b[2:]) & (TRIGRAMS - 1)


def _quota(sizes: list[int], rows: int) -> int:
    """The most that each group may give so that all together give ``rows``; smaller groups give all they have."""
    left = rows
    for i, size in enumerate(sorted(sizes)):
        share = left // (len(sizes) - i)
        if size > share:
            return max(share, LEAST_ROWS)
        left -= size
    return max([LEAST_ROWS, *sizes])


def training_texts(labelled: DataFrame, text_col: str, lang_col: str, rows: int) -> DataFrame:
    """``(lang, text)``: about ``rows`` different texts, drawn by their hash, with every language among them.

    Texts of less than three bytes have no trigram and are left out.
    """
    texts = (labelled.filter(F.col(lang_col).isNotNull() & (F.octet_length(text_col) > 2))
             .select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("_hash")))
    sizes = dict(map(tuple, texts.select("lang", "_hash").distinct().groupBy("lang").count().collect()))
    quota = _quota(list(sizes.values()), rows)
    large = {lang: quota / size for lang, size in sizes.items() if size > quota}
    if large:
        shares = F.create_map(*[F.lit(x) for pair in large.items() for x in pair])
        drawn = F.shiftrightunsigned("_hash", 11) / float(1 << 53)
        texts = texts.filter(drawn < F.coalesce(shares[F.col("lang")], F.lit(1.0)))
    return texts.dropDuplicates(["lang", "_hash"]).drop("_hash")


def fit_likelihoods(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    rows: int = TRAINING_ROWS) -> tuple[list[str], np.ndarray]:
    """Languages and, for each and for ``und``, the log-likelihood of every trigram."""
    sample = training_texts(labelled, text_col, lang_col, rows)

    def count(batch: pa.RecordBatch) -> dict | None:
        sums: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_py().encode("utf-8", "surrogatepass")
            if len(data) > 2:
                sums.setdefault(lang, np.zeros(TRIGRAMS, np.int64))
                sums[lang] += np.bincount(_trigrams(data), minlength=TRIGRAMS)
        found = [(lang, np.flatnonzero(n), n) for lang, n in sums.items()]
        if not found:
            return None
        return {"lang": [lang for lang, at, _ in found for _ in at],
                "trigram": pa.array(np.concatenate([at for _, at, _ in found]), pa.int32()),
                "n": pa.array(np.concatenate([n[at] for _, at, n in found]), pa.int64())}

    sums = (map_batches(sample, count, "lang string, trigram int, n long")
            .groupBy("lang", "trigram").agg(F.sum("n")).collect())  # at most 32,768 rows a language
    langs = sorted({r[0] for r in sums})
    counts = np.full((len(langs) + 1, TRIGRAMS), 0.5)
    for lang, trigram, n in sums:
        counts[langs.index(lang), trigram] += n
    counts[-1] = 1.0
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _text_evidence(texts: list[bytes], likelihoods: np.ndarray) -> np.ndarray:
    """Log-likelihood of each text by class, as of at most ``EVIDENCE`` trigrams."""
    out = np.zeros((len(texts), len(likelihoods)))
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= SLICE_BYTES):
            size += len(texts[end]) + 2
            end += 1
        grams = _trigrams(b"\0\0".join(texts[at:end]) + b"\0\0\0\0")
        sizes = np.fromiter(map(len, texts[at:end]), np.int64, end - at)
        starts = np.concatenate(([0], np.cumsum(sizes + 2)[:-1]))
        n = np.maximum(sizes - 2, 0)
        for k, table in enumerate(likelihoods):
            sums = np.concatenate(([0.0], np.cumsum(table[grams], dtype=np.float64)))
            out[at:end, k] = (sums[starts + n] - sums[starts]) * np.minimum(1.0, EVIDENCE / np.maximum(n, 1))
        at = end
    return out


def _sums_by(rows: DataFrame, key: str | None, classes: int, name: str) -> DataFrame:
    """Summed text-only verdicts as the array ``name``, one row per value of ``key``, null included."""
    sums = F.array(*[F.sum(F.get("verdict", F.lit(i))) for i in range(classes)]).alias(name)
    return rows.groupBy(F.col(key).alias(f"{name}_key")).agg(sums) if key else rows.agg(sums)


def _total(sums: Column) -> Column:
    return F.aggregate(sums, F.lit(0.0), lambda a, x: a + x)


def identify(rows: DataFrame, langs: list[str], likelihoods: np.ndarray, id_col: str = "doc_id",
             text_col: str = "text", declared: Column | None = None, host: Column | None = None,
             suffix: Column | None = None, markup: bool = False) -> DataFrame:
    """``(id, lang, probability, text_lang, declared)`` per row.

    ``lang`` is the most probable language given all evidence, ``text_lang`` given the text alone.  Null, empty and
    two-byte texts have no evidence of their own and follow the declaration and the host.  A missing declaration,
    host or suffix is a value like any other.  Repeated rows are judged alike; an empty table gives no rows;
    other columns are ignored.  With ``markup`` the text is read without its tags, scripts and comments.
    """
    none = F.lit(None).cast("string")
    classes = [*langs, UNKNOWN]

    def work(batch: pa.RecordBatch) -> dict:
        texts = [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in batch.column(1)]
        if markup:
            texts = [without_markup(t) for t in texts]
        evidence = _text_evidence(texts, likelihoods)
        evidence -= evidence.max(axis=1, keepdims=True)
        verdict = np.exp(evidence)
        verdict /= verdict.sum(axis=1, keepdims=True)
        return {"id": batch.column(0), "declared": batch.column(2), "host": batch.column(3), "suffix": batch.column(4),
                "evidence": pa.array(list(evidence), pa.list_(pa.float64())),
                "verdict": pa.array(list(verdict), pa.list_(pa.float64()))}

    read = rows.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"),
                       F.lower(none if declared is None else declared).alias("declared"),
                       (none if host is None else host).alias("host"), (none if suffix is None else suffix).alias("suffix"))
    judged = cut_lineage(map_batches(read, work, "id long, declared string, host string, suffix string, "
                                                 "evidence array<double>, verdict array<double>"))
    size = len(classes)
    overall = [x or 0.0 for x in judged.agg(*[F.sum(F.get("verdict", F.lit(i))) for i in range(size)]).first()]
    total = sum(overall)
    joined = reduce(lambda df, key: df.join(_sums_by(judged, key, size, f"by_{key}"),
                                            F.col(key).eqNullSafe(F.col(f"by_{key}_key"))),
                    ("declared", "host", "suffix"), judged)
    scores = []
    for i in range(size):
        own, share = F.get("verdict", F.lit(i)), (overall[i] + 1) / (total + size)
        of = {key: F.get(f"by_{key}", F.lit(i)) - own for key in ("declared", "host", "suffix")}
        rest = {key: _total(F.col(f"by_{key}")) - 1 for key in of}
        on_suffix = (of["suffix"] + SMOOTHING * share) / (rest["suffix"] + SMOOTHING)
        on_host = (of["host"] + SMOOTHING * on_suffix) / (rest["host"] + SMOOTHING)
        declares = (of["declared"] + SMOOTHING * (rest["declared"] + 1) / max(total, 1.0)) / (overall[i] + SMOOTHING)
        scores.append(F.get("evidence", F.lit(i)) + F.log(F.greatest(on_host * declares, F.lit(1e-12))))
    weighed = joined.select("id", "declared", "verdict", F.array(*scores).alias("score"))
    best = F.array_max("score")
    weight = F.aggregate(F.transform("score", lambda s: F.exp(s - best)), F.lit(0.0), lambda a, x: a + x)
    named = F.array(*map(F.lit, classes))
    return weighed.select(F.col("id").alias(id_col), F.get(named, F.array_position("score", best) - 1).alias("lang"),
                          (1 / weight).alias("probability"),
                          F.get(named, F.array_position("verdict", F.array_max("verdict")) - 1).alias("text_lang"),
                          "declared")


def page_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every web page, with likelihoods fitted on the labelled documents."""
    langs, likelihoods = fit_likelihoods(read_table(spark, base_dir, "documents"))
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})""", 1)
    return identify(read_table(spark, base_dir, "pages"), langs, likelihoods, "page_id", "html",
                    F.nullif(declared, F.lit("")), F.nullif(host, F.lit("")),
                    F.nullif(F.substring_index(host, ".", -1), F.lit("")), markup=True)


def language_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: documents in no known language go; the others keep their rows unchanged.

    Where no document has a label, no language is known and all documents stay.
    """
    langs, likelihoods = fit_likelihoods(docs)
    if not langs:
        return docs
    # Ids can be missing or shared, so a row is known by all that its verdict depends on.
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text", F.col("lang").isNull(), "lang", "source"))
    found = identify(rows, langs, likelihoods, "_row", declared=F.col("lang"), host=F.col("source"))
    rejected = found.filter(F.col("lang") == UNKNOWN).select("_row").distinct()
    return rows.join(rejected, "_row", "left_anti").select(*docs.columns)
