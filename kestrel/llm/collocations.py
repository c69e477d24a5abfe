"""Phrases whose words occur together far more often than apart, with exact counts.

Every word gets a number, a hash just long enough that no two words of the corpus share one.  A phrase is its words'
numbers side by side.  Counting quotient filters hold the phrases: an invertible permutation mixes the bits, the leading
ones (the quotient) name a slot and are not stored, and all others (the remainder) are, so no two phrases are ever taken
for one.  Each task sends sorted filters in sections, and the sections of one range of slots are merged together.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage
from kestrel.sources.tables import read_table

MAX_WORDS, LEAST, TOP, COVERED_PERCENT = 3, 10, 2000, 50
UNKNOWN = "und"
END = b"."  # stands for every border between pieces of text
FOLD = bytes(b + 32 if 65 <= b <= 90 else END[0] if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256))
SLICE_BYTES = 1 << 21
CACHED_WORDS = 100_000
# Phrases that one filter takes in, and phrases that one merge receives on average.
FILTER_PHRASES, MERGED_PHRASES = 1 << 20, 1 << 21
# Slots of a filter: 2 to this power, or one for each merge if those are more.
SLOT_BITS = 18


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of the texts, with ``END`` between pieces, in slices of bounded size."""
    texts: dict[str, list[bytes]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
        texts.setdefault(lang, []).append((text.as_py() or "").encode("utf-8", "surrogatepass").translate(FOLD))
    for lang, parts in texts.items():
        data, at = END.join(parts), 0
        while at < len(data):
            end = at + SLICE_BYTES
            if end < len(data):
                end = data.rfind(END, at, end) + 1 or data.find(END, end) + 1 or len(data)
            yield lang, data[at:end].replace(END, b" . ").split()
            at = end


def _vocabulary(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)``: how often every word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: dict[str, Counter] = {}
            for lang, words in _pieces(batch):
                counts.setdefault(lang, Counter()).update(words)
            for lang, found in counts.items():
                found.pop(END, None)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(found), pa.string()), "word": pa.array(
                    list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())})

    return (docs.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word")
            .agg(F.sum("n").alias("n")))


class WordNumbers(dict):
    """Numbers of the words of one language: never 0, which stands for a border."""

    def __init__(self, lang: str, seed: int, bits: int):
        super().__init__()
        self.seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), seed)
        self.mask = (1 << bits) - 1

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        number = 0 if word == END else (xxhash.xxh64_intdigest(word, self.seed) & self.mask) or 1
        self[word] = number
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


@lru_cache(maxsize=4)
def _numbers(lang: str, seed: int, bits: int) -> WordNumbers:
    return WordNumbers(lang, seed, bits)


def numbered_words(vocabulary: DataFrame) -> tuple[DataFrame, int, int]:
    """The vocabulary with a ``number`` for each word, all different, and the seed and number of bits that make them so."""
    size = vocabulary.count()
    seed, bits = 0, min(64, -(-(2 * size.bit_length() + 4) // 8) * 8)
    while True:
        def number(batches: Iterator[pa.RecordBatch], seed: int = seed, bits: int = bits) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch.column("lang").to_pylist(), batch.column("word").to_pylist())
                found = np.array([_numbers(lang, seed, bits)[word] for lang, word in pairs], np.uint64)
                yield batch.append_column("number", pa.array(found.view(np.int64)))

        words = cut_lineage(vocabulary.mapInArrow(number, "lang string, word binary, n long, number long"))
        if words.select("number").distinct().count() == size:
            return words, seed, bits
        seed, bits = seed + 1, min(64, bits + 8)


class PhraseFilter:
    """Layout of the counting quotient filters of phrases of ``n`` words, each a number of ``bits`` bits."""

    def __init__(self, n: int, bits: int, section_bits: int):
        self.n, self.bits, self.section_bits = n, bits, section_bits
        self.slot_bits = min(bits, max(SLOT_BITS, section_bits))
        self.first_bytes = -(-(bits - self.slot_bits) // 8)
        self.width = self.first_bytes + (n - 1) * bits // 8

    def _mix(self, others: list[np.ndarray]) -> np.ndarray:
        mixed = np.zeros(len(others[0]), np.uint64)
        for word in others:
            mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return mixed & np.uint64((1 << self.bits) - 1)

    def permute(self, words: list[np.ndarray]) -> list[np.ndarray]:
        """Mix all words into the first one; applied again it restores them."""
        return [words[0] ^ self._mix(words[1:]), *words[1:]]

    @staticmethod
    def counted(keys: list[np.ndarray], counts: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Sorted different keys and their summed counts."""
        order = np.argsort(keys[0], kind="stable")
        rows = [k[order] for k in keys]
        same = rows[0][1:] == rows[0][:-1]
        differ = np.logical_or.reduce([k[1:] != k[:-1] for k in rows[1:]])
        if (same & differ).any():  # different phrases with the same first part: sort by all parts
            order = np.lexsort(keys[::-1])
            rows = [k[order] for k in keys]
            differ = np.logical_or.reduce([k[1:] != k[:-1] for k in rows])
        else:
            differ = ~same
        starts = np.concatenate(([0], np.flatnonzero(differ) + 1))
        return [k[starts] for k in rows], np.add.reduceat(counts[order], starts)

    def sections(self, keys: list[np.ndarray], counts: np.ndarray) -> pa.RecordBatch:
        """A filter as rows: for each section the entries by slot, the remainders and the counters."""
        remainder_bits = np.uint64(self.bits - self.slot_bits)
        slots = keys[0] >> remainder_bits
        used, at, run = np.unique(slots, return_index=True, return_counts=True)
        section = slots >> np.uint64(self.slot_bits - self.section_bits)
        names, starts = np.unique(section, return_index=True)
        bounds = np.append(starts, len(slots))
        first = keys[0] & np.uint64((1 << int(remainder_bits)) - 1)
        stored = [first.view(np.uint8).reshape(-1, 8)[:, :self.first_bytes],
                  *[k.view(np.uint8).reshape(-1, 8)[:, :self.bits // 8] for k in keys[1:]]]
        remainders = np.concatenate(stored, axis=1)
        # Slots of a section count from its first one; only those in use are listed, as number and length of the run.
        place = used & np.uint64((1 << (self.slot_bits - self.section_bits)) - 1)
        runs = np.stack([place, run.astype(np.uint64)], axis=1).astype(np.uint32)
        run_bounds = np.searchsorted(at, bounds)
        small = np.minimum(counts, 255).astype(np.uint8)
        large = counts >= 255
        large_bounds = np.concatenate(([0], np.cumsum(large)))[bounds]
        return pa.RecordBatch.from_pydict({
            "n": pa.array(np.full(len(names), self.n, np.int32)), "section": pa.array(names.astype(np.int64)),
            "runs": _cut(runs, run_bounds), "remainders": _cut(remainders, bounds), "counters": _cut(small, bounds),
            "large": _cut(counts[large], large_bounds)})

    def read(self, section: int, runs: bytes, remainders: bytes, counters: bytes, large: bytes,
             ) -> tuple[list[np.ndarray], np.ndarray]:
        """Keys and counts of one stored section."""
        place, run = np.frombuffer(runs, np.uint32).reshape(-1, 2).astype(np.uint64).T
        slots = np.repeat(place, run.astype(np.int64)) | np.uint64(section << (self.slot_bits - self.section_bits))
        stored = np.frombuffer(remainders, np.uint8).reshape(-1, self.width)
        keys, at = [], 0
        for size in (self.first_bytes, *[self.bits // 8] * (self.n - 1)):
            whole = np.zeros((len(stored), 8), np.uint8)
            whole[:, :size] = stored[:, at:at + size]
            keys.append(whole.view(np.uint64).ravel())
            at += size
        keys[0] |= slots << np.uint64(self.bits - self.slot_bits)
        counts = np.frombuffer(counters, np.uint8).astype(np.int64)
        counts[counts == 255] = np.frombuffer(large, np.int64)
        return keys, counts


def _cut(rows: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The rows between neighbouring bounds as one binary value each."""
    data = np.ascontiguousarray(rows)
    size = data.itemsize * (data.shape[1] if data.ndim > 1 else 1)
    offsets = np.asarray(bounds * size, np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _phrase_counts(docs: DataFrame, seed: int, bits: int, n_words: int, max_words: int, least: int) -> DataFrame:
    """``(phrase, a)``: word numbers and exact count of every phrase that occurs at least ``least`` times."""
    section_bits = min(bits, max(0, (n_words * (max_words - 1) // MERGED_PHRASES).bit_length()))
    layouts = {n: PhraseFilter(n, bits, section_bits) for n in range(2, max_words + 1)}

    def emit(found: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        words = np.concatenate([*found, np.zeros(1, np.uint64)])
        for n, layout in layouts.items():
            columns = [words[i:len(words) - n + 1 + i] for i in range(n)]
            inside = np.logical_and.reduce([c != 0 for c in columns])
            if inside.any():
                keys = layout.permute([c[inside] for c in columns])
                yield layout.sections(*layout.counted(keys, np.ones(len(keys[0]), np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[np.ndarray] = []
        for batch in batches:
            for lang, words in _pieces(batch):
                found += _numbers(lang, seed, bits).of(words), np.zeros(1, np.uint64)
                if sum(map(len, found)) >= FILTER_PHRASES:
                    yield from emit(found)
                    found = []
        if found:
            yield from emit(found)

    def merge(table: pa.Table) -> pa.Table:
        layout = layouts[table.column("n")[0].as_py()]
        parts = [layout.read(*[table.column(c)[i].as_py() for c in ("section", "runs", "remainders", "counters", "large")])
                 for i in range(table.num_rows)]
        keys = [np.concatenate([part[0][i] for part in parts]) for i in range(layout.n)]
        keys, counts = layout.counted(keys, np.concatenate([part[1] for part in parts]))
        often = counts >= least
        words = layout.permute([k[often] for k in keys])
        flat = np.stack(words, axis=1).ravel().view(np.int64)
        offsets = np.arange(0, len(flat) + 1, layout.n, dtype=np.int32)
        return pa.table({"phrase": pa.ListArray.from_arrays(offsets, flat), "a": counts[often]})

    sections = docs.mapInArrow(count, "n int, section long, runs binary, remainders binary, counters binary, large binary")
    return sections.groupBy("n", "section").applyInArrow(merge, "phrase array<long>, a long")


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = MAX_WORDS,
                 least: int = LEAST, top: int = TOP, covered_percent: int = COVERED_PERCENT) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the ``top`` phrases of each language.

    Words are separated by spaces and tabs and never joined over punctuation or line ends; ASCII letters count as lower
    case.  ``a`` is how often the phrase occurs, ``n`` the number of words of its language.  Where the phrase is cut in
    two, its parts occur ``l`` and ``r`` times; ``score`` is a million times a * a / (l * r), rounded down, at the cut that
    makes it lowest.  Ties in rank go to the more frequent phrase, then to the first in byte order.  A phrase goes if a longer one that
    contains it has at least ``covered_percent`` of its count.  Null texts are empty, a null language is ``und``.
    Repeated rows count again; an empty table gives no rows; other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    words, seed, bits = numbered_words(cut_lineage(_vocabulary(docs)))
    n_words = words.agg(F.sum("n")).first()[0] or 0
    phrases = cut_lineage(_phrase_counts(docs, seed, bits, n_words, max_words, least))

    size = F.size("phrase")
    parts = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.slice("phrase", i, n))))
    longer = (phrases.filter(size > 2).select("a", F.explode(parts).alias("phrase"))
              .groupBy("phrase").agg(F.max("a").alias("covering")))
    kept = (phrases.join(longer, "phrase", "left")
            .filter(F.col("covering").isNull() | (100 * F.col("covering") < covered_percent * F.col("a"))))

    counts = phrases.unionByName(words.filter(F.col("n") >= least).select(F.array("number").alias("phrase"), F.col("n").alias("a")))
    cuts = (kept.select("phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
            .withColumn("first", F.slice("phrase", F.lit(1), F.col("k"))).withColumn("rest", F.slice("phrase", F.col("k") + 1, size))
            .join(counts.select(F.col("phrase").alias("first"), F.col("a").alias("l")), "first")
            .join(counts.select(F.col("phrase").alias("rest"), F.col("a").alias("r")), "rest"))
    exact = "(1000000 * CAST(a AS DECIMAL(38, 0)) * a) DIV (CAST(l AS DECIMAL(38, 0)) * r)"
    scored = (cuts.groupBy("phrase", "a").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("cut"))
              .select("phrase", "a", "cut.score", "cut.l", "cut.r"))

    spelled = (scored.select("phrase", F.posexplode("phrase").alias("place", "number"))
               .join(words.select("number", "lang", F.col("word").cast("string").alias("word")), "number")
               .groupBy("phrase").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
               .select(F.col("phrase"), "lang", F.array_join("words.word", " ").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    ranked = scored.join(spelled, "phrase").withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return (ranked.join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
            .select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading phrases of two and three words in every language of the documents table."""
    return collocations(read_table(spark, base_dir, "documents"))
