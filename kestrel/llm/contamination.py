"""Finding the passages of a benchmark in training documents with one automaton.

Benchmark texts and documents are normalised alike: ASCII letters in lower case, every other ASCII character but digits a
border between words.  Bytes stay in their places, so a match leads straight back to the original text.  Every run of ten
words of an item is a pattern of an Aho-Corasick automaton over word numbers, which reads each document once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage, map_batches
from kestrel.sources.tables import read_table

WINDOW = 10
# An automaton holds the patterns of so many words (about 200 MB); larger benchmarks are searched for in several passes.
AUTOMATON_WORDS = 1 << 18
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
HITS = "hits array<long>, items array<string>, n_hit long, spans array<struct<start:long,end:long>>"


def folded(text: str | None) -> bytes:
    """The normalised text, every byte in its place."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD)


def _blocks(benchmark: DataFrame, window: int, size: int) -> Iterator[list[tuple[str | None, bytes]]]:
    """Items with their words, in blocks of at most ``size`` patterns; a long item is continued in the next block."""
    block: list[tuple[str | None, bytes]] = []
    room = size
    for item, text in benchmark.toLocalIterator():
        words = folded(text).split()
        at = 0
        while at < len(words) and (at == 0 or at + window <= len(words)):
            if not room:
                yield block
                block, room = [], size
            part = words[at:at + room + window - 1]
            block.append((item, b" ".join(part)))
            taken = max(1, len(part) - window + 1)
            room, at = room - taken, at + taken
    yield block


class PassageFinder:
    """The automaton of one block of items."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.numbers: dict[bytes, int] = {}
        patterns: dict[tuple[int, ...], list[str | None]] = {}
        for item, text in items:
            words = tuple(self.numbers.setdefault(word, len(self.numbers) + 1) for word in text.split())
            for at in range(max(1, len(words) - window + 1)):
                patterns.setdefault(words[at:at + window], []).append(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for words, found in patterns.items():
            self.automaton.add_word(words, (len(words), tuple(set(found))))
        self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[int], set[str]]:
        """Places of hit words as a flat list of starts and ends, and the items that occur."""
        number = self.numbers.get
        text = tuple([number(word, 0) for word in words])
        bounds: list[int] = []
        found = set()
        if text and len(self.automaton):
            for last, (length, items) in self.automaton.iter(text):
                found.add(items)
                bounds += last + 1 - length, last + 1
        return bounds, {item for items in found for item in items if item is not None}


def _merged(bounds: list[int]) -> list[int]:
    """Flat starts and ends of the union of intervals."""
    out: list[int] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if out and start <= out[-1]:
            out[-1] = max(out[-1], end)
        else:
            out += start, end
    return out


def _in_characters(data: bytes, bounds: list[int]) -> list[dict[str, int]]:
    """Word intervals as character positions of the original text."""
    words = [m.span() for m in re.finditer(rb"[^ ]+", data)]
    before = np.concatenate(([0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)))
    return [{"start": int(before[words[a][0]]), "end": int(before[words[b - 1][1]])}
            for a, b in zip(bounds[::2], bounds[1::2])]


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                  automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_hit, spans, items)`` per document.

    A word is hit when it lies in a run of ``window`` words that an item has too; an item of fewer words must occur as a
    whole.  ``spans`` are the character positions of the hit passages in the original text, ``items`` the ids of the
    items found, as text.  Null and empty texts have no words, on both sides.  Items without an id are searched for but
    not listed.  Repeated rows give repeated results, an empty table none; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col(item_col).cast("string"), item_text_col)
    for number, block in enumerate(_blocks(items, window, automaton_words)):
        if number:
            rows = cut_lineage(rows)
        rows = _search(rows, block, window)
    return rows.select("doc_id", "n_words", "n_hit", "spans", F.array_sort(F.array_distinct("items")).alias("items"))


def _search(rows: DataFrame, block: list[tuple[str | None, bytes]], window: int) -> DataFrame:
    """One pass over the documents, which adds the block's hits to those of earlier passes."""
    shared = rows.sparkSession.sparkContext.broadcast((block, window))
    finders: list[PassageFinder] = []
    later = "hits" in rows.columns

    def work(batch: pa.RecordBatch) -> dict:
        if not finders:
            finders.append(PassageFinder(*shared.value))
        out: dict[str, list] = {name: [] for name in ("n_words", "hits", "items", "n_hit", "spans")}
        earlier = zip(batch.column("hits").to_pylist(), batch.column("items").to_pylist()) if later else None
        for text in batch.column("text"):
            data = folded(text.as_py())
            words = data.split()
            bounds, items = finders[0].find(words)
            if earlier:
                more, named = next(earlier)
                bounds, items = bounds + more, items | set(named)
            bounds = _merged(bounds)
            out["n_words"].append(len(words))
            out["hits"].append(bounds)
            out["items"].append(list(items))
            out["n_hit"].append(sum(bounds[1::2]) - sum(bounds[::2]))
            out["spans"].append(_in_characters(data, bounds) if bounds else [])
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(out["n_words"], pa.int64()),
                "hits": pa.array(out["hits"], pa.list_(pa.int64())), "items": pa.array(out["items"], pa.list_(pa.string())),
                "n_hit": pa.array(out["n_hit"], pa.int64()), "spans": pa.array(out["spans"], pa.list_(span))}

    return map_batches(rows, work, f"doc_id long, text string, n_words long, {HITS}")


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is found in the benchmark, and in which of its items."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")
