"""Removing word sequences that repeat earlier ones, found with compressed full-text indexes.

The segments of a shard are indexed once: their Burrows-Wheeler transform is kept in a wavelet matrix of packed bits,
which gives the occurrences of a word before any place in a few steps.  All documents' windows are then streamed through
backward search, a word at a time from the last to the first; what is left at the end are the places where the whole
window occurs, and the earliest of them stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import map_batches
from kestrel.llm.segments import covered, repeated_windows
from kestrel.llm.suffix_groups import ranges
from kestrel.sources.tables import read_table

WINDOW_WORDS = 20
ANCHOR_WORDS = 8


class Index:
    """FM-index over a sequence of symbols; symbol 0 closes each part and is never searched."""

    def __init__(self, text: np.ndarray, longest: int):
        self.size = len(text)
        self.suffixes = self._sort(text, longest)
        last = text[self.suffixes - 1]
        counts = np.bincount(text)
        self.before = np.cumsum(counts) - counts
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit) & 1 == 1
            packed = np.zeros(-(-(len(ones) + 1) // 64) * 8, np.uint8)
            bits = np.packbits(ones, bitorder="little")
            packed[:len(bits)] = bits
            words = packed.view(np.uint64)
            ranks = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.levels.append((bit, words, np.concatenate(([0], ranks[:-1])), int(np.count_nonzero(~ones))))
            last = np.concatenate((last[~ones], last[ones]))
        self.first = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    @staticmethod
    def _sort(text: np.ndarray, longest: int) -> np.ndarray:
        """Suffixes in the order of their first ``longest`` symbols at least."""
        n, rank, width = len(text), text.astype(np.int64), 1
        while True:
            after = np.zeros(n, np.int64)
            if width < n:
                after[:-width] = rank[width:] + 1
            key = rank * (n + 2 + int(text.max())) + after
            order = np.argsort(key, kind="stable")
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1])))
            width *= 2
            if width >= longest or rank[order[-1]] == n - 1:
                return order

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, words, ranks, zeros in self.levels:
            word = places >> 6
            below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = ranks[word] + np.bitwise_count(words[word] & below)
            places = np.where((symbols >> bit) & 1 == 1, zeros + ones, places - ones)
        return places

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix ranges of the patterns with one more symbol in front."""
        shift = self.before[symbols] - self.first[symbols]
        return self._descend(symbols, low) + shift, self._descend(symbols, high) + shift


def repeats_of_earlier(segments: list[bytes], copies: np.ndarray, window: int = WINDOW_WORDS) -> list[list[tuple[int, int]]]:
    """For each segment the ranges of places where a window of words starts that also starts in an earlier place.

    Places are ordered as the segments are given.
    """
    words = [s.split(b" ") for s in segments]
    number: dict[bytes, int] = {}
    text = np.array([x for own in words for x in (*(number.setdefault(w, len(number) + 1) for w in own), 0)])
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    windows = sizes - window + 1
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes + 1) - sizes - 1 - np.cumsum(windows) + windows, windows)
    index = Index(text, int(sizes.max()) + 1)
    open_ones, low, high = np.arange(len(starts)), np.zeros(len(starts), np.int64), np.full(len(starts), index.size)
    for i in range(window - 1, -1, -1):
        low, high = index.extend(text[starts[open_ones] + i], low, high)
        more = high - low > 1  # a window that occurs once has no earlier place
        open_ones, low, high = open_ones[more], low[more], high[more]
    earlier = np.zeros(len(starts), bool)
    if len(open_ones):
        low, of = np.unique(low, return_inverse=True)
        high = np.maximum.reduceat(high[np.argsort(of, kind="stable")], np.searchsorted(np.sort(of), np.arange(len(low))))
        first = np.minimum.reduceat(np.append(index.suffixes, 0), np.stack((low, high), 1).ravel())[::2]
        earlier[open_ones] = first[of] < starts[open_ones]
    return ranges(earlier, windows)


def remove_repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)``: every text's words without those that repeat an earlier passage.

    A word goes if it lies in a window of 20 words that also starts earlier: in a document with a smaller id, or further
    up in the same one.  Windows are judged on the whole input.  ``kept`` has the other words, joined by single spaces.
    Null texts have no words; a missing id comes before all others.  Documents with equal ids are ordered by a hash of
    their texts, and rows that also repeat the text count as one document with repeated results.  An empty table gives
    no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = repeated_windows(rows.withColumn("key", F.xxhash64("text")), WINDOW_WORDS, ANCHOR_WORDS, True,
                             repeats_of_earlier, later_only=True)

    def cut(batch: pa.RecordBatch) -> dict:
        total, gone, kept = [], [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            words = text.as_py().encode("utf-8", "surrogatepass").split()
            total.append(len(words))
            if spans.is_valid:
                stays = ~covered(spans.as_py(), WINDOW_WORDS, len(words))
                words = [words[i] for i in np.flatnonzero(stays).tolist()]
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return {"doc_id": batch.column(0), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(gone, pa.int64()),
                "kept": pa.array(kept, pa.string())}

    return map_batches(found.select("doc_id", "text", "spans"), cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the documents table keeps when passages of 20 words that occur earlier are removed."""
    return (remove_repeated_words(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
