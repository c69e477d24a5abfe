"""Finding stretches of documents that other documents may repeat, without comparing documents with each other.

Every window of ``window`` units (bytes or words) has an anchor: its gram of ``gram`` units with the smallest hash,
the first of equal ones.  Equal windows have equal anchors in the same place, wherever they stand.  Neighbouring
windows mostly share their anchor and form one segment.  A window can only repeat if its anchor does, so segments
are brought together by anchor, and all others are left where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.common import cut_lineage, map_batches

# Texts are hashed together in groups of so many bytes, and a long one in parts of so many windows.
GROUP_BYTES = 1 << 18
LONGEST = 1 << 19
PLACE_MASK = np.uint64((1 << 20) - 1)
# Segments of whole anchors are searched together in shards of about this many bytes.
SHARD_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 2 * GROUP_BYTES), base, np.uint64)
        factors[0] = 1
        known = _powers[base] = np.multiply.accumulate(factors)
    return known[:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class _Hashes:
    """Hashes of any stretch of a sequence, equal for equal stretches."""

    def __init__(self, units: np.ndarray):
        self.sums = np.zeros(len(units) + 1, np.uint64)
        np.cumsum(units * _power(_MULTIPLIER, len(units)), out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * _power(_INVERSE, len(self.sums))[start])

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return _mix((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n))


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1:width - 1 + n])


def find_segments(units: np.ndarray, sizes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and content hash of the segments of texts lying end to end."""
    none = (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64),) * 2
    ends = np.cumsum(sizes)
    windows = np.maximum(sizes - window + 1, 0)
    if not windows.sum():
        return none
    hashes = _Hashes(units)
    grams = hashes.grams(gram)
    places = np.arange(len(grams), dtype=np.uint64)
    lowest = _window_minima((grams & ~PLACE_MASK) | places, window - gram + 1)
    change = np.zeros(len(units) + 1, np.int8)
    some = windows > 0
    change[(ends - sizes)[some]] += 1
    change[(ends - sizes + windows)[some]] -= 1
    at = np.flatnonzero(np.cumsum(change[:-1], dtype=np.int8))
    lowest = lowest[at]
    new = np.flatnonzero(np.concatenate(([True], lowest[1:] != lowest[:-1])))
    first, n = at[new], np.diff(np.append(new, len(at)))
    return first, n, grams[lowest[new] & PLACE_MASK], hashes.of(first, first + n + window - 1)


def _word_units(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word."""
    space = np.concatenate(([True], _IS_SPACE[data], [True]))
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    ends = np.flatnonzero(~space[:-1] & space[1:])
    return _Hashes(_BYTES[data]).of(starts, ends), starts


def _groups(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Neighbouring texts of together about ``GROUP_BYTES``, a longer one alone, with the number of the first."""
    begin, size = 0, 0
    for i, text in enumerate(texts):
        if i > begin and size + len(text) > GROUP_BYTES:
            yield begin, texts[begin:i]
            begin, size = i, 0
        size += len(text) + 1
    if texts:
        yield begin, texts[begin:]


def text_segments(texts: list[bytes], window: int, gram: int, words: bool) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, anchor and content hash of every segment."""
    found = []
    for begin, group in _groups(texts):
        sizes = np.fromiter(map(len, group), np.int64, len(group))
        if words:
            units, starts = _word_units(np.frombuffer(b"\n".join(group), np.uint8))
            sizes = np.diff(np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes + 1)))))
        else:
            units = _BYTES[np.frombuffer(b"".join(group), np.uint8)]
        ends = np.cumsum(sizes)
        for at in range(0, max(1, len(units) - window + 1), LONGEST):  # only a single text is longer
            part = units[at:at + LONGEST + window - 1]
            own = sizes if len(group) > 1 else np.array([len(part)])
            first, n, anchor, content = find_segments(part, own, window, gram)
            text = np.searchsorted(ends, first + at, side="right") if len(group) > 1 else np.zeros(len(first), np.int64)
            found.append((text + begin, first + at - (ends - sizes)[text], n, anchor, content))
    return tuple(map(np.concatenate, zip(*found)))


def _encoded(column: pa.Array) -> list[bytes]:
    return [(t.as_py() or "").encode("utf-8", "surrogatepass") for t in column]


def _same_document(a: str, b: str) -> Column:
    return F.col(f"{a}.doc_id").eqNullSafe(F.col(f"{b}.doc_id")) & (F.col(f"{a}.key") == F.col(f"{b}.key"))


#: Searches a shard: per segment its text, number of copies, and the first windows of the parts found, with their ends.
Search = Callable[[list[bytes], np.ndarray], list[list[tuple[int, int]]]]


def repeated_windows(docs: DataFrame, window: int, gram: int, words: bool, search: Search,
                     later_only: bool) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``key``) with ``spans``: ranges of windows that repeat, null if there are none.

    ``search`` gets the different segments of a shard in the order of their first places in the corpus, and says
    which of their windows repeat.  With ``later_only`` the first place of a window does not count as repeated.
    """

    def locate(batch: pa.RecordBatch) -> dict | None:
        text, first, n, anchor, content = text_segments(_encoded(batch.column(2)), window, gram, words)
        if not len(text):
            return None
        return {"doc_id": batch.column(0).take(pa.array(text)), "key": batch.column(1).take(pa.array(text)),
                "first": first, "n": pa.array(n, pa.int32()), "anchor": anchor.view(np.int64),
                "content": content.view(np.int64)}

    found = map_batches(docs.select("doc_id", "key", "text"), locate,
                        "doc_id long, key long, first long, n int, anchor long, content long")
    common = found.groupBy("anchor").count().filter(F.col("count") > 1).select("anchor")
    places = cut_lineage(found.join(common, "anchor", "left_semi"))
    place = F.struct("doc_id", "key", "first")
    distinct = places.groupBy("anchor", "content").agg(F.min(place).alias("at"), F.count("*").alias("copies"),
                                                       F.max("n").alias("n"))
    wanted = (distinct.groupBy("at.doc_id", "at.key")
              .agg(F.collect_list(F.struct("anchor", "content", "at.first", "n", "copies")).alias("segments")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, key, text, segments in zip(*(c.to_pylist() for c in batch.columns)):
                data = text.encode("utf-8", "surrogatepass")
                units = data.split() if words else data
                spans = [units[s["first"]:s["first"] + s["n"] + window - 1] for s in segments]
                yield pa.RecordBatch.from_pydict({
                    "anchor": [s["anchor"] for s in segments], "content": [s["content"] for s in segments],
                    "doc_id": pa.array([doc_id] * len(spans), pa.int64()), "key": [key] * len(spans),
                    "first": [s["first"] for s in segments], "n": [s["n"] for s in segments], "copies": [s["copies"] for s in segments],
                    "segment": pa.array([b" ".join(x) for x in spans] if words else spans, pa.binary())})

    texts = (docs.alias("d").join(wanted.alias("w"), _same_document("d", "w"))
             .select("d.doc_id", "d.key", "d.text", "w.segments").dropDuplicates(["doc_id", "key"])
             .mapInArrow(read, "anchor long, content long, doc_id long, key long, first long, n long, copies long, segment binary"))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))
        for shard in _shards(batches):
            anchors, copies = shard["anchor"].to_numpy(), shard["copies"].to_numpy()
            _, at, sizes = np.unique(anchors, return_inverse=True, return_counts=True)
            # A window occurs at most once in a segment, so one that is alone with its anchor repeats only with its copies.
            parts = [[(0, n)] if k > 1 and not later_only else [] for n, k in zip(shard["n"].to_pylist(), copies)]
            met = np.flatnonzero(sizes[at] > 1)
            if len(met):
                for i, found in zip(met, search(shard["segment"].take(met).to_pylist(), copies[met])):
                    parts[i] = found
            yield from pa.table({"anchor": shard["anchor"], "content": shard["content"], "parts": pa.array(
                [[{"from": a, "to": b} for a, b in x] for x in parts], kind)}).to_batches()

    marks = (texts.repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(resolve, "anchor long, content long, parts array<struct<from:int,to:int>>"))
    if later_only:
        marks = marks.join(distinct.select("anchor", "content", "at"), ["anchor", "content"])
        whole = F.array(F.struct(F.lit(0).alias("from"), F.col("n").alias("to")))
        parts = F.when(place.eqNullSafe(F.col("at")), F.col("parts")).otherwise(whole)
    else:
        parts = F.col("parts")
    spans = (places.join(marks, ["anchor", "content"]).select("doc_id", "key", "first", F.explode(parts).alias("part"))
             .groupBy("doc_id", "key").agg(F.collect_list(F.struct(
                 (F.col("first") + F.col("part.from")).alias("from"), (F.col("first") + F.col("part.to")).alias("to")))
                 .alias("spans")))
    return docs.alias("d").join(spans.alias("s"), _same_document("d", "s"), "left").select("d.*", "s.spans")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor as tables of whole anchors, each table in corpus order."""
    held: list[pa.RecordBatch] = []
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            if sum(b.nbytes for b in held) < SHARD_BYTES:
                continue
        if not held:
            break
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        done = len(anchors) if batch is None else int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        held = table.slice(done).combine_chunks().to_batches()
        if done:
            yield table.slice(0, done).sort_by([("doc_id", "ascending"), ("key", "ascending"), ("first", "ascending")])


def covered(spans: list[dict] | None, window: int, size: int) -> np.ndarray:
    """Which of ``size`` units lie in a window of the spans."""
    change = np.zeros(size + 1, np.int64)
    if spans:
        np.add.at(change, [s["from"] for s in spans], 1)
        np.add.at(change, [s["to"] + window - 1 for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
