"""Removing long repeated byte strings with suffix arrays built by linear grouping.

Each shard of segments that may repeat gets a suffix array.  It is built over short tokens that end at white space and
a few other bytes.  Suffixes are grouped by their longest Lyndon prefix, groups being handled in descending order along
pointers to the previous smaller suffix; one ascending pass over the groups then emits the order, and no suffix is ever
renamed.  The order of single bytes follows from the rest of their token and the place of the next token.  Equal strings
are neighbours in it.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import map_batches
from kestrel.llm.segments import covered, repeated_windows
from kestrel.sources.tables import read_table

LENGTH = 200
ANCHOR_BYTES = 64
# Where tokens end: white space, a few rare ASCII characters and every eighth byte of other scripts.
TOKEN_END = bytes([*range(9, 14), 32, *b"=/7Qq", *range(0x80, 0x100, 8)])
TOKEN = re.compile(b"[^%b]*[%b]|[^%b]+" % ((re.escape(TOKEN_END),) * 3), re.DOTALL)


def suffix_order(text: list[int]) -> list[int]:
    """Start places of the suffixes of ``text`` in ascending order; the last symbol must be its only smallest."""
    n = len(text)
    # A group is named by the first place of its suffixes in the final order.  ``members`` may still list suffixes that
    # have left the group since.
    members: list[list[int]] = [[]] * n
    group, begin_of, end_of = [0] * n, [0] * (n + 1), [0] * n
    by_symbol: dict[int, list[int]] = {}
    for i, symbol in enumerate(text):
        by_symbol.setdefault(symbol, []).append(i)
    at = 0
    for symbol in sorted(by_symbol):
        own = members[at] = by_symbol[symbol]
        for i in own:
            group[i] = at
        end_of[at] = begin = at + len(own)
        begin_of[begin] = at
        at = begin
    previous = [-1] * n  # the nearest suffix to the left that is in a lower group

    def lift(suffixes: list[int], old: int) -> None:
        """Put suffixes of one group into a new one right above the rest of it."""
        end = end_of[old]
        new = end - len(suffixes)
        if new > old:
            for j in suffixes:
                group[j] = new
            members[new] = suffixes
            end_of[new], end_of[old] = end, new
            begin_of[end], begin_of[new] = new, old

    while at:
        now = begin_of[at]
        # A suffix right before this group goes on with it, has a longer Lyndon prefix, and ranks above its old group.
        pointed = []
        for i in members[now]:
            if group[i] == now:
                j = i - 1
                while j >= 0 and group[j] >= now:
                    j = previous[j]
                previous[i] = j
                if j >= 0:
                    pointed.append(j)
        if len(pointed) == 1:
            lift(pointed, group[pointed[0]])
        elif pointed:
            times = Counter(pointed)
            most = max(times.values())
            for n_times in range(most, 0, -1):
                moved: dict[int, list[int]] = {}
                for j in times if most == 1 else [j for j, k in times.items() if k == n_times]:
                    moved.setdefault(group[j], []).append(j)
                for old, own in moved.items():
                    own.sort()
                    lift(own, old)
        at = now
    order, free, placed = [n - 1] * n, list(range(n)), [False] * n
    placed[-1] = True
    for i in range(n):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            slot = free[group[j]]
            order[slot] = j
            free[group[j]] = slot + 1
            placed[j] = True
            j = previous[j]
    return order


def repeated_strings(segments: list[bytes], copies: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """For each segment the ranges of places where a string of ``length`` bytes starts that occurs more than once."""
    tokens = [TOKEN.findall(s) for s in segments]
    kinds = sorted({t for own in tokens for t in own})
    number = {t: i + 2 for i, t in enumerate(kinds)}
    text = [x for own in tokens for x in (*map(number.__getitem__, own), 1)] + [0]
    place = np.empty(len(text), np.int64)
    place[suffix_order(text)] = np.arange(len(text))

    # Every byte's suffix is the rest of its token, then the suffix at the next token.
    rests = [t[i:] for t in kinds for i in range(len(t))]
    rank = {r: i for i, r in enumerate(sorted(set(rests)))}
    rest_rank = np.fromiter(map(rank.__getitem__, rests), np.int64, len(rests))
    kind_size = np.fromiter(map(len, kinds), np.int64, len(kinds))
    kind_begin = np.cumsum(kind_size) - kind_size
    symbols = np.array(text)
    at_token = np.flatnonzero(symbols > 1)
    kind = symbols[at_token] - 2
    begin = np.cumsum(kind_size[kind]) - kind_size[kind]
    sizes = np.fromiter(map(len, segments), np.int64, len(segments))
    offsets = np.cumsum(sizes) - sizes
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(segments)), windows)
    starts = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows - offsets, windows)
    token = np.searchsorted(begin, starts, side="right") - 1
    key = (rest_rank[kind_begin[kind[token]] + starts - begin[token]] * len(text) + place[at_token[token] + 1])
    order = np.argsort(key)

    # Equal strings are neighbours; compare each with the next, eight bytes at a time.
    data = np.frombuffer(b"".join(segments) + bytes(8), np.uint8)
    eights = np.lib.stride_tricks.as_strided(data[:8].view(np.uint64), (len(data) - 7,), (1,))
    a, b = starts[order[:-1]], starts[order[1:]]
    same = np.arange(len(a))
    for i in [*range(0, length - 7, 8), length - 8]:
        same = same[eights[a[same] + i] == eights[b[same] + i]]
    repeated = copies[owner] > 1
    repeated[order[same]] = True
    repeated[order[same + 1]] = True
    return ranges(repeated, windows)


def ranges(flags: np.ndarray, sizes: np.ndarray) -> list[list[tuple[int, int]]]:
    """The runs of set flags within each of the parts that ``sizes`` cuts them into."""
    out = []
    for own in np.split(flags, np.cumsum(sizes)[:-1]):
        edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0])))).tolist()
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)``: every text's UTF-8 bytes without its repeated strings.

    A byte goes if it lies in a string of 200 bytes that also starts elsewhere, in the same or another document, be it
    overlapping; strings are judged on the whole input.  ``kept`` are the remaining bytes, which need not be valid UTF-8;
    ``n_spans`` counts the stretches removed.  Null texts count as empty, repeated rows as separate documents.  An empty
    table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    found = repeated_windows(rows.withColumn("key", F.xxhash64("text")), LENGTH, ANCHOR_BYTES, False, repeated_strings,
                             later_only=False)

    def cut(batch: pa.RecordBatch) -> dict:
        rows = []
        for text, spans in zip(batch.column(1), batch.column(2)):
            data = text.as_py().encode("utf-8", "surrogatepass")
            if not spans.is_valid:
                rows.append((len(data), 0, 0, data))
                continue
            gone = covered(spans.as_py(), LENGTH, len(data))
            runs = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
            rows.append((len(data), int(gone.sum()), runs, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return {"doc_id": batch.column(0), **{name: pa.array(column, kind) for name, kind, column in zip(
            ("n_bytes", "n_removed", "n_spans", "kept"), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), zip(*rows))}}

    return map_batches(found.select("doc_id", "text", "spans"), cut,
                       "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the documents table keeps when strings of 200 bytes that occur twice are removed."""
    return (remove_repeated_strings(read_table(spark, base_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
