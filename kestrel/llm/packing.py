"""Packing tokenised documents into training sequences of a fixed length.

Only the lengths matter for the packing, and there are at most ``capacity`` different ones, so the whole problem
fits a histogram whatever the corpus size.  Bin completion works on that histogram: the largest length left opens
a sequence, its undominated fillings are enumerated, and a filling is used as often as the histogram allows.  The
resulting plan, a few thousand rows at most, then deals out the pieces by their rank among those of their length.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kestrel.llm.common import before_in_group, cut_lineage, map_batches
from kestrel.sources.tables import read_table

CAPACITY = 1024
END_OF_TEXT = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
# How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RARE_SPACE = "[\x1c-\x1f\x85\u180e]|\\s{1000}"
# Bin completion looks at so many sequences, and for each at so many partial fillings, before it settles for the
# best packing found.
MAX_NODES = 4_000
MAX_FILL_STEPS = 2_000
FILLINGS = 4


def _byte_characters() -> dict[str, int]:
    """The characters that byte-level vocabularies write bytes with: printable ones as they are, others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextIds:
    """Token ids of texts as little-endian unsigned 32-bit numbers.

    The vocabulary is handed to the faster of two encoders.  Texts with the strings of special tokens or with rare or very
    much white space, on which the two differ, go to the tokenizer itself.
    """

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        known, special = _byte_characters(), {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(known[c] for c in token): i for token, i in self.tokenizer.get_vocab().items() if token not in special}
        self.encoder = tiktoken.Encoding("texts", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.unusual = re.compile("|".join([RARE_SPACE, *map(re.escape, special)]))

    def of_text(self, text: str) -> bytes:
        if self.unusual.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return np.array(self.encoder.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=1)
def _text_ids(model: str) -> TextIds:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core; the tokenizer would start a thread for all
    return TextIds(model)


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: the token ids of every document, closed by ``end_id``.

    Documents longer than ``capacity`` are cut; all pieces but the first are full.  ``ids`` are little-endian
    unsigned 32-bit numbers.  A null text counts as empty and gives the end id alone.  The tokenizer is a
    byte-level one in the format of the ``tokenizers`` library, with ids in the order of its merges.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = file.read()

    def work(batch: pa.RecordBatch) -> dict:
        encoder = _text_ids(model)
        end = np.array([end_id], "<u4").tobytes()
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.of_text(text.as_py() or "") + end
            total = len(ids) // 4
            first = total % capacity or capacity
            bounds = [0, *range(first, total + 1, capacity)]
            rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
        types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()
        return {name: pa.array(column, kind) for name, kind, column in
                zip(("doc_id", "piece", "start", "length", "ids"), types, zip(*rows))}

    return map_batches(docs.select(F.col(id_col).cast("long"), text_col), work,
                       "doc_id long, piece int, start long, length long, ids binary")


def _fillings(lengths: list[int], counts: dict[int, int], room: int) -> list[tuple[int, ...]]:
    """Up to ``FILLINGS`` undominated fillings of ``room``, those with the least waste first.

    Nothing more fits into an undominated filling, and no item in its last place could be a larger one.
    """
    found: list[tuple[int, tuple[int, ...]]] = []
    steps = 0
    stack = [(room, bisect_right(lengths, room), ())]
    while stack and steps < MAX_FILL_STEPS and sum(w == 0 for w, _ in found) < FILLINGS:
        steps += 1
        left, top, chosen = stack.pop()
        while top and chosen.count(lengths[top - 1]) >= counts[lengths[top - 1]]:
            top -= 1
        if not top:
            found.append((left, chosen))
            continue
        length = lengths[top - 1]
        if left - length >= lengths[0] or not found:
            stack.append((left, top - 1, chosen))  # the same place filled with a smaller item, tried later
        rest = left - length
        stack.append((rest, min(top, bisect_right(lengths, rest)), (*chosen, length)))
    found.sort(key=lambda x: (x[0], len(x[1])))
    return [chosen for _, chosen in found[:FILLINGS]] or [()]


def plan_packing(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Fillings and how often each is used, together holding every piece in as few sequences as were found.

    Branch and bound: a branch is left when the sequences it has used and the least that the remaining tokens
    need cannot beat the best packing so far.  The first branch takes the best-fitting filling each time.
    """
    counts = {k: v for k, v in sorted(histogram.items()) if v}
    left = sum(k * v for k, v in counts.items())
    least = -(-left // capacity)
    used, nodes = 0, 0
    best: tuple[float, list] = (float("inf"), [])
    path: list[tuple[tuple[int, ...], int]] = []
    choices: list[list[tuple[int, ...]]] = []

    def change(filling: tuple[int, ...], times: int) -> None:
        for length in filling:
            counts[length] = counts.get(length, 0) - times
            if not counts[length]:
                del counts[length]

    while True:
        if not counts and used < best[0]:
            best = (used, list(path))
        if best[0] <= least or (best[1] and nodes >= MAX_NODES):
            break
        if counts and used - (-left // capacity) < best[0]:
            lengths = sorted(counts)
            top = lengths[-1]
            change((top,), 1)
            smaller = sorted(counts)
            options = [(top, *f) for f in _fillings(smaller, counts, capacity - top)]
            change((top,), -1)
            choices.append(options[::-1])
        else:
            choices.append([])
        while choices and not choices[-1]:
            choices.pop()
            if path:
                filling, times = path.pop()
                change(filling, -times)
                used, left = used - times, left + times * sum(filling)
        if not choices:
            break
        filling = choices[-1].pop()
        times = min(counts[x] // filling.count(x) for x in set(filling))
        change(filling, times)
        path.append((filling, times))
        used, left, nodes = used + times, left - times * sum(filling), nodes + 1
    return best[1]


def pack(pieces: DataFrame, capacity: int = CAPACITY, length_col: str = "length",
         order: tuple[str, ...] = ("doc_id", "piece")) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: their places in sequences of at most ``capacity``.

    Sequences are filled without gaps from offset 0.  Every row is placed once, repeated rows too; lengths must
    lie between 1 and ``capacity``.  Rows of equal length are interchangeable and dealt in a shuffled order.
    """
    pieces = cut_lineage(pieces)
    counts = dict(map(tuple, pieces.groupBy(length_col).count().collect()))  # at most ``capacity`` rows
    taken, rows, sequence = dict.fromkeys(counts, 0), [], 0
    for filling, times in plan_packing(counts, capacity):
        offset = 0
        for length in dict.fromkeys(filling):
            share = filling.count(length)
            rows.append((length, taken[length], taken[length] + share * times, times, sequence, offset))
            taken[length] += share * times
            offset += share * length
        sequence += times
    plan = pieces.sparkSession.createDataFrame(
        rows, "_length long, _from long, _to long, _times long, _sequence long, _offset long")
    place = F.col("_rank") - F.col("_from")
    slot = F.floor(place / F.col("_times"))
    return (before_in_group(pieces, length_col, list(order), F.lit(1), "_rank")
            .join(F.broadcast(plan), (F.col(length_col) == F.col("_length")) & (F.col("_rank") >= F.col("_from"))
                  & (F.col("_rank") < F.col("_to")))
            .withColumn("sequence_id", F.col("_sequence") + place % F.col("_times"))
            .withColumn("offset", (F.col("_offset") + slot * F.col(length_col)).cast("long"))
            .drop("_rank", "_length", "_from", "_to", "_times", "_sequence", "_offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Each document's pieces with their places and a checksum of their token ids; see ``token_pieces``, ``pack``."""
    pieces = token_pieces(docs, tokenizer_path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces)


def _default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole documents table packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), _default_tokenizer())


def pack_stage(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pipeline stage: places of all documents in training sequences."""
    return pack_documents(docs, _default_tokenizer())
