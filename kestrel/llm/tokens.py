"""Counting a text's tokens with a finite-state transducer compiled from the tokenizer's vocabulary.

A byte-pair encoding has one property that makes it finite-state: the last token of every prefix follows from the
last tokens of a few shorter prefixes, no further back than the longest piece.  A state holds just these, and each
transition on a character carries the change in the number of tokens.  States are compiled when a text first needs
them.  Pieces never reach from a character over a following space, so every word starts again from the first state,
and a word's total is remembered.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache, reduce

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.common import map_batches
from kestrel.sources.tables import read_table

TOKENIZER_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
CHUNK_CHARS = 1 << 16
# Words and states kept by one process; when full they are compiled anew as needed.
CACHED_WORDS = 500_000
CACHED_STATES = 1_000_000
SPACE_MARK = "▁"


class State:
    """What the next tokens can depend on after some prefix of a word.

    ``tail`` is the longest end of the prefix that a piece starts with; ``last`` and ``behind`` give, for the
    prefixes that end at each place in it, the last token and the number of tokens relative to the whole prefix.
    """

    __slots__ = ("tail", "last", "behind", "next")

    def __init__(self, tail: str, last: tuple[str, ...], behind: tuple[int, ...]):
        self.tail, self.last, self.behind = tail, last, behind
        self.next: dict[str, tuple[State, int]] = {}


class TokenCounter(dict):
    """Number of tokens by word, the word without the space before it."""

    def __init__(self, model: bytes):
        super().__init__()
        lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (lib.is_control, lib.is_unknown, lib.is_unused, lib.is_byte)
        self.scores = {lib.id_to_piece(i): lib.get_score(i) for i in range(lib.get_piece_size())
                       if not any(kind(i) for kind in special)}
        self.starts = {piece[:i] for piece in self.scores for i in range(1, len(piece))}
        self.pairs: dict[tuple[str, str], bool] = {}
        self._reset()

    def _reset(self) -> None:
        self.first = State("", ("",), (0,))
        self.states = {("", ("",), (0,)): self.first}

    def _merged(self, text: str) -> list[str]:
        parts = list(text)
        while True:
            best = max(((self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.scores), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _adjoin(self, a: str, b: str) -> bool:
        """Whether the encoding of ``a + b`` is these two tokens."""
        if (a, b) not in self.pairs:
            self.pairs[a, b] = self._merged(a + b) == ([a, b] if a else [b])
        return self.pairs[a, b]

    def step(self, state: State, char: str) -> tuple[State, int]:
        """The transition on ``char``: the next state and by how much the number of tokens changes."""
        text = state.tail + char
        at = next(i for i in range(len(text))
                  if (i == len(text) - 1 or text[i:] in self.scores) and self._adjoin(state.last[i], text[i:]))
        token = text[at:]
        change = state.behind[at] + (1 if token in self.scores else len(token.encode("utf-8", "surrogatepass")))
        keep = next(i for i in range(len(text) + 1) if text[i:] in self.starts or i == len(text))
        key = (text[keep:], (*state.last, token)[keep:], (*(n - change for n in state.behind), 0)[keep:])
        if len(self.states) > CACHED_STATES:
            self._reset()
        found = self.states.get(key) or self.states.setdefault(key, State(*key))
        state.next[char] = found, change
        return found, change

    def __missing__(self, word: str) -> int:
        state, total = self.first, 0
        for char in SPACE_MARK + word.replace(" ", SPACE_MARK):
            state, change = state.next.get(char) or self.step(state, char)
            total += change
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = total
        return total

    def of_words(self, text: str) -> int:
        """Tokens of a text that is empty or starts with a space."""
        if "  " in text:
            return sum(self[unit[1:]] for unit in re.findall(" +[^ ]*", text))
        return sum(map(self.__getitem__, text.split(" ")[1:]))

    def of_text(self, text: str) -> int:
        """Tokens of a whole text.

        Long texts are taken in chunks.  A chunk's map has the tokens of the words that lie inside it and the open
        words at its ends, whose states depend on the neighbouring chunks; maps of neighbours compose into one.
        """
        if not text:
            return 0
        text = " " + text.replace(SPACE_MARK, " ")
        if len(text) <= CHUNK_CHARS:
            return self.of_words(text)
        maps = (self._chunk(text[i:i + CHUNK_CHARS]) for i in range(0, len(text), CHUNK_CHARS))
        head, inside, tail = reduce(self._compose, maps)
        return self.of_words(head) + inside + self.of_words(tail or "")

    def _chunk(self, text: str) -> tuple[str, int, str | None]:
        head = re.match(" *[^ ]*", text).end()
        word = text.rfind(" ") + 1 or len(text)
        tail = len(text[:word].rstrip(" "))
        if tail <= head:
            return (text, 0, None) if head == len(text) else (text[:head], 0, text[head:])
        return text[:head], self.of_words(text[head:tail]), text[tail:]

    def _compose(self, a: tuple[str, int, str | None], b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
        if a[2] is None:
            return self._joined(a[0] + b[0], b)
        if b[2] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.of_words(a[2] + b[0]) + b[1], b[2]

    @staticmethod
    def _joined(head: str, b: tuple[str, int, str | None]) -> tuple[str, int, str | None]:
        return head, b[1], b[2]


@lru_cache(maxsize=1)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` per row.

    The numbers are those of the tokenizer's own encoding without begin or end tokens.  A null or empty text has no
    bytes and no tokens.  Repeated rows give repeated results, an empty table none; other columns are ignored.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def work(batch: pa.RecordBatch) -> dict:
        counter = _counter(model)
        return {"doc_id": batch.column(0), "n_bytes": batch.column(2),
                "n_tokens": pa.array([counter.of_text(t.as_py() or "") for t in batch.column(1)], pa.int64())}

    size = F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")
    return (map_batches(docs.select(F.col(id_col).cast("long"), text_col, size), work,
                        "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of the whole documents table."""
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
