"""Repairing the structure of chat conversations with as few changes as possible.

A conversation is in order when an optional system turn is followed by user and assistant turns in alternation, the
assistant last.  Blank and repeated turns must go, and a turn that stops in mid-sentence costs as much to keep as a
change.  The cheapest way to an orderly conversation is found by iterative-deepening A*: a depth-first search that tries
edits in alphabetical order within a cost bound, raises the bound while nothing is found, and remembers for every
state the cost that has been proved too low.  The first accepted path is the cheapest and, among equals, the first in
the alphabet.

Long conversations are searched in segments, from every state that one can be in before a segment to every state after
it, and the best path to each state is carried on.  So work grows in proportion to the number of turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import WORD, cut_lineage

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3
# The state of a conversation is the role of its last turn so far, "" before the first one.
STATES = ("", "s", "u", "a")
FINAL = ("", "a")
# Turns that one search covers.
SEGMENT = 64
# Most conversations follow one of a few patterns, whose edits are remembered.
CACHED_SEARCHES = 50_000
OUTPUT_ROWS = 10_000
# A turn as the search sees it: ``x`` must be deleted; else its role (``o`` for others), in upper case if truncated.
MUST_GO = "x"


def _due(state: str) -> str:
    """The role whose turn it is."""
    return "a" if state == "u" else "u"


def _moves(turn: str, state: str) -> Iterator[tuple[str, int, str, int]]:
    """Edits in alphabetical order: letter, turns used up, next state, cost.  ``turn`` is "" after the last one."""
    due = _due(state)
    if turn:
        yield DELETE, 1, state, DELETE_COST
    yield INSERT, 0, due, INSERT_COST
    if turn and turn != MUST_GO:
        role, extra = turn.lower(), TRUNCATED_COST if turn.isupper() else 0
        if role == due or (role == "s" and not state):
            yield KEEP, 1, role, extra
        yield REROLE, 1, due, REROLE_COST + extra


@lru_cache(maxsize=CACHED_SEARCHES)
def cheapest_edits(turns: str, start: str = "", goals: tuple[str, ...] = FINAL) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``start`` to one of ``goals``; None if none do."""
    if start and not {start, "u", "a"} & set(goals):  # there is no way back to the beginning
        return None
    rest = [0]
    for turn in reversed(turns):
        rest.append(rest[-1] + (DELETE_COST if turn == MUST_GO else TRUNCATED_COST if turn.isupper() else 0))
    rest.reverse()
    # What the way from a place and state to the goal costs at least; raised whenever a search from there fails.
    least: dict[tuple[int, str], int] = {}

    def search(at: int, state: str, left: int) -> str | None:
        if least.get((at, state), rest[at]) > left:
            return None
        if at == len(turns) and state in goals:
            return ""
        proved = []
        for letter, used, then, cost in _moves(turns[at:at + 1], state):
            found = search(at + used, then, left - cost)
            if found is not None:
                return letter + found
            proved.append(cost + least.get((at + used, then), rest[at + used]))
        least[at, state] = min(proved)
        return None

    bound = rest[0]
    while bound <= DELETE_COST * len(turns) + 3 * INSERT_COST:  # deleting all and starting anew costs no more
        found = search(0, start, bound)
        if found is not None:
            return bound, found
        bound = least[0, start]
    return None


class _Conversation:
    """The best edits so far to every state, and the turns not yet searched."""

    def __init__(self) -> None:
        self.best: dict[str, tuple[int, str]] = {"": (0, "")}
        self.turns = ""

    def _extend(self, turns: str, goals: tuple[str, ...]) -> list[tuple[int, str]]:
        ways = [(cost, edits, cheapest_edits(turns, state, goals)) for state, (cost, edits) in self.best.items()]
        return [(cost + way[0], edits + way[1]) for cost, edits, way in ways if way]

    def add(self, turns: str) -> None:
        self.turns += turns
        at = 0
        while len(self.turns) - at > SEGMENT:
            ways = {goal: self._extend(self.turns[at:at + SEGMENT], (goal,)) for goal in STATES}
            self.best = {goal: min(found) for goal, found in ways.items() if found}
            at += SEGMENT
        self.turns = self.turns[at:]

    def edits(self) -> str:
        return min(self._extend(self.turns, FINAL))[1]


def _edit_rows(conv_id: int | None, turns: str, edits: str) -> Iterator[tuple]:
    row, state = 0, ""
    for place, edit in enumerate(edits):
        due, number = _due(state), None
        turn = "" if edit == INSERT else turns[row]
        cost = next(cost for letter, _, _, cost in _moves(turn, state) if letter == edit)
        if edit != INSERT:
            row += 1
            number = row
        if edit != DELETE:
            state = turn.lower() if edit == KEEP else due
        role = {"u": "user", "a": "assistant"}[due] if edit in (INSERT, REROLE) else None
        yield conv_id, place, edit, number, role, cost


def _search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits of conversations whose turns arrive one after another, in order."""
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("row", pa.int64()),
                        ("new_role", pa.string()), ("cost", pa.int64())])
    turns = ((conv, turn) for batch in batches for conv, turn in
             zip(batch.column("conv_id").to_pylist(), batch.column("turn_code").to_pylist()))
    rows: list[tuple] = []
    for conv, group in groupby(turns, lambda x: x[0]):
        codes, state = [], _Conversation()
        for at, (_, code) in enumerate(group):
            codes.append(code)
            if at % SEGMENT == SEGMENT - 1:
                state.add("".join(codes[-SEGMENT:]))
        state.add("".join(codes[len(codes) - len(codes) % SEGMENT:]))
        for row in _edit_rows(conv, "".join(codes), state.edits()):
            rows.append(row)
            if len(rows) == OUTPUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows = []
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def marked_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, row, turn, role, text, fault, illegal)``: every turn with its place in order and its fault.

    Turns are ordered by ``turn``, nulls first; those of the same number by role and text.  ``fault`` is the first that
    applies: ``blank`` without any character but white space, ``duplicate`` when role and text came before in the
    conversation, ``truncated`` when the last character is no full stop, exclamation or question mark; else null.
    ``illegal`` tells whether the role cannot follow the one before.  Null roles and texts count as one space.  A null
    ``conv_id`` is a conversation like any other; other columns are ignored.
    """
    space = F.lit(" ")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    pair = F.concat(F.lag(F.substring("role", 1, 1)).over(order), F.substring("role", 1, 1))
    numbered = (rows.withColumn("row", F.row_number().over(order).cast("long"))
                .withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False))))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("row")) > 1
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(copy, "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return numbered.withColumn("fault", fault).select("conv_id", "row", "turn", "role", "text", "fault", "illegal")


def conversation_edits(marked: DataFrame) -> DataFrame:
    """``(conv_id, place, edit, row, new_role, cost)``: the cheapest edits of every conversation, in order.

    ``edit`` is ``K`` to keep a turn, ``R`` to give it ``new_role``, ``D`` to delete it or ``I`` to insert one, which has
    no ``row``.  Of a conversation only one letter per turn is held in memory, however long its texts are.
    """
    initial = F.substring("role", 1, 1)
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(code)).otherwise(code))
    # The rows are small but take time, so their tasks must not be merged by size.
    tasks = int(marked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (marked.select("conv_id", "row", code.alias("turn_code")).repartition(tasks, "conv_id")
            .sortWithinPartitions("conv_id", "row")
            .mapInArrow(_search_batches, "conv_id long, place long, edit string, row long, new_role string, cost long"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The marked turns and ``(conv_id, place, edit, cost, role, text)``, the repaired conversations edit by edit.

    Leaving out the rows with edit ``D`` gives the turns of each repaired conversation in order; inserted ones have an
    empty text.  A conversation of which nothing can stay has only deletions.  An empty table gives empty tables.
    """
    marked = cut_lineage(marked_turns(turns))
    edits = conversation_edits(marked).alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("m.conv_id")) & (F.col("e.row") == F.col("m.row"))
    repaired = edits.join(marked.alias("m"), same, "left").select(
        "e.conv_id", "place", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return marked, repaired
