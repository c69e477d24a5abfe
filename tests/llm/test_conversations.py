"""Conversation repair against an exhaustive search, and on odd rows.  All chat turns here are made up for the tests."""

from __future__ import annotations

import heapq
import itertools
import random
import re

import pytest

from kestrel.llm import conversations as C

ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool"}


def best_by_cost(turns: str) -> tuple[int, str]:
    """Cheapest edits, first in the alphabet, by trying all edit strings in order of cost."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", at, roles + role))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(queue, (cost + 4, edits + "D", at + 1, roles))
            if turn != C.MUST_GO:
                extra = 3 if turn.isupper() else 0
                heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 3 + extra, edits + "R", at + 1, roles + role))


def test_finds_the_cheapest_and_first_edits():
    short = ["".join(turns) for n in range(4) for turns in itertools.product("suoxUA", repeat=n)]
    draw = random.Random(1)
    longer = ["".join(draw.choices("sua" * 3 + "oxSUA", k=draw.randint(4, 7))) for _ in range(150)]
    for turns in short + longer:
        assert C.cheapest_edits(turns) == best_by_cost(turns), turns


def test_segments_give_the_same_edits(monkeypatch):
    draw = random.Random(2)
    for _ in range(60):
        turns = "".join(draw.choices("ua" * 6 + "soxSUA", k=30))
        whole = C.cheapest_edits(turns)
        with monkeypatch.context() as patch:
            patch.setattr(C, "SEGMENT", 7)
            parts = C._Conversation()
            for at in range(0, len(turns), 5):
                parts.add(turns[at:at + 5])
            assert min(parts._extend(parts.turns, C.FINAL)) == whole


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "system", "Be brief.", 1), (1, 1, "user", "Hi!", 1), (1, 2, "assistant", "Hello.", 1),
        (2, 0, "user", "One?", 1), (2, 0, "user", "One?", 1), (2, 1, "assistant", " \n", 1), (2, 2, "assistant", "Yes. \n", 1),
        (3, None, "user", "cut of", 1), (3, 5, None, None, 1),
        (None, 1, "assistant", "Alone.", 1),
        *[(4, i, ("user", "assistant")[i % 2], f"Turn {i}.", 1) for i in range(300)],
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, row int")
    marked, edits = C.repair_conversations(turns)
    return marked.collect(), sorted(edits.collect(), key=lambda r: (r.conv_id or 0, r.place))


def test_marks_faults(repaired):
    faults = {(r.conv_id, r.row): r.fault for r in repaired[0] if r.conv_id != 4}
    assert faults == {(1, 1): None, (1, 2): None, (1, 3): None, (2, 1): None, (2, 2): "duplicate", (2, 3): "blank",
                      (2, 4): None, (3, 1): "truncated", (3, 2): "blank", (None, 1): None}


def test_repairs_whole_conversations(repaired):
    turns: dict = {}
    audit: dict = {}
    for r in repaired[1]:
        audit[r.conv_id] = audit.get(r.conv_id, "") + r.edit
        if r.edit != "D":
            turns.setdefault(r.conv_id, []).append((r.role, r.text))
    assert audit[2] == "KDDK" and turns[2] == [("user", "One?"), ("assistant", "Yes. \n")]
    assert audit[None] == "IK" and turns[None] == [("user", ""), ("assistant", "Alone.")]
    assert audit[3] == "DD" and 3 not in turns
    assert audit[4] == "K" * 300 and turns[4][299] == ("assistant", "Turn 299.")


def test_no_conversations(spark):
    marked, edits = C.repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert marked.count() == edits.count() == 0
