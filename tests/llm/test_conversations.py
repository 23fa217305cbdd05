"""Conversation repair against a search of all edits, on turns made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from codebridge.llm.conversation_repair import Lattice, repair, repaired_places

FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}


def _cheapest(letters: str) -> tuple[int, str]:
    """The least ``(cost, edits)``, from the end, one turn at a time."""
    best = {last: (0, "") if last in ("", "a") else (10**6, "") for last in FOLLOWING}
    for i in range(len(letters), -1, -1):
        turn, after = letters[i : i + 1], best
        if turn:
            best = {last: (10**6, "") for last in FOLLOWING}
        for _ in range(4):  # insertions lead on at the same turn
            for last in FOLLOWING:
                other = "a" if last == "u" else "u"
                options = [best[last], (best[other][0] + 5, "I" + best[other][1])]
                if turn:
                    extra = 5 * turn.isupper()
                    options.append((after[last][0] + 2, "D" + after[last][1]))
                    if turn != "x":
                        options.append((after[other][0] + 1 + extra, "R" + after[other][1]))
                        if turn.lower() in FOLLOWING[last]:
                            options.append((after[turn.lower()][0] + extra, "K" + after[turn.lower()][1]))
                best[last] = min(options)
    return best[""]


def test_auction_finds_the_first_cheapest_repair():
    draw = random.Random(4)
    for _ in range(4000):
        letters = "".join(draw.choices("suaoSUAOx", [2, 6, 6, 1, 1, 1, 1, 1, 1], k=draw.choice([0, 1, 2, 4, 9, 40])))
        assert Lattice(letters).repair() == _cheapest(letters), letters


def test_repaired_conversations_are_sound():
    draw = random.Random(6)
    for _ in range(500):
        letters = "".join(draw.choices("suaoUAx", k=draw.randint(0, 12)))
        places = repaired_places(letters, Lattice(letters).repair()[1])
        roles = "".join((role or letters[position - 1].lower())[0] for position, _, role in places)
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        assert roles != "s"


def test_faults_and_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
        (2, 0, "user", "Why?"), (2, 0, "user", "Why?"), (2, 3, "user", "So."), (2, 4, "assistant", "It has no"),
        (3, None, "assistant", None), (3, 5, None, "Yes. \n"), (3, 9, "assistant", "No."),
        (None, 1, "user", "Lost."), (1 << 60, 1, "tool", " "),
    ]
    table = spark.createDataFrame([(*t, "x", 7) for t in turns], "conv_id long, turn long, role string, text string, position string, cost int")
    report, repaired = repair(table)
    assert Counter(map(tuple, report.collect())) == Counter([
        (1, 0, 0, 0, 0, 0, 0, "KKK"),
        (2, 2, 0, 1, 1, 2, 5, "KDRD"),
        (3, 3, 1, 0, 0, 2, 3, "DRK"),
        (None, 0, 0, 0, 0, 0, 2, "D"),
        (1 << 60, 0, 1, 0, 0, 0, 2, "D"),
    ])
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hi."), (1, 3, "K", "assistant", "Hello!"),
        (2, 1, "K", "user", "Why?"), (2, 2, "R", "assistant", "So."),
        (3, 1, "R", "user", "Yes. \n"), (3, 2, "K", "assistant", "No."),
    ]


def test_inserted_turns_and_no_rows(spark):
    assert repaired_places("u", "KI") == [(1, "K", None), (None, "I", "assistant")]
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert [table.collect() for table in repair(empty)] == [[], []]


def test_long_conversation():
    letters = "".join(random.Random(2).choices("suaUx", k=5000))
    cost, edits = Lattice(letters).repair()
    assert (cost, edits) == _cheapest(letters)


@pytest.mark.parametrize("letters", ["", "s", "x"])
def test_nothing_left(letters):
    assert repaired_places(letters, Lattice(letters).repair()[1]) == []
