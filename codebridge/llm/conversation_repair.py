"""Repairing the structure of conversations at the least cost.

A sound conversation starts with at most one system turn; after it, user and
assistant take turns, and the assistant has the last word. Turns can be kept,
given the other role, deleted or inserted, each at a price in whole numbers.
The edits of a conversation are steps through a lattice whose nodes say how
many turns are dealt with and which role spoke last, so the cheapest repair is
a shortest path.

That path is found by auction (Bertsekas, "An auction algorithm for shortest
paths", 1991). Every node has a price, never above its true distance to the
end. A path grows from its last node along the cheapest arc if the node's price
already covers it; otherwise the price is raised and the path steps back. Once
it reaches the end, the prices along it are exact, and an arc that costs just
the difference of two exact prices lies on a shortest path. Following such arcs
in the order of their letters gives the first of all cheapest repairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from codebridge.llm.staging import stage

SPACES = " \t\n\x0b\f\r"
DELETE, INSERT, KEEP, RENAME = "D", "I", "K", "R"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, RENAME: 1}
TRUNCATED_COST = 5  # of a truncated turn that stays
# Which role may follow the one before: at the start, after system, user and assistant.
FOLLOWING = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
NAMES = {"u": "user", "a": "assistant"}
# Long conversations are priced in stretches from their end, so that no path steps back far.
STRETCH = 16


class Lattice:
    """The repairs of one conversation, given by a letter for each turn.

    The letter is the role's first one, in upper case if the turn is truncated;
    ``o`` or ``O`` for other roles, and ``x`` for a turn that must go.
    """

    def __init__(self, turns: str):
        self.turns = turns
        self.prices = [[0] * 4 for _ in range(len(turns) + 1)]
        self.exact = [[False] * 4 for _ in range(len(turns) + 1)]
        for state in COMPLETE:
            self.exact[-1][state] = True
        for start in range(len(turns) // STRETCH * STRETCH, -1, -STRETCH):
            end = min(start + STRETCH, len(turns))
            if end < len(turns):  # nothing costs less than what comes after the stretch
                least = min(self.prices[end])
                self.prices[start:end] = [[least] * 4 for _ in range(start, end)]
            for state in range(4):
                self.settle(start, state)

    def arcs(self, at: int, last: int) -> Iterator[tuple[str, int, int, int]]:
        """``edit, cost, next turn, next role`` of every edit possible at a node, in the order of their letters."""
        turn = self.turns[at : at + 1]
        speaker = "a" if last == 2 else "u"
        if turn:
            yield DELETE, COSTS[DELETE], at + 1, last
        yield INSERT, COSTS[INSERT], at, FOLLOWING[last][speaker]
        if turn and turn != "x":
            extra = TRUNCATED_COST * turn.isupper()
            if turn.lower() in FOLLOWING[last]:
                yield KEEP, COSTS[KEEP] + extra, at + 1, FOLLOWING[last][turn.lower()]
            yield RENAME, COSTS[RENAME] + extra, at + 1, FOLLOWING[last][speaker]

    def settle(self, at: int, last: int) -> int:
        """Run the auction from a node until its price is exact."""
        path = [(at, last)]
        while not self.exact[path[-1][0]][path[-1][1]]:
            i, state = path[-1]
            cheapest, *onward = min((cost + self.prices[j][to], j, to) for _, cost, j, to in self.arcs(i, state))
            if self.prices[i][state] < cheapest:
                self.prices[i][state] = cheapest
                if len(path) > 1:
                    path.pop()
            else:
                path.append(tuple(onward))
        for i, state in path:
            self.exact[i][state] = True
        return self.prices[at][last]

    def repair(self) -> tuple[int, str]:
        """The least cost, and the first by letters of the repairs at that cost."""
        i, state, edits = 0, 0, []
        total = self.settle(0, 0)
        while i < len(self.turns) or state not in COMPLETE:
            price = self.prices[i][state]
            edit, i, state = next((e, j, to) for e, cost, j, to in self.arcs(i, state) if cost + self.settle(j, to) == price)
            edits.append(edit)
        return total, "".join(edits)


def repaired_places(turns: str, edits: str) -> list[tuple[int | None, str, str | None]]:
    """``position, edit, new role`` of every turn of the repaired conversation, the new role null if it stays."""
    places, at, last = [], 0, 0
    for edit in edits:
        speaker = "a" if last == 2 else "u"
        if edit != DELETE:
            letter = turns[at].lower() if edit == KEEP else speaker
            places.append((None if edit == INSERT else at + 1, edit, None if edit == KEEP else NAMES[letter]))
            last = FOLLOWING[last][letter]
        at += edit != INSERT
    return places


def mark_turns(turns: DataFrame) -> DataFrame:
    """Each turn's ``position`` in its conversation, its ``fault`` and the ``letter`` that repairs go by.

    The faults are ``blank``, ``duplicate`` (role and text have come up earlier
    in the conversation) and ``truncated`` (the text doesn't end in ``.``,
    ``!`` or ``?``); the first that fits counts. ``misplaced`` tells whether
    the turn's role may not follow the one before, ``new_turn`` whether its
    turn number is a new one.
    """
    rows = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    # Both windows need no more than the one shuffle by conversation.
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    ending = F.rtrim("text", F.lit(SPACES))
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier))
    fault = (
        F.when(F.coalesce(ending == "", F.lit(True)), "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated")
    )
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    before = F.lag(initial).over(in_order)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return rows.select(
        "conv_id", "turn", "role", "text", F.row_number().over(in_order).alias("position"), fault.alias("fault"),
        (before.isNotNull() & ~F.concat(before, initial).isin("su", "ua", "au")).alias("misplaced"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(in_order))).alias("new_turn"),
        F.when(fault.isin("blank", "duplicate"), "x").when(fault.isNotNull(), F.upper(known)).otherwise(known).alias("letter"),
    )


def _plans(marked: DataFrame) -> DataFrame:
    """One row for each conversation, with its faults, the cheapest repair and the places it leads to."""

    def batches(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple] = {}  # most conversations are of few kinds
        for part in parts:
            for letters in set(part).difference(known):
                cost, edits = Lattice(letters).repair()
                known[letters] = cost, edits, repaired_places(letters, edits)
            yield pd.DataFrame([known[letters] for letters in part], columns=["cost", "edits", "places"])
            known = known if len(known) < 100_000 else {}

    kind = "cost long, edits string, places array<struct<position:int,edit:string,role:string>>"

    def faults(name: str):
        return F.count_if(F.coalesce(F.col("fault") == name, F.lit(False))).alias(name)

    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    letters = F.expr("listagg(letter, '') WITHIN GROUP (ORDER BY position)")
    found = marked.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), faults("blank"), faults("duplicate"), faults("truncated"),
        F.count_if("misplaced").alias("illegal"), letters.alias("letters"),
    )
    return found.withColumn("plan", F.pandas_udf(batches, kind)("letters")).select("*", "plan.*").drop("plan", "letters")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``).

    Gives a report and the repaired turns. The report has a row for each
    conversation: ``conv_id``, the number of missing turn numbers (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` turns, of turns whose role may
    not follow the one before (``illegal``), and the ``cost`` and ``edits`` of
    the repair, one letter each: K keep, R rename, D delete, I insert. The
    repaired turns are ``conv_id, place, edit, role, text``, numbered from 1;
    inserted ones have an empty text.

    Turns are taken by number, those without one first; turns that share a
    number by role and text. A null text is blank. Roles count by their first
    letter; a null or other role can only be renamed or deleted. Turns without
    a conversation are taken as one. Repeated rows are duplicates. A table
    without rows gives two without rows; other columns are ignored.

    Each conversation's order is found in one task, which sorts on disk if it
    must; its repair needs a few dozen bytes for each turn, not the texts.
    """
    marked = stage(mark_turns(turns), "marked-turns")
    plans = stage(_plans(marked), "conversation-repairs")
    places = plans.select(F.col("conv_id").alias("conv"), F.posexplode("places").alias("place", "to"))
    texts = marked.select("conv_id", "position", F.col("role").alias("old_role"), "text")
    from_turn = F.col("conv").eqNullSafe(F.col("conv_id")) & (F.col("to.position") == F.col("position"))
    repaired = places.join(texts, from_turn, "left").select(
        F.col("conv").alias("conv_id"), (F.col("place") + 1).alias("place"), F.col("to.edit").alias("edit"),
        F.coalesce("to.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    return plans.drop("places"), repaired
