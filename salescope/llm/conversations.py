"""Repair of chats whose turns do not alternate between user and assistant.

A conversation is whole if an optional system turn is followed by pairs of user
and assistant.  The cheapest edits that make it so are found by dynamic
programming over four states: nothing yet, after system, after user, after
assistant.

Conversations may be too long for memory, so turns are streamed in order.  Each
conversation passes twice within one sorted partition: first its turns without
their text, from which the edits are decided, then the full turns, to which they
are applied.  Between Arrow batches only the four states are carried; what was
chosen on the way takes two bytes a turn, in a file beyond a few megabytes.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SPILL_BYTES = 8 << 20
BLOCK_TURNS = 1 << 16  # choices read back at once
OPENING = 64           # characters of a text by which turns with one number are ordered
FAULTS = (None, "blank", "duplicate", "truncated")
COSTS = {"keep": 0, "rerole": 2, "delete": 3, "insert": 2}
UNFINISHED = 1         # for a truncated turn that stays
HOPELESS = 12          # a state this much dearer than the cheapest never catches up

START, SYSTEM, USER, ASSISTANT = range(4)
WHOLE = (START, ASSISTANT)
NEXT = (USER, USER, ASSISTANT, USER)  # by state: what may be inserted or renamed to
SPOKEN = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, **{(state, SPOKEN[to][0]): to for state, to in enumerate(NEXT)}}
LETTERS = {edit[0].upper(): edit for edit in COSTS}

SIGN = r"[^\x20\x09-\x0D]"
ENDED = r"[.!?][\x20\x09-\x0D]*\z"

SCHEMA = "conv_id string, turn string, role string, text string, old_role string, fault string, edit string"
REPORT_SCHEMA = ("conv_id string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")


class Path(NamedTuple):
    """The cheapest edits that lead to a state, as far as later turns need them."""
    cost: int   # above the cheapest state's
    order: int  # among the states' edits in alphabetical order


class Step(NamedTuple):
    """What one turn does to the paths of all states."""
    fault: int
    paths: tuple[tuple[int, Path], ...]
    back: dict[int, tuple[int, str]]  # by state: the state before, and the edits since


def _inserts(state: int, most: int = 3) -> Iterator[tuple[int, str, int]]:
    """States that up to ``most`` inserted turns lead to, with edits and cost."""
    for n in range(most + 1):
        yield state, "I" * n, n * COSTS["insert"]
        state = NEXT[state]


def _step(paths: tuple[tuple[int, Path], ...], initial: str, fault: int) -> Step:
    """Add a turn to the cheapest edits that lead to each state.

    No path's edits begin with all of another's, since each turn adds one letter
    after the inserted ones; so the order of two paths never changes later.
    """
    best: dict[int, tuple] = {}
    for before, (cost, order) in paths:
        for state, inserted, paid in _inserts(before):
            options = [("D", state, COSTS["delete"])]
            if FAULTS[fault] not in ("blank", "duplicate"):
                stays = UNFINISHED if FAULTS[fault] == "truncated" else 0
                options.append(("R", NEXT[state], COSTS["rerole"] + stays))
                if (state, initial) in KEPT:
                    options.append(("K", KEPT[state, initial], stays))
            for letter, after, price in options:
                found = cost + paid + price, order, inserted + letter, before
                best[after] = min(best.get(after, found), found)
    least = min(found[0] for found in best.values())
    ranked = sorted((found[1:3], state) for state, found in best.items() if found[0] <= least + HOPELESS)
    return Step(fault, tuple((state, Path(best[state][0] - least, i)) for i, (_, state) in enumerate(ranked)),
                {state: (best[state][3], best[state][2]) for _, state in ranked})


class Decisions:
    """The steps of one conversation, then the edits of each of its turns.

    As paths are told apart by relative costs only, there are some thousand
    different steps; each is worked out once and written as its number.
    """

    def __init__(self) -> None:
        self.file = tempfile.SpooledTemporaryFile(SPILL_BYTES)
        self.known: list[Step] = []
        self.numbers: dict[tuple, int] = {}
        self.clear()

    def clear(self) -> None:
        self.file.seek(0)
        self.paths: tuple[tuple[int, Path], ...] = ((START, Path(0, 0)),)
        self.steps: list[int] = []
        self.turns = 0
        self.ending: str | None = None

    def add(self, initial: str, fault: int) -> None:
        turn = self.paths, initial if initial in "sua" else "", fault
        if turn not in self.numbers:
            self.numbers[turn] = len(self.known)
            self.known.append(_step(*turn))
        self.steps.append(self.numbers[turn])
        self.paths = self.known[self.steps[-1]].paths
        self.turns += 1
        if len(self.steps) == BLOCK_TURNS:
            self._write(self.steps)
            self.steps = []

    def _write(self, numbers: list[int]) -> None:
        self.file.write(np.array(numbers, np.uint16).tobytes())

    def edits(self) -> Iterator[tuple[str, int]]:
        """Edits and fault of every turn in order; then ``ending`` has the edits
        after the last."""
        self._write(self.steps)
        _, _, self.ending, state = min(
            (cost + paid, order, inserted, before) for before, (cost, order) in self.paths
            for after, inserted, paid in _inserts(before) if after in WHOLE)
        # From the last turn to the first, each block's steps give way to the states reached.
        blocks = range(0, self.turns, BLOCK_TURNS)
        for begin in reversed(blocks):
            numbers = self._read(begin)
            states = np.empty(numbers.size, np.uint16)
            for i in range(numbers.size - 1, -1, -1):
                states[i] = state
                state = self.known[numbers[i]].back[state][0]
            self.file.seek(2 * begin)
            self.file.write((numbers * 4 + states).tobytes())
        for begin in blocks:
            for number, state in zip(*(part.tolist() for part in divmod(self._read(begin), 4))):
                yield self.known[number].back[state][1], self.known[number].fault

    def _read(self, begin: int) -> np.ndarray:
        self.file.seek(2 * begin)
        return np.frombuffer(self.file.read(2 * min(BLOCK_TURNS, self.turns - begin)), np.uint16)


def _inserted(conv_id: str | None, state: int, many: int) -> tuple[list[tuple], int]:
    """Rows for so many inserted turns, and the state after them."""
    rows = []
    for _ in range(many):
        state = NEXT[state]
        rows.append((conv_id, None, SPOKEN[state], "", None, None, "insert"))
    return rows, state


def _repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    decisions, edits, current, left, state = Decisions(), iter(()), object(), 0, START
    for batch in batches:
        rows: list[tuple] = []
        for conv_id, full, turn, role, text, fault in zip(*(batch[name].tolist() for name in batch.columns)):
            if not full:
                if conv_id != current:
                    decisions.clear()
                    current, state = conv_id, START
                decisions.add(role[:1], fault)
                left = decisions.turns
                continue
            if left == decisions.turns:
                edits = decisions.edits()
            letters, fault = next(edits)
            added, state = _inserted(conv_id, state, len(letters) - 1)
            edit, old_role = LETTERS[letters[-1]], role
            if edit == "rerole":
                state = NEXT[state]
                role = SPOKEN[state]
            elif edit == "keep":
                state = KEPT[state, role[:1]]
            rows += [*added, (conv_id, turn, role, text, old_role, FAULTS[fault], edit)]
            left -= 1
            if not left:
                rows += _inserted(conv_id, state, len(decisions.ending))[0]
        yield pd.DataFrame(rows, columns=["conv_id", "turn", "role", "text", "old_role", "fault", "edit"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation in order with their ``edit``: keep,
    rerole, delete or insert (an empty turn).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  Turns are ordered by number, null first; those with the same
    number by role and by text.  ``fault`` is blank, duplicate (role and text came
    before in the conversation; all but the first) or truncated (no full stop,
    exclamation or question mark at the end).  Blank and duplicate turns go.  Of
    equally cheap edits the first in alphabetical order are taken.  ``role`` is
    the new role and ``old_role`` the given one; a null role counts as empty and a
    null text as blank.  Turns without a ``conv_id`` form one conversation.
    """
    full = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")])
    full = full.withColumns({"full": F.lit(True), "opening": F.left("text", F.lit(OPENING)), "digest": F.md5("text"),
                             "again": F.lit(False), "fault": F.lit(0)})
    before = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    brief = (full.withColumns({"full": F.lit(False), "text": F.lit(None).cast("string"), "fault": F.when(
                ~F.col("text").rlike(SIGN), 1).when(~F.col("text").rlike(ENDED), 3).otherwise(0)})
             .withColumn("again", F.row_number().over(before) > 1)
             .withColumn("fault", F.when(F.col("again") & (F.col("fault") != 1), 2).otherwise(F.col("fault"))))
    ordered = brief.unionByName(full).repartition("conv_id").sortWithinPartitions(
        "conv_id", "full", "turn", "role", "opening", "digest", "again")
    return ordered.select(F.col("conv_id").cast("string"), "full", F.col("turn").cast("string"), "role", "text", "fault") \
        .mapInPandas(_repair, SCHEMA).withColumns({name: F.col(name).cast("long") for name in ("conv_id", "turn")})


class _Tally:
    """Figures of one conversation, from its turns in order."""

    def __init__(self, conv_id: str | None) -> None:
        self.conv_id, self.audit, self.text = conv_id, bytearray(), hashlib.sha256()
        self.first = self.last = None
        self.turns = self.illegal = self.cost = self.spoken = 0
        self.role: str | None = None
        self.faults = dict.fromkeys(FAULTS, 0)

    def add(self, turn: int | None, role: str, text: str, old_role: str, fault: str | None, edit: str) -> None:
        self.audit += edit[:1].upper().encode()
        self.cost += COSTS[edit] + (UNFINISHED if fault == "truncated" and edit != "delete" else 0)
        if edit != "delete":
            self.text.update(f"{chr(10) if self.spoken else ''}{role}:{text}".encode())
            self.spoken += 1
        if edit == "insert":
            return
        self.faults[fault] += 1
        self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
        self.role = old_role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *[self.faults[name] for name in FAULTS[1:]], self.illegal, self.cost,
                self.audit.decode(), self.text.hexdigest())


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    tally = None
    names = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]
    for batch in batches:
        rows = []
        for conv_id, turn, *rest in zip(*(batch[name].tolist() for name in batch.columns)):
            if tally is None or tally.conv_id != conv_id:
                rows += [tally.row()] if tally else []
                tally = _Tally(conv_id)
            tally.add(None if turn is None else int(turn), *rest)
        yield pd.DataFrame(rows, columns=names)
    if tally:
        yield pd.DataFrame([tally.row()], columns=names)


def conversation_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, whose result must
    be passed on as it is: whole conversations in order.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring given roles
    that may not follow one another, ``cost`` the edits' costs and one for each
    truncated turn that stays.  ``audit`` has the first letter of every edit, and
    ``repaired_sha256`` is taken over the lines ``role:text`` of what is left.
    """
    return (repaired.withColumns({name: F.col(name).cast("string") for name in ("conv_id", "turn")})
            .mapInPandas(_report, REPORT_SCHEMA).withColumn("conv_id", F.col("conv_id").cast("long")))
