"""Repairing the turn structure of conversations with the cheapest edits.

A sound conversation is empty, or has an optional system message and then pairs of user and
assistant messages.  Spark deals the rows by conversation and sorts them by turn; each task
reads them as a stream and carries the cheapest edits so far from batch to batch.  What led
to them is two bytes a row.  The rows of a long conversation wait in a file of the task
until its end is known, so memory doesn't grow with the conversation.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from contextlib import ExitStack
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F, types as T

#: What each edit costs; a truncated row that stays costs TRUNCATED more.
KEEP, REROLE, INSERT, DELETE, TRUNCATED = 0, 3, 3, 4, 3
WHITE_SPACE = " \t\n\v\f\r"
#: Characters of a conversation that a task holds before it writes them to its file.
HELD = 16 << 20

# States by the last role: none yet, system, user, assistant.  From each, one more user or
# assistant message leads to exactly one other.
_NEXT = {0: 2, 1: 2, 2: 3, 3: 2}
_ROLES = {2: "user", 3: "assistant"}
_INITIALS = {2: "u", 3: "a"}
#: Messages to insert before a conversation may end in this state.
_MISSING = {0: 0, 1: 2, 2: 1, 3: 0}
#: ``_REACH[a][b]``: a path through ``b`` costs at most this much less from there on than one through ``a``.
_REACH = {0: {1: 0, 2: 3, 3: 0}, 1: {2: 3, 3: 6, 0: 10}, 2: {1: 3, 3: 3, 0: 7}, 3: {1: 0, 2: 3, 0: 4}}


@cache
def _advance(front: tuple, initial: str, fault: str | None) -> tuple[tuple, int, tuple]:
    """The cheapest ways to each state after one more row.

    ``front`` has the state and cost of each way so far, in the order of their edits as
    text.  Returned are the new front, whose least cost is 0, what was taken off its costs,
    and for each way its place in the old front and the edits of the row, with the state
    before them.  A row's edits end with the only letter that isn't I, so no way's text
    begins with another's, and their order lasts.
    """
    ways: dict[int, tuple] = {}
    for place, (start, spent) in enumerate(front):
        state = start
        for inserts in range(3):
            cost, before = spent + INSERT * inserts, "I" * inserts
            steps = [(state, DELETE, "D")]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED if fault else 0
                steps.append((_NEXT[state], REROLE + extra, "R"))
                if initial == _INITIALS[_NEXT[state]]:
                    steps.append((_NEXT[state], KEEP + extra, "K"))
                if initial == "s" and state == 0:
                    steps.append((1, KEEP + extra, "K"))
            for to, more, letter in steps:
                way = (cost + more, place, before + letter, start)
                ways[to] = min(ways.get(to, way), way)
            state = _NEXT[state]
    # A way that another one beats wherever the conversation goes is dropped, so fronts are few.
    kept = [to for to in ways if all(ways[to][0] <= ways[o][0] + _REACH[o][to] for o in ways if o != to)]
    kept.sort(key=lambda to: ways[to][1:3])
    least = min(ways[to][0] for to in kept)
    return tuple((to, ways[to][0] - least) for to in kept), least, tuple(ways[to][1:] for to in kept)


class _Steps:
    """Numbers for fronts' transitions and for edits, so that either takes two bytes a row."""

    def __init__(self):
        self.table, self._numbers = [], {}
        self.edits, self._edit_numbers = [], {}

    def take(self, front: tuple, initial: str, fault: str | None) -> tuple[int, tuple]:
        """The number of the transition and the front after it."""
        key = front, initial, fault
        if key not in self._numbers:
            after, _, ways = _advance(*key)
            self._numbers[key] = len(self.table), after
            self.table.append([(place, self._edit(letters, start)) for place, letters, start in ways])
        return self._numbers[key]

    def _edit(self, *edit) -> int:
        if edit not in self._edit_numbers:
            self._edit_numbers[edit] = len(self.edits)
            self.edits.append(edit)
        return self._edit_numbers[edit]


class _Conversation:
    """The rows of one conversation and the way to the cheapest repair of them."""

    def __init__(self, steps: _Steps, held: int):
        self._steps, self._held = steps, held
        self._front, self._rows, self._back, self._size = ((0, 0),), [], array("H"), 0
        self._files, self._open = None, ExitStack()

    def add(self, turn, role: str, text: str, again: bool) -> None:
        end = text.rstrip(WHITE_SPACE)[-1:]
        fault = "blank" if not end else "duplicate" if again else None if end in ".!?" else "truncated"
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        number, self._front = self._steps.take(self._front, initial, fault)
        self._back.append(number)
        self._rows.append((turn, role, text, fault))
        self._size += len(text) + 100
        if self._size > self._held:
            self._spill()

    def _spill(self) -> None:
        if self._files is None:
            self._files = [self._open.enter_context(tempfile.TemporaryFile()) for _ in range(2)]
        pickle.dump(self._rows, self._files[0])
        self._back.tofile(self._files[1])
        self._rows, self._back, self._size = [], array("H"), 0

    def _stored(self) -> Iterator[tuple]:
        if self._files:
            end = self._files[0].tell()
            self._files[0].seek(0)
            while self._files[0].tell() < end:
                yield from pickle.load(self._files[0])
        yield from self._rows

    def edits(self) -> Iterator[tuple]:
        """``edit, fault, turn, given role, role, text`` of every edit, in order."""
        back = self._back
        if self._files:
            back.tofile(self._files[1])
            self._files[1].flush()
            back = np.memmap(self._files[1], np.uint16, "r+")
        place = min(range(len(self._front)), key=lambda k: (self._front[k][1] + INSERT * _MISSING[self._front[k][0]], k))
        state, table = self._front[place][0], self._steps.table
        for k in range(len(back) - 1, -1, -1):
            place, back[k] = table[back[k]][place]
        for (turn, given, text, fault), number in zip(self._stored(), back):
            letters, before = self._steps.edits[number]
            for _ in letters[1:]:
                before = _NEXT[before]
                yield "I", None, None, None, _ROLES[before], ""
            letter = letters[-1]
            yield letter, fault, turn, given, {"K": given, "D": None}.get(letter, _ROLES[_NEXT[before]]), text
        for _ in range(_MISSING[state]):
            state = _NEXT[state]
            yield "I", None, None, None, _ROLES[state], ""
        self._open.close()


def _repaired(batches: Iterator[pa.RecordBatch], held: int) -> Iterator[tuple]:
    """``conversation, its edits`` for rows sorted by conversation and turn."""
    steps, own, present = _Steps(), None, None
    for batch in batches:
        for key, turn, role, text, again in zip(*(column.to_pylist() for column in batch.columns)):
            if present is None or key != own:
                if present:
                    yield own, present.edits()
                own, present = key, _Conversation(steps, held)
            present.add(turn, role, text, again)
    if present:
        yield own, present.edits()


def _batches(batches: Iterator[pa.RecordBatch], columns: dict[str, str], found) -> Iterator[pa.RecordBatch]:
    """Record batches of about four million characters from the rows that ``found`` makes of ``batches``.

    Each row ends with its longest text; columns that the input has keep their type.
    """
    first = next(batches, None)
    if first is None:
        return
    own = {field.name: field.type for field in first.schema}
    schema = pa.schema([(name, own.get(name) if kind == "" else pa.type_for_alias(kind)) for name, kind in columns.items()])
    some, size = [], 0
    for row in chain(found(chain([first], batches)), [None]):
        if row is not None:
            some.append(row)
            size += len(row[-1]) + 100
        if some and (row is None or size > 4 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some, size = [], 0


def _in_order(rows: DataFrame) -> DataFrame:
    """The rows of each conversation in one partition, in order; ``again`` marks repeated messages.

    Rows of one turn are in the order of role and text.  All sorts are Spark's, which spill.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    dealt = rows.select("conv_id", "turn", role, text).repartition("conv_id")
    first = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))) == 1
    return dealt.withColumn("again", ~first).sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "again")


def _schema(rows: DataFrame, columns: dict[str, str]) -> T.StructType:
    """Columns as Spark types; those without a type have the one that they have in ``rows``."""
    kinds = {"int64": T.LongType(), "string": T.StringType()}
    return T.StructType([T.StructField(name, kinds[kind] if kind else rows.schema[name].dataType) for name, kind in columns.items()])


_EDITS = {"conv_id": "", "step": "int64", "edit": "string", "fault": "string", "turn": "", "given_role": "string", "role": "string", "text": "string"}
_REPORT = {"conv_id": "", **dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), "int64"), "repaired_sha256": "string", "audit": "string"}


def repair(conversations: DataFrame, held: int = HELD) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, with the repaired messages.

    Reads ``conv_id, turn, role, text`` and leaves other columns out.  ``edit`` is K (kept),
    R (given the other role), D (deleted) or I (inserted, with an empty text); ``step``
    counts the edits of a conversation.  ``role`` is the repaired one, null for deleted
    rows, and ``given_role`` the row's own.  ``fault`` is the row's first of blank, duplicate
    (its role and text came before) and truncated (no end mark); the first two must go.
    Among repairs of equal cost the one whose edits come first as text is taken.  Null roles
    and texts are empty, null turns come first, rows without a ``conv_id`` are one conversation.
    """

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((key, step, *row) for key, found in _repaired(batches, held) for step, row in enumerate(found))

    return _in_order(conversations).mapInArrow(lambda batches: _batches(batches, _EDITS, edits), _schema(conversations, _EDITS))


def _summary(edits: Iterator[tuple]) -> tuple:
    """What ``reports`` says about one conversation."""
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    audit, digest, cost, illegal, parted = bytearray(), hashlib.sha256(), 0, 0, b""
    before, low, last, turns = None, None, None, 0
    for letter, fault, turn, given, role, text in edits:
        audit += letter.encode()
        cost += {"K": KEEP, "R": REROLE, "I": INSERT, "D": DELETE}[letter]
        if letter != "I":
            if fault:
                counts[fault] += 1
                cost += TRUNCATED if fault == "truncated" and letter != "D" else 0
            if before is not None and before + given[:1] not in ("su", "ua", "au"):
                illegal += 1
            before = given[:1]
            if turn is not None and turn != last:
                low, last, turns = turn if low is None else low, turn, turns + 1
        if letter != "D":
            digest.update(parted + f"{role}:{text}".encode())
            parted = b"\n"
    gaps = last - low + 1 - turns if turns else 0
    return gaps, *counts.values(), illegal, cost, digest.hexdigest(), audit.decode()


def reports(conversations: DataFrame, held: int = HELD) -> DataFrame:
    """One row for each conversation with its faults and the repair that ``repair`` finds.

    ``gaps`` counts the missing turns between the first and the last, ``illegal`` the
    neighbours whose roles can't follow each other, ``cost`` is the repair's, ``audit`` has
    its edits' letters, and ``repaired_sha256`` is the digest of the repaired messages as
    lines of ``role:text``.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((key, *_summary(edits)) for key, edits in _repaired(batches, held))

    return _in_order(conversations).mapInArrow(lambda batches: _batches(batches, _REPORT, report), _schema(conversations, _REPORT))
