"""Repair of conversations with missing, empty, repeated or cut messages, or with roles out of turn.

A sound conversation is an optional system message and then user and assistant messages in turn, ending with the assistant.
The cheapest edits that make one sound are found by dynamic programming. Messages are dealt out by conversation and sorted from the last
turn to the first, and each task walks through them batch by batch. All that it holds is the cheapest cost from each state to the end, and one
small code for each message, which goes to disk if a conversation is very long. Walking back over those codes gives the edits in
reading order. A second walk, in reading order, applies them, so no conversation is ever held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from tempfile import SpooledTemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of edits. A message that is kept or given another role although it is cut short costs ``CUT`` more.
DELETE, REROLE, INSERT, CUT = 3, 2, 2, 1
SPACES = " \t\n\x0b\x0c\r"
#: Bytes of codes that a task holds before they go to disk.
HELD_BYTES = 1 << 24

# States: nothing yet, after the system message, after a user message, after an assistant message.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_SOUND_ENDS = (_START, _ASSISTANT)
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
#: Codes of edits, in the order in which ties are settled; the last is a system message that is kept.
_EDITS = "DIKRS"
_REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _kept(state: int, initial: str) -> int | None:
    """The state after keeping a message whose role starts with ``initial``, or None if it has no place there."""
    if state == _START and initial == "s":
        return _SYSTEM
    return _NEXT[state] if initial and initial == _ROLES[_NEXT[state]][0] else None


def _with_inserts(found: list[tuple[int, str]]) -> list[tuple[int, str]]:
    for _ in range(3):
        found = [min(own, (INSERT + found[_NEXT[state]][0], "I")) for state, own in enumerate(found)]
    return found


@cache
def _before(costs: tuple[int, ...], initial: str, dropped: bool, cut: bool) -> tuple[tuple[int, ...], int]:
    """Cheapest costs to the end from each state before a message, given those after it, and the code of the best edits."""
    found = []
    for state in range(4):
        options = [(DELETE + costs[state], "D")]
        if not dropped:
            options.append((REROLE + cut * CUT + costs[_NEXT[state]], "R"))
            after = _kept(state, initial)
            if after is not None:
                options.append((cut * CUT + costs[after], "K"))
        found.append(min(options))
    found = _with_inserts(found)
    letters = ["S" if letter == "K" and _kept(state, initial) == _SYSTEM else letter for state, (_, letter) in enumerate(found)]
    return tuple(cost for cost, _ in found), sum(_EDITS.index(letter) << 3 * state for state, letter in enumerate(letters))


_AT_END = tuple(cost for cost, _ in _with_inserts([(0, "") if state in _SOUND_ENDS else (1 << 30, "") for state in range(4)]))


def _edits(codes: SpooledTemporaryFile) -> Iterator[str]:
    """The edits in reading order; codes were written from the last message to the first."""
    state, end = _START, codes.tell()
    while end:
        size = min(end, 1 << 16)
        end -= size
        codes.seek(end)
        block = memoryview(codes.read(size)).cast("H")
        for code in reversed(block):
            while (letter := _EDITS[code >> 3 * state & 7]) == "I":
                yield "I"
                state = _NEXT[state]
            yield "K" if letter == "S" else letter
            if letter != "D":
                state = _SYSTEM if letter == "S" else _NEXT[state]
    while state not in _SOUND_ENDS:
        yield "I"
        state = _NEXT[state]


class _Walk:
    """One conversation, read from its last message to its first."""

    def __init__(self, conversation: int):
        self.conversation = conversation
        self.costs, self.cost = _AT_END, 0
        self.codes = SpooledTemporaryFile(HELD_BYTES)
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.later = None
        self.turns, self.highest, self.turn = 0, None, None

    def add(self, turn: int | None, role: str | None, blank: bool, repeated: bool, cut: bool) -> None:
        if turn is not None and turn != self.turn:
            self.turns += 1
            self.highest = turn if self.highest is None else self.highest
            self.turn = turn
        initial = (role or "")[:1]
        if self.later is not None:
            self.illegal += initial + self.later not in ("su", "ua", "au")
        self.later = initial
        self.blank += blank
        self.duplicate += not blank and repeated
        cut = cut and not blank and not repeated
        self.truncated += cut
        costs, code = _before(self.costs, initial, blank or repeated, cut)
        least = min(costs)
        self.costs, self.cost = tuple(c - least for c in costs), self.cost + least
        self.codes.write(code.to_bytes(2, "little"))

    def report(self) -> tuple:
        gaps = self.highest - self.turn + 1 - self.turns if self.turns else 0
        audit = "".join(_edits(self.codes))
        self.codes.close()
        cost = self.cost + self.costs[_START]
        return self.conversation, gaps, self.blank, self.duplicate, self.truncated, self.illegal, cost, audit


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_REPORT_SCHEMA = pa.schema([(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, _REPORT.split(", "))])
_MESSAGES_SCHEMA = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    walk, done = None, []
    for batch in batches:
        for conversation, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if walk is None or walk.conversation != conversation:
                if walk is not None:
                    done.append(walk.report())
                walk = _Walk(conversation)
            walk.add(*row)
        if done:
            yield _batch(done, _REPORT_SCHEMA)
            done = []
    if walk is not None:
        yield _batch([walk.report()], _REPORT_SCHEMA)


def _readable(rows: DataFrame) -> DataFrame:
    """The columns that matter, with a digest that orders different messages of one turn and role."""
    found = rows.select(*(F.col(c).cast(kind).alias(c) for c, kind in (("conv_id", "long"), ("turn", "long"), ("role", "string"), ("text", "string"))))
    return found.filter("conv_id IS NOT NULL").withColumn("digest", F.md5(F.coalesce("text", F.lit("")).cast("binary")))


def plan_repairs(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``rows`` (``conv_id, turn, role, text``).

    Returns ``conv_id``; ``gaps``, the turns missing between the lowest and the highest; how many messages are ``blank``, else a
    ``duplicate`` of an earlier one with the same role and text, else ``truncated``, without ``.``, ``!`` or ``?`` at the end; ``illegal``,
    the neighbours whose roles do not follow each other; ``cost``, and ``audit``, one letter for each edit in reading order: D (delete), I (insert an empty message),
    K (keep) or R (give another role). Of equally cheap repairs the first in alphabetical order counts.

    A null text is blank, and an unknown or null role has no place. Messages without a turn come first; those of one turn are ordered by role and a
    digest of their text. Rows without ``conv_id`` are left out. Other columns are not looked at.
    """
    core = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    facts = _readable(rows).select(
        "conv_id", "turn", "role", "digest", (core == "").alias("blank"), (~F.substring(core, -1, 1).isin(".", "!", "?")).alias("cut"))
    same = "PARTITION BY conv_id, role, digest ORDER BY turn NULLS FIRST"
    facts = facts.repartition("conv_id").withColumn("repeated", F.expr(f"row_number() OVER ({same}) > 1"))
    backwards = [F.desc_nulls_last(c) for c in ("turn", "role", "digest", "repeated")]
    return facts.sortWithinPartitions("conv_id", *backwards).select("conv_id", "turn", "role", "blank", "repeated", "cut").mapInArrow(_plans, _REPORT)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, edits, state, place = None, iter(""), _START, 0
    out = []

    def put(role: str, text: str) -> None:
        nonlocal place
        out.append((conversation, place, role, text))
        place += 1

    def inserted() -> str | None:
        """Add the messages to insert here, and return the edit that follows."""
        nonlocal state
        for letter in edits:
            if letter != "I":
                return letter
            state = _NEXT[state]
            put(_ROLES[state], "")
        return None

    for batch in batches:
        for name, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                inserted()
                conversation, edits, state, place = name, iter(audit), _START, 0
                continue
            letter = inserted()
            if letter == "K":
                state = _kept(state, role[:1])
                put(role, text)
            elif letter == "R":
                state = _NEXT[state]
                put(_ROLES[state], text)
        if out:
            yield _batch(out, _MESSAGES_SCHEMA)
            out.clear()
    inserted()
    if out:
        yield _batch(out, _MESSAGES_SCHEMA)


def repaired_messages(rows: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations in ``rows`` after the repairs that ``plan_repairs`` found: ``conv_id, place`` (from 0), ``role, text``.

    A conversation lies in one partition, in reading order. Those of which nothing is left have no rows.
    """
    messages = _readable(rows).select("conv_id", F.lit(None).cast("string").alias("audit"), "turn", "role", "digest", "text")
    nothing = [F.lit(None).cast(messages.schema[c].dataType).alias(c) for c in ("turn", "role", "digest", "text")]
    both = plans.select("conv_id", "audit", *nothing).union(messages).repartition("conv_id")
    forwards = [F.asc_nulls_first(c) for c in ("turn", "role", "digest")]
    ordered = both.sortWithinPartitions("conv_id", F.isnull("audit"), *forwards)
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_repaired, "conv_id long, place long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    conversation, digest = None, None
    ended = [(None, None, None, None)]
    for name, place, role, text in chain(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches), ended):
        if place in (0, None):
            if digest is not None:
                yield _batch([(conversation, digest.hexdigest())], schema)
            conversation, digest = name, hashlib.sha256()
        if place is not None:
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())


def message_digests(messages: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's lines ``role:text``, from what ``repaired_messages`` returned, in its order."""
    return messages.mapInArrow(_digests, "conv_id long, sha256 string")
