"""Repair of conversations whose turns are empty, repeated, cut off or given to the wrong speaker.

A sound conversation is a system turn, if any, followed by pairs of a user's and an assistant's turn.  The repair
is the cheapest series of edits that leads there: keep a turn, give it to the other speaker, delete it or insert an
empty one.  Of equally cheap repairs, the one whose edit letters sort first is taken.

The series is found turn by turn (Viterbi): for each role that the repaired conversation may end with so far, only
the best repair survives.  Survivors are leaves of a tree of edits that counts how many continue each edit.  As soon
as all survivors share their first edits, these are final and leave the tree, so memory holds only what is still
open, however long the conversation is.  Two repairs of equal cost are compared by their whole open parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrail.llm.texts import WHITE_SPACE, saved

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
#: Costs of the edits, and of a truncated turn that stays.
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

#: What the repaired conversation ends with so far: nothing, or a system, user or assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (NOTHING, ASSISTANT)
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
SOUND_PAIRS = {b"su", b"ua", b"au"}

_SPACE = WHITE_SPACE.encode()
#: Turns between two searches for final edits.
SETTLE_EVERY = 16


@dataclass(slots=True)
class Turn:
    """One turn as it stands before the repair."""

    number: int | None
    role: bytes
    text: bytes
    fault: str | None


class Edit:
    """A node of the tree of edits: what was done, to which turn, and how many edits or survivors follow."""

    __slots__ = ("before", "letter", "cost", "turn", "role", "depth", "uses")

    def __init__(self, before: Edit | None, letter: str, cost: int, turn: Turn | None, role: bytes | None):
        self.before, self.letter, self.turn, self.role = before, letter, turn, role
        self.cost = cost + (before.cost if before else 0)
        self.depth = before.depth + 1 if before else 0
        self.uses = 0


def _next_state(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _choices(state: int, turn: Turn) -> Iterator[tuple[int, str, int, bytes | None]]:
    """What may be done with a turn after ``state``: (new state, letter, cost, role of the turn that stays)."""
    yield state, DELETE, COSTS[DELETE], None
    if turn.fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if turn.fault == TRUNCATED else 0
    after = _next_state(state)
    if turn.role[:1] == ROLES[after][:1]:
        yield after, KEEP, COSTS[KEEP] + extra, turn.role
    elif state == NOTHING and turn.role[:1] == b"s":
        yield SYSTEM, KEEP, COSTS[KEEP] + extra, turn.role
    yield after, REROLE, COSTS[REROLE] + extra, ROLES[after]


def _sorts_first(one: Edit, other: Edit) -> bool:
    """Whether the letters that lead to one edit sort before those that lead to the other."""
    mine, others = [], []
    while one is not other:
        if one.depth >= other.depth:
            mine.append(one.letter)
            one = one.before
        else:
            others.append(other.letter)
            other = other.before
    return mine[::-1] < others[::-1]


def _better(one: Edit, other: Edit | None) -> bool:
    return other is None or one.cost < other.cost or (one.cost == other.cost and _sorts_first(one, other))


def _release(edit: Edit | None) -> None:
    # An edit that nothing continues leaves the tree, and so may those before it.
    while edit is not None:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


def _survive(survivors: dict[int, Edit], state: int, edit: Edit) -> bool:
    """Let an edit take its state if it is better than the survivor there."""
    if not _better(edit, survivors.get(state)):
        return False
    edit.uses += 1
    edit.before.uses += 1
    _release(survivors.get(state))
    survivors[state] = edit
    return True


def _insert_turns(survivors: dict[int, Edit]) -> None:
    pending = list(survivors)
    while pending:
        state = pending.pop()
        after = _next_state(state)
        if _survive(survivors, after, Edit(survivors[state], INSERT, COSTS[INSERT], None, ROLES[after])):
            pending.append(after)


def _drop_hopeless(survivors: dict[int, Edit]) -> None:
    """Forget a conversation that has not begun yet once it costs too much.

    Whatever may follow it may also follow an assistant's turn; only a system turn must then be deleted.
    """
    limit = survivors[ASSISTANT].cost
    for state, margin in ((NOTHING, COSTS[DELETE]), (SYSTEM, 0)):
        if state in survivors and survivors[state].cost > limit + margin:
            _release(survivors.pop(state))


def _path(first: Edit, last: Edit) -> list[Edit]:
    found = []
    while last is not first:
        found.append(last)
        last = last.before
    return found[::-1]


def repair(turns: Iterable[Turn]) -> Iterator[Edit]:
    """The edits of the cheapest repair, in order, each as soon as it is final."""
    settled = Edit(None, "", 0, None, None)
    settled.uses = 1
    survivors = {NOTHING: settled}
    _insert_turns(survivors)
    for count, turn in enumerate(turns, 1):
        before, survivors = survivors, {}
        for state, edit in before.items():
            for after, letter, cost, role in _choices(state, turn):
                _survive(survivors, after, Edit(edit, letter, cost, turn, role))
        for edit in before.values():
            _release(edit)
        _insert_turns(survivors)
        _drop_hopeless(survivors)
        if count % SETTLE_EVERY == 0:
            for edit in _path(settled, next(iter(survivors.values()))):
                if settled.uses > 1:
                    break
                yield edit
                edit.before, settled = None, edit
    best = None
    for state in COMPLETE:
        if state in survivors and _better(survivors[state], best):
            best = survivors[state]
    yield from _path(settled, best)


def _ordered(conversations: DataFrame) -> DataFrame:
    """Turns dealt by conversation and in order, with whether an earlier turn says the same."""
    rows = conversations.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        *[F.coalesce(F.col(name), F.lit(" ")).cast("binary").alias(name) for name in ("role", "text")],
    ).withColumn("said", F.sha2(F.concat(F.length("role").cast("string").cast("binary"), F.lit(b" "), "role", "text"), 256))
    # Written first, so that only the repeated turns take part in the join.
    first = saved(
        rows.groupBy(F.col("conv_id").alias("in_conv"), F.col("said").alias("said_first"))
        .agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("turn")).alias("first"))
        .where("times > 1"),
        "repeated_turns",
    )
    same = F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("said_first"))
    return (
        rows.join(first, same, "left")
        .select("conv_id", "turn", "role", "text", F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("seen"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )


def _turns(rows: Iterable[tuple]) -> Iterator[Turn]:
    previous = None
    for _, number, role, text, seen in rows:
        body = text.rstrip(_SPACE)
        if not body:
            fault = BLANK
        elif seen or previous == (number, role, text):
            fault = DUPLICATE
        else:
            fault = None if body[-1:] in (b".", b"!", b"?") else TRUNCATED
        previous = (number, role, text)
        yield Turn(number, role, text, fault)


def _map_conversations(conversations: DataFrame, work: Callable, columns: dict[str, pa.DataType], schema: str) -> DataFrame:
    """Run a function over each conversation's turns, read one at a time; it yields rows without the conv_id."""
    source = _ordered(conversations)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = []

        def read() -> Iterator[tuple]:
            for batch in batches:
                if not ids:
                    ids.append(batch.schema.field("conv_id").type)
                yield from zip(*(column.to_pylist() for column in batch.columns))

        def pack(rows: list[tuple]) -> pa.RecordBatch:
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows), [ids[0], *columns.values()])]
            return pa.RecordBatch.from_arrays(arrays, names=["conv_id", *columns])

        made, size = [], 0
        for conv_id, rows in groupby(read(), itemgetter(0)):
            for row in work(_turns(rows)):
                made.append((conv_id, *row))
                size += sum(len(value) for value in row if isinstance(value, bytes)) + 100
                if size > 2**22:
                    yield pack(made)
                    made, size = [], 0
        if made:
            yield pack(made)

    id_type = conversations.schema["conv_id"].dataType.simpleString()
    return source.mapInArrow(run, f"conv_id {id_type}, {schema}")


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The edits of every conversation in order: conv_id, step, edit, turn, role and text.

    ``edit`` is K (kept), R (given to another speaker), D (deleted) or I (inserted).  ``turn`` is null for inserted
    turns, and ``role`` and ``text`` are what stands in the repaired conversation, null for deleted turns.  Turns are
    taken in order of ``turn`` (nulls first), then of role and text.  A null role or text counts as one space, and
    rows without conv_id form one conversation.  A row that repeats another is a duplicate turn.
    """

    def work(turns: Iterator[Turn]) -> Iterator[tuple]:
        for step, edit in enumerate(repair(turns), 1):
            text = None if edit.role is None else edit.turn.text if edit.turn else b""
            yield step, edit.letter, edit.turn.number if edit.turn else None, edit.role, text

    columns = {"step": pa.int64(), "edit": pa.string(), "turn": pa.int64(), "role": pa.binary(), "text": pa.binary()}
    rows = _map_conversations(conversations, work, columns, "step bigint, edit string, turn bigint, role binary, text binary")
    return rows.withColumn("role", F.col("role").cast("string")).withColumn("text", F.col("text").cast("string"))


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, the edits that repair it and a digest of the result.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by their first fault;
    ``illegal`` counts neighbouring turns whose roles may not follow each other.  ``audit`` holds the letters of all
    edits, ``cost`` what they cost, and ``repaired_sha256`` the SHA-256 of the repaired turns, written as role:text
    on lines of their own.  Odd rows count as in ``repair_conversations``; an empty table gives no rows.
    """

    def work(turns: Iterator[Turn]) -> Iterator[tuple]:
        faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        illegal = numbers = 0
        least = most = role = None

        def counted() -> Iterator[Turn]:
            nonlocal illegal, numbers, least, most, role
            for turn in turns:
                if turn.fault:
                    faults[turn.fault] += 1
                if turn.number is not None and turn.number != most:
                    numbers += 1
                    least = turn.number if least is None else least
                    most = turn.number
                illegal += role is not None and role + turn.role[:1] not in SOUND_PAIRS
                role = turn.role[:1]
                yield turn

        letters, cost, digest, lines = bytearray(), 0, hashlib.sha256(), 0
        for edit in repair(counted()):
            letters += edit.letter.encode()
            cost = edit.cost
            if edit.role is not None:
                digest.update((b"\n" if lines else b"") + edit.role + b":" + (edit.turn.text if edit.turn else b""))
                lines += 1
        gaps = most - least + 1 - numbers if numbers else 0
        yield gaps, *faults.values(), illegal, cost, letters.decode(), digest.hexdigest()

    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    columns = dict.fromkeys(counts, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}
    schema = ", ".join(f"{name} bigint" for name in counts) + ", audit string, repaired_sha256 string"
    return _map_conversations(conversations, work, columns, schema)
