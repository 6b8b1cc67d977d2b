"""Repairs against a search through all short series of edits; all conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby, product

import pytest

from tagtrail.llm import conversation_repair
from tagtrail.llm.conversation_repair import Turn, audit_conversations, repair, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, seen string, said string, first int"


@pytest.fixture()
def chats(spark):
    return lambda rows: spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA)


def faults_of(turns: list[tuple[str, str]]) -> list[str | None]:
    found = []
    for k, (role, text) in enumerate(turns):
        words = text.strip(" \t\n\x0b\f\r")
        if not words:
            found.append("blank")
        elif (role, text) in turns[:k]:
            found.append("duplicate")
        else:
            found.append(None if words[-1] in ".!?" else "truncated")
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, list[str]]:
    """Cost, letters and result of the best repair, by trying every series with up to two insertions in a place."""
    faults = faults_of(turns)
    reached = {("", ""): (0, [])}  # (roles so far, letters) -> cost and lines

    def insert(found):
        for _ in range(2):
            for (roles, letters), (cost, lines) in list(found.items()):
                for name in ("user", "assistant"):
                    found.setdefault((roles + name[0], letters + "I"), (cost + 5, [*lines, name + ":"]))
        return {key: value for key, value in found.items() if re.fullmatch("s?(ua)*u?", key[0])}

    reached = insert(reached)
    for (role, text), fault in zip(turns, faults):
        found = {}
        for (roles, letters), (cost, lines) in reached.items():
            found[roles, letters + "D"] = (cost + 2, lines)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault else 0
                found[roles + (role[:1] or "?"), letters + "K"] = (cost + extra, [*lines, f"{role}:{text}"])
                for name in ("user", "assistant"):
                    if name[0] != role[:1]:
                        found[roles + name[0], letters + "R"] = (cost + 1 + extra, [*lines, f"{name}:{text}"])
        reached = insert(found)
    cost, letters, lines = min(
        (cost, letters, lines) for (roles, letters), (cost, lines) in reached.items() if re.fullmatch("(s?(ua)+)?", roles)
    )
    return cost, letters, lines


def expected(rows: list[tuple]) -> set[tuple]:
    found = set()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or 0, r[2] or " ", r[3] or " "))
    for conv_id, own in groupby(ordered, lambda r: r[0]):
        own = list(own)
        turns = [(role if role is not None else " ", text if text is not None else " ") for _, _, role, text in own]
        faults = faults_of(turns)
        numbers = {turn for _, turn, _, _ in own if turn is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        cost, letters, lines = cheapest(turns)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        counts = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
        found.add((conv_id, gaps, *counts, illegal, cost, letters, digest))
    return found


def made_up(seed: int, count: int, longest: int) -> list[tuple]:
    dice = random.Random(seed)
    texts = ["Hello.", "Yes!", "no end", "", " \n", "Why?", "Good. ", None, "é 😀."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [
        (conv_id, dice.choice([turn, turn, turn + 2, None]), dice.choice(roles), dice.choice(texts))
        for conv_id in [None, *range(count)]
        for turn in range(dice.randrange(1, longest + 1))
    ]


def test_short_conversations_against_all_series_of_edits(chats):
    rows = made_up(1, 60, 5)
    assert {tuple(row) for row in audit_conversations(chats(rows).repartition(5)).collect()} == expected(rows)


def best_by_whole_strings(turns: list[Turn]) -> tuple[int, str]:
    """Cost and letters of the best repair, keeping the whole letters of the best repair per last role."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def insert(found):
        for _ in range(3):
            for last, (cost, letters) in list(found.items()):
                for role in follows[last].replace("s", ""):
                    found[role] = min(found.get(role, (10**9, "")), (cost + 5, letters + "I"))
        return found

    best = insert({"": (0, "")})
    for turn in turns:
        found = {}
        for last, (cost, letters) in best.items():
            options = [(last, cost + 2, "D")]
            if turn.fault not in ("blank", "duplicate"):
                extra = 5 if turn.fault else 0
                own = turn.role[:1].decode()
                options += [(r, cost + extra, "K") for r in follows[last] if r == own]
                options += [(r, cost + extra + 1, "R") for r in follows[last] if r not in (own, "s")]
            for role, total, letter in options:
                found[role] = min(found.get(role, (10**9, "")), (total, letters + letter))
        best = insert(found)
    return min(best[last] for last in ("", "a") if last in best)


@pytest.mark.parametrize("seed", range(20))
def test_long_conversations_and_ties(seed):
    dice = random.Random(seed)
    turns = [
        Turn(k, dice.choice([b"user", b"assistant", b"system"][: 2 + seed % 2]), b"x", dice.choice([None] * 3 + ["truncated", "blank"]))
        for k in range(300)
    ]
    edits = list(repair(turns))
    assert (edits[-1].cost, "".join(edit.letter for edit in edits)) == best_by_whole_strings(turns)


def test_settled_edits_leave_before_the_conversation_ends():
    taken = 0

    def turns():
        nonlocal taken
        for k in range(100_000):
            taken = k
            yield Turn(k, (b"user", b"assistant")[k % 2], b"x", None)

    delays = [taken - edit.turn.number for edit in repair(turns()) if edit.turn]
    assert len(delays) == 100_000 and max(delays) < 2 * conversation_repair.SETTLE_EVERY


def test_repaired_turns(chats):
    rows = [(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 3, "user", "Bye."), (1, 4, "tool", "Bye.")]
    found = repair_conversations(chats(rows)).orderBy("step").collect()
    assert [(r.edit, r.turn, r.role, r.text) for r in found] == [
        ("K", 0, "user", "Hi."),
        ("R", 1, "assistant", "Hello."),
        ("D", 2, None, None),
        ("K", 3, "user", "Bye."),
        ("R", 4, "assistant", "Bye."),
    ]


def test_empty_table(chats):
    assert audit_conversations(chats([])).count() == 0
    assert repair_conversations(chats([])).count() == 0


def test_every_pair_of_roles():
    for roles in product([b"system", b"user", b"assistant", b"tool"], repeat=3):
        turns = [Turn(k, role, b"x", None) for k, role in enumerate(roles)]
        edits = list(repair(turns))
        assert (edits[-1].cost, "".join(edit.letter for edit in edits)) == best_by_whole_strings(turns)
