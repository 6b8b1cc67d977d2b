"""Removed bytes against a table of every window of every text."""

from __future__ import annotations

import random

import pytest

from tagtrail.llm import substring_dedup


def plain_removal(texts: list[tuple], length: int) -> dict:
    places: dict[bytes, list[tuple]] = {}
    data = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    for row, (_, body) in enumerate(data):
        for k in range(len(body) - length + 1):
            places.setdefault(body[k : k + length], []).append((row, k))
    covered = [bytearray(len(body)) for _, body in data]
    for found in places.values():
        if len(found) > 1:
            for row, k in found:
                covered[row][k : k + length] = b"\1" * length
    return {
        doc_id: (len(body), bytes(b for b, gone in zip(body, marks) if not gone))
        for (doc_id, body), marks in zip(data, covered)
    }


def result_of(documents, length: int) -> dict:
    found = substring_dedup.remove_repeated_passages(documents, length).collect()
    for row in found:
        assert sum(s.end - s.start for s in row.spans) == row.n_bytes - len(row.kept)
    return {row.doc_id: (row.n_bytes, bytes(row.kept)) for row in found}


@pytest.mark.parametrize(("length", "in_one_task"), [(400, 50_000), (60, 50_000), (400, 0), (60, 3)])
def test_matches_table_of_windows(corpus, monkeypatch, length, in_one_task):
    monkeypatch.setattr(substring_dedup, "MIDDLE_TRIGGERS", in_one_task)
    rng = random.Random(length)
    words = ["".join(rng.choice("abcdeé ") for _ in range(5)) for _ in range(2000)]
    passages = [" ".join(rng.choices(words, k=rng.randint(20, 160))) for _ in range(8)]
    texts = []
    for doc_id in range(40):
        parts = []
        for _ in range(rng.randint(1, 4)):
            passage = rng.choice(passages)
            start = rng.randint(0, len(passage) // 2)
            parts += [passage[start : start + rng.randint(50, 900)], " ".join(rng.choices(words, k=rng.randint(0, 40)))]
        texts.append((doc_id, " ".join(parts)))
    assert result_of(corpus(texts), length) == plain_removal(texts, length)


def test_low_entropy_and_border_lengths(corpus):
    texts = [
        (1, "a" * 1000),
        (2, "ab" * 500),
        (3, None),
        (4, ""),
        (5, "b" * 399),
        (6, "c" * 400),
        (7, "d" * 401),
        (8, "\0" * 450),
    ]
    assert result_of(corpus(texts), 400) == plain_removal(texts, 400)


def test_long_text_is_parsed_in_blocks(corpus, monkeypatch):
    rng = random.Random(2)
    passage = "".join(rng.choices("abcdefghij ", k=3000))
    texts = [(k, "".join(rng.choices("abcdefghij ", k=700 + 331 * k)) + passage) for k in range(4)]
    monkeypatch.setattr(substring_dedup, "BLOCK", 1000)
    assert result_of(corpus(texts), 400) == plain_removal(texts, 400)


def test_repeated_rows_are_occurrences(corpus):
    text = "".join(random.Random(1).choices("abcdefghij ", k=500))
    assert result_of(corpus([(1, text), (1, text), (2, "short")]), 400) == {1: (500, b""), 2: (5, b"short")}


def test_empty_table(corpus):
    assert result_of(corpus({}), 400) == {}


def test_row_without_id_keeps_its_text_and_does_not_count(corpus):
    rng = random.Random(3)
    shared, own = ("".join(rng.choices("abcdefghij ", k=500)) for _ in range(2))
    rows = [(None, shared + "x"), (1, "y" + shared), (2, shared + "z"), (3, own), (None, own)]
    found = substring_dedup.remove_repeated_passages(corpus(rows), 400).collect()
    kept = sorted((row.doc_id or 0, bytes(row.kept).decode()) for row in found)
    assert kept == sorted([(0, shared + "x"), (0, own), (1, "y"), (2, "z"), (3, own)])
