"""Vector codes against a plain loop over all vectors."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tagtrail.llm import vector_codes

SCHEMA = "vec_id bigint, embedding array<float>, label int, code string, position int, error string"


@pytest.fixture()
def table(spark):
    """A table of vectors, with extra columns of clashing names, from (id, vector, label)."""
    return lambda rows: spark.createDataFrame([(*row, "x", 1, None) for row in rows], SCHEMA)


def expected(rows):
    """The same codes, computed one part at a time with Python's own whole numbers."""
    kept = [(i, [math.floor(4096 * float(np.float32(x))) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    if not kept:
        return []
    width = len(kept[0][1]) // 8

    def part(v, p):
        return v[p * width : (p + 1) * width]

    def nearest(v, entries):
        return min((sum((a - b) ** 2 for a, b in zip(v, e)), k) for k, e in enumerate(entries))

    start = sorted(kept, key=lambda row: (row[0] is None, row[0]))[:16]
    books = [[part(v, p) for _, v, _ in start] for p in range(8)]
    for _ in range(6):
        for p, entries in enumerate(books):
            members = [[] for _ in entries]
            for _, v, _ in kept:
                members[nearest(part(v, p), entries)[1]].append(part(v, p))
            books[p] = [[sum(c) // len(m) for c in zip(*m)] if m else e for m, e in zip(members, entries)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = []
    for i, v, label in kept:
        best = [nearest(part(v, p), books[p]) for p in range(8)]
        found.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
    errors = {}
    for _, _, error, label in found:
        errors[label] = errors.get(label, 0) + error
    return [(i, code, error, errors[label], digest) for i, code, error, label in found]


def rows_of(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_codes_of_clusters_ties_and_unusable_vectors(table):
    random = np.random.default_rng(5)
    rows = [(i * 3, (random.normal(size=16) + i % 5).tolist(), None if i % 7 == 0 else i % 4) for i in range(150)]
    rows += [(1000 + i, [0.5] * 16, 9) for i in range(100)]  # one very common vector
    rows += [(2, None, 1), (5, [None] + [0.0] * 15, 1), (8, [float("nan")] * 16, 1), (11, [float("-inf")] + [1.0] * 15, 2)]
    rows += [(None, [0.25] * 16, None)]
    assert rows_of(vector_codes.compress_vectors(table(rows).repartition(7))) == sorted(expected(rows), key=repr)


def test_members_spread_over_salts_give_the_same_codes(table, monkeypatch):
    monkeypatch.setattr(vector_codes, "OWNED_PARTS", 10)
    random = np.random.default_rng(6)
    rows = [(i, random.normal(size=8).tolist(), 1) for i in range(200)]
    assert rows_of(vector_codes.compress_vectors(table(rows).repartition(5))) == sorted(expected(rows), key=repr)


def test_fewer_vectors_than_entries(table):
    rows = [(4, [0.5] * 8, 1), (2, [0.25] * 8, 1), (2, [0.25] * 8, 2)]
    assert rows_of(vector_codes.compress_vectors(table(rows))) == sorted(expected(rows), key=repr)


def test_empty_table(table):
    assert vector_codes.compress_vectors(table([])).count() == 0
    assert vector_codes.compress_vectors(table([(1, None, 1)])).count() == 0


def test_short_and_huge_vectors_have_codes(table):
    rows = [(1, [1.0] * 16, 1), (2, [1.0] * 3, 1), (3, [], 1), (4, [3e38] * 16, 1), (5, [-3e38] * 16, 1)]
    found = {row.vec_id: row for row in vector_codes.compress_vectors(table(rows)).collect()}
    assert set(found) == {1, 2, 3, 4, 5}
    assert all(row.error >= 0 for row in found.values())


def test_only_parts_that_change_entry_move(table, spark):
    random = np.random.default_rng(7)
    frame = table([(i, random.normal(size=8).tolist(), 1) for i in range(300)])
    vectors = frame.selectExpr("cast(embedding as array<double>) _vector")
    start = np.array([[[-4096], [4096]]] * 8)
    residents = vector_codes._first_assignment(vectors, start, 4096, 1)
    assert vector_codes._movers(residents, [start, start], 1).count() == 0
    moved = vector_codes._movers(residents, [start, start + 1000], 1).collect()
    assert 0 < sum(len(row.members) // 4 for row in moved) < 8 * 300
    assert all(row.entry != row.previous for row in moved)
