"""Copy groups against a dictionary of normalised texts, and the fingerprint codes as a round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from tagtrail.llm import exact_dedup


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected_groups(texts: dict[int, str | None]) -> set[tuple]:
    groups: dict[str, list[int]] = {}
    for doc_id, text in texts.items():
        groups.setdefault(normal(text), []).append(doc_id)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items()
        for i in ids
    }


def test_groups_of_odd_texts(corpus, odd_texts):
    found = exact_dedup.group_exact_copies(corpus(odd_texts)).collect()
    assert {tuple(row) for row in found} == expected_groups(odd_texts)


def test_hot_group_over_many_partitions(corpus):
    texts = {i: "the same  text" if i % 3 else f"text {i // 6}" for i in range(600)}
    found = exact_dedup.group_exact_copies(corpus(texts).repartition(13)).collect()
    assert {tuple(row) for row in found} == expected_groups(texts)


def test_rows_that_repeat_a_doc_id_agree(corpus):
    found = exact_dedup.group_exact_copies(corpus([(1, "a"), (1, "a"), (2, "a")])).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size) for r in found) == [(1, 1, 3), (1, 1, 3), (2, 1, 3)]


def test_drop_keeps_columns_and_smallest_id(corpus):
    documents = corpus({3: "a b", 2: "a  b", 5: "c"})
    kept = exact_dedup.drop_exact_copies(documents)
    assert kept.schema == documents.schema
    assert sorted(row.doc_id for row in kept.collect()) == [2, 5]


def test_empty_table(corpus):
    assert exact_dedup.group_exact_copies(corpus({})).count() == 0


@pytest.mark.parametrize("count", [1, 2, 1000])
@pytest.mark.parametrize("low_bits", [1, 17, 60])
def test_golomb_round_trip(count, low_bits):
    span = 2 ** min(62, low_bits + 10)
    values = np.unique(np.random.default_rng(count).integers(0, span, count, dtype=np.uint64))
    code = exact_dedup.golomb_encode(values, low_bits)
    assert (exact_dedup.golomb_decode(code, len(values), low_bits) == values).all()


def test_row_without_id_is_not_counted_and_stays(corpus):
    documents = corpus([(None, "a b"), (5, "a  b"), (7, "a b"), (None, "alone")])
    found = {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in exact_dedup.group_exact_copies(documents).collect()}
    assert found == {(None, 5, 2, True), (5, 5, 2, True), (7, 5, 2, False), (None, None, 1, True)}
    assert sorted(row.doc_id or 0 for row in exact_dedup.drop_exact_copies(documents).collect()) == [0, 0, 5]
