"""Components of similar texts against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from tagtrail.llm import minhash_dedup


def shingles(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2)))


def expected(texts: dict[int, str | None], percent: int = 85) -> set[tuple]:
    sets = {i: shingles(text) for i, text in texts.items()}
    component = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and component[b] < component[a]:
                    component[a] = component[b]
                    changed = True
    return {(i, len(sets[i]), component[i], i == component[i]) for i in texts}


def found(frame) -> set[tuple]:
    return {tuple(row) for row in frame.collect()}


def variants(count: int, words: int, edits: int, seed: int) -> list[str]:
    """Versions of one made-up text, each with some words replaced."""
    dice = random.Random(seed)
    base = [f"w{dice.randrange(5000)}" for _ in range(words)]
    made = []
    for _ in range(count):
        version = list(base)
        for _ in range(dice.randrange(edits + 1)):
            version[dice.randrange(words)] = f"x{dice.randrange(10**6)}"
        made.append(" ".join(version))
    return made


def mixed_corpus() -> dict[int, str | None]:
    texts = variants(40, 120, 7, 1) + variants(30, 60, 3, 2) + variants(20, 400, 40, 3) + ["the same few words"] * 15
    random.Random(4).shuffle(texts)
    return {i * 2 + 1: text for i, text in enumerate(texts)}


def test_families_of_edited_texts(corpus):
    texts = mixed_corpus()
    assert found(minhash_dedup.group_similar_texts(corpus(texts).repartition(7))) == expected(texts)


def test_family_cut_into_pieces(corpus, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "PIECE_SETS", 6)
    monkeypatch.setattr(minhash_dedup, "MATRIX_CELLS", 50)
    texts = mixed_corpus()
    assert found(minhash_dedup.group_similar_texts(corpus(texts))) == expected(texts)


def test_odd_texts(corpus, odd_texts):
    assert found(minhash_dedup.group_similar_texts(corpus(odd_texts))) == expected(odd_texts)


def test_similarity_of_exactly_the_limit_links(corpus):
    # 17 of 20 shingles are shared by the first two texts, 16 of 20 by the others.
    words = [f"w{i}" for i in range(40)]
    texts = {1: " ".join(words[:20]), 2: " ".join(words[:19] + ["y", "z"])}
    texts |= {3: " ".join(words[20:]), 4: " ".join(words[20:38] + ["y", "z"])}
    assert found(minhash_dedup.group_similar_texts(corpus(texts))) == expected(texts)


def test_rows_without_or_with_repeated_id(corpus):
    rows = [(None, "a b c d"), (7, "a b  c d"), (5, "A b c d"), (5, "A b c d"), (9, "other"), (None, "alone"), (None, "")]
    result = sorted(minhash_dedup.group_similar_texts(corpus(rows)).collect(), key=repr)
    assert sorted((r.doc_id, r.component_id, r.kept) for r in result if r.doc_id) == [
        (5, 5, True), (5, 5, True), (7, 5, False), (9, 9, True)
    ]
    assert sorted(((r.component_id or 0), r.kept) for r in result if not r.doc_id) == [(0, True), (0, True), (5, True)]


def test_empty_table(corpus):
    assert minhash_dedup.group_similar_texts(corpus({})).count() == 0


@pytest.mark.parametrize("share", [0.5, 0.85])
def test_minima_agree_as_often_as_sets_are_similar(share):
    hasher = minhash_dedup.MinHasher(48)
    dice = np.random.default_rng(9)
    agreed = []
    for _ in range(50):
        pool = dice.integers(0, 2**63, 400, np.uint64)
        both = int(400 * share)
        rest = (400 - both) // 2
        a, b = pool[: both + rest], np.concatenate([pool[:both], pool[both + rest :]])
        agreed.append((hasher.minima(a) == hasher.minima(b)).mean())
    assert abs(np.mean(agreed) - share) < 0.02
