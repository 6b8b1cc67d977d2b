"""Fingerprints against a plain bit count, and groups against all pairs."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tagtrail.llm import simhash_dedup
from tagtrail.llm.components import component_of


def plain_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs_groups(prints: dict[int, int]) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def near_copies_of(text: str, count: int, rng: np.random.Generator) -> list[str]:
    words = text.split()
    out = []
    for _ in range(count):
        changed = list(words)
        changed[rng.integers(len(words))] = f"w{rng.integers(1000)}"
        out.append(" ".join(changed))
    return out


def test_groups_match_all_pairs(corpus, odd_texts):
    rng = np.random.default_rng(4)
    texts = dict(odd_texts)
    for _ in range(4):
        text = " ".join(f"w{k}" for k in rng.integers(0, 1000, 300))
        texts |= {len(texts) + 100 + k: copy for k, copy in enumerate(near_copies_of(text, 12, rng))}
    prints = {i: plain_simhash(text) for i, text in texts.items()}
    found = {row.doc_id: row for row in simhash_dedup.group_near_copies(corpus(texts)).collect()}
    assert {i: int(row.fingerprint, 16) for i, row in found.items()} == prints
    groups = all_pairs_groups(prints)
    assert {i: row.component_id for i, row in found.items()} == groups
    assert len(set(groups.values())) < len(texts) - 20


def test_trie_join_matches_all_pairs_in_a_dense_cluster():
    rng = np.random.default_rng(9)
    values = np.full(400, 0x0123456789ABCDEF, np.uint64)
    for _ in range(6):
        values ^= np.uint64(1) << rng.integers(0, 60, 400).astype(np.uint64)
    values = np.unique(values)
    labels = simhash_dedup.join_trie(values, 4, 3)
    same_start = (values[:, None] >> np.uint64(60)) == (values >> np.uint64(60))
    close = same_start & (np.bitwise_count(values[:, None] ^ values) <= 3)
    expected = np.arange(len(values))
    while (expected != (smaller := np.array([expected[row].min() for row in close]))).any():
        expected = smaller
    assert (labels == expected).all()


def test_components_of_a_long_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 40)] + [(3, 3)]
    found = component_of(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {tuple(r) for r in found.collect()} == {(k, 100) for k in range(101, 141)} | {(k, 7) for k in range(8, 40)}


def test_drop_keeps_one_of_each_group(corpus):
    documents = corpus({4: "a b c d", 2: "A b  c d", 9: "other words entirely here"})
    kept = simhash_dedup.drop_near_copies(documents)
    assert kept.schema == documents.schema
    assert sorted(row.doc_id for row in kept.collect()) == [2, 9]


def test_empty_table(corpus):
    assert simhash_dedup.group_near_copies(corpus({})).count() == 0


def test_row_without_id_never_names_a_component(corpus):
    documents = corpus([(None, "one two three"), (4, "one two three"), (6, "One  two three"), (None, "all alone here")])
    found = {(row.doc_id, row.component_id) for row in simhash_dedup.group_near_copies(documents).collect()}
    assert found == {(None, 4), (4, 4), (6, 4), (None, None)}
    assert sorted(row.doc_id or 0 for row in simhash_dedup.drop_near_copies(documents).collect()) == [0, 0, 4]


def test_row_without_id_links_the_near_copies_on_both_sides(corpus, monkeypatch):
    # Made-up fingerprints: the outer two differ in four bits, each in two from the middle one.
    prints = {"left": 0b0011, "middle": 0, "right": 0b1100, "far": 2**40 - 1}
    monkeypatch.setattr(
        simhash_dedup,
        "fingerprint_texts",
        lambda documents, _: documents.select("doc_id", F.create_map(*(F.lit(x) for p in prints.items() for x in p))[F.col("text")].cast("bigint").alias("fingerprint")),
    )
    documents = corpus([(7, "left"), (None, "middle"), (5, "right"), (1, "far")])
    found = {(row.doc_id, row.component_id) for row in simhash_dedup.group_near_copies(documents).collect()}
    assert found == {(7, 5), (None, 5), (5, 5), (1, 1)}
    assert sorted(row.doc_id or 0 for row in simhash_dedup.drop_near_copies(documents).collect()) == [0, 1, 5]


def test_crowded_blocks_are_split_and_keep_their_links(spark, monkeypatch):
    rng = np.random.default_rng(5)
    values = np.full(300, 0xF123456789ABCDEF, np.uint64)
    for _ in range(5):
        values ^= np.uint64(1) << rng.integers(0, 40, 300).astype(np.uint64)
    prints = {int(v): int(v) for v in np.unique(values.view(np.int64))}
    trie = simhash_dedup.join_trie

    def bounded(values: np.ndarray, first_bit: int, max_distance: int) -> np.ndarray:
        assert np.unique(values >> np.uint64(64 - first_bit), return_counts=True)[1].max() <= 60
        return trie(values, first_bit, max_distance)

    monkeypatch.setattr(simhash_dedup, "GROUP_FINGERPRINTS", 60)
    monkeypatch.setattr(simhash_dedup, "join_trie", bounded)
    table = spark.createDataFrame([(v,) for v in prints], "fingerprint bigint")
    found = {row.node: row.component for row in component_of(simhash_dedup.link_fingerprints(table)).collect()}
    groups = all_pairs_groups({v: v % 2**64 for v in prints})
    members: dict[int, set[int]] = {}
    for value, label in groups.items():
        members.setdefault(label, set()).add(value)
    assert {v: found.get(v, v) for v in prints} == {v: min(group) for group in members.values() for v in group}
    assert 1 < len(members) < len(prints)
