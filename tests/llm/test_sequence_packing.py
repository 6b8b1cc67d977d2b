"""Packings hold every token once, within permitted lengths, and waste little."""

from __future__ import annotations

import numpy as np

from tagtrail.llm import sequence_packing

LENGTHS = (64, 128, 256)


def check_packing(rows, sizes: dict[int, int], lengths=LENGTHS) -> float:
    """Check a packing against the documents' sizes and return the share of sequences that is filled."""
    pieces: dict[int, list] = {}
    sequences: dict[int, list] = {}
    for row in rows:
        pieces.setdefault(row.doc_id, []).append((row.token_start, row.token_end))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.token_end - row.token_start, row.sequence_length))
    assert set(pieces) == {doc_id for doc_id, size in sizes.items() if size}
    for doc_id, found in pieces.items():
        found.sort()
        assert [start for start, _ in found] == [0, *(end for _, end in found[:-1])]
        assert found[-1][1] == sizes[doc_id]
    filled = total = 0
    for found in sequences.values():
        found.sort()
        ends = np.cumsum([size for _, size, _ in found])
        assert [offset for offset, _, _ in found] == [0, *ends[:-1]]
        (length,) = {length for _, _, length in found}
        assert length == min(x for x in lengths if x >= ends[-1])
        filled, total = filled + ends[-1], total + length
    return filled / max(1, total)


def test_every_token_is_packed_once(spark, monkeypatch):
    monkeypatch.setattr(sequence_packing, "SHARD_DOCUMENTS", 700)
    rng = np.random.default_rng(3)
    sizes = {k: int(size) for k, size in enumerate(np.exp(rng.normal(4, 1.2, 2000)))} | {5000: 0, 5001: 256, 5002: 100_001}
    documents = spark.createDataFrame(list(sizes.items()), "doc_id bigint, n_tokens bigint")
    assert check_packing(sequence_packing.pack_lengths(documents, LENGTHS).collect(), sizes) > 0.99


def test_single_piece_takes_the_shortest_sequence():
    bins, offsets, final = sequence_packing.pack_pieces(np.array([65]), LENGTHS)
    assert (bins.tolist(), offsets.tolist(), final.tolist()) == ([0], [0], [128])


def test_odd_texts_and_empty_table(corpus, odd_texts):
    documents = corpus(odd_texts)
    sizes = {row.doc_id: row.n_tokens for row in sequence_packing.count_tokens(documents).collect()}
    assert sizes[1] == sizes[2] == 1
    found = sequence_packing.pack_documents(documents).collect()
    check_packing(found, sizes, sequence_packing.SEQUENCE_LENGTHS)
    assert sequence_packing.pack_documents(corpus({})).count() == 0


def test_row_without_id_is_packed_and_large_ids_stay_exact(spark):
    large = 2**60 + 1
    documents = spark.createDataFrame([(None, 5), (large, 7)], "doc_id bigint, n_tokens bigint")
    found = {(row.doc_id, row.token_end) for row in sequence_packing.pack_lengths(documents, (16,)).collect()}
    assert found == {(None, 5), (large, 7)}
