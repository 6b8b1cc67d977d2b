"""Token ids against a library encoder for the same ranks, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from tagtrail.llm import byte_bpe
from tagtrail.llm.vocabulary import SPLIT_PATTERN, default_rank_file, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_rank_file())


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up_texts(count: int) -> list[str]:
    rng = random.Random(5)
    parts = ["a", "b", "th", "e ", "  ", "é", "\n", "中", "😀", "1", "22", ".", "..", "ß", "\0", "A", "ing", "tion", "'s", "\t"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(count)] + ["a" * 3000, "€" * 500, ""]


def test_ids_match_the_library_and_decode_to_the_text(ranks, library):
    codec = byte_bpe.Codec(ranks)
    for text in made_up_texts(3000):
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        # One token at a time, so that characters are cut in the middle.
        assert "".join(codec.decode(ids[k : k + 1] for k in range(len(ids)))) == text


def test_full_tables_start_anew(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MAX_TRANSITIONS", 50)
    monkeypatch.setattr(byte_bpe, "MAX_PIECES", 20)
    codec = byte_bpe.Codec(ranks)
    for text in made_up_texts(300):
        assert codec.encode(text).tolist() == library.encode_ordinary(text)


def test_documents(corpus, odd_texts, library):
    found = byte_bpe.encode_documents(corpus(odd_texts)).collect()
    assert len(found) == len(odd_texts)
    for row in found:
        text = odd_texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert row.decoded == text


def test_empty_table(corpus):
    assert byte_bpe.digest_tokens(corpus({})).count() == 0
