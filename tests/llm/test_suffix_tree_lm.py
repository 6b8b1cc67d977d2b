"""The word score against a plain count; the tree on held-out text and as a distribution."""

from __future__ import annotations

import collections
import functools
import math
import random
from pathlib import Path

import numpy as np
import pytest

from tagtrail.llm import suffix_tree_lm
from tagtrail.session import work_dir


def plain_scores(texts: dict, training: dict) -> dict:
    def tokens(text):
        return [*(text or "").encode().lower().split(), None]

    counts = collections.Counter(token for text in training.values() for token in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    return {
        i: (
            len(tokens(text)),
            sum(counts[token] > 0 for token in tokens(text)),
            total,
            sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (distinct + 1))) for token in tokens(text)),
        )
        for i, text in texts.items()
    }


@pytest.mark.parametrize("common", [3, 100_000])
def test_word_score_matches_plain_count(corpus, odd_texts, monkeypatch, common):
    monkeypatch.setattr(suffix_tree_lm, "COMMON_WORDS", common)
    training = {i: text for i, text in odd_texts.items() if i % 2}
    found = suffix_tree_lm.score_documents(corpus(odd_texts), corpus(training)).collect()
    expected = plain_scores(odd_texts, training)
    assert {row.doc_id: tuple(row)[1:4] for row in found} == {i: x[:3] for i, x in expected.items()}
    for row in found:
        assert row.base_score == pytest.approx(expected[row.doc_id][3], rel=1e-9)
        assert row.score < 0 and math.isfinite(row.score)


def test_tree_predicts_held_out_text_better_than_shuffled_text(corpus):
    rng = random.Random(6)
    words = ["".join(rng.choices(["ka", "to", "mi", "ren"], k=rng.randint(1, 4))) for _ in range(60)]
    texts = {k: " ".join(rng.choices(words, k=80)) for k in range(200)}
    held_out = " ".join(rng.choices(words, k=80))
    shuffled = " ".join("".join(rng.sample(word, len(word))) for word in held_out.split())
    found = suffix_tree_lm.score_documents(corpus({1: held_out, 2: shuffled}), corpus(texts)).collect()
    score = {row.doc_id: row.score for row in found}
    assert score[1] > 0.6 * score[2]


@pytest.mark.parametrize("common", [0, 3, 100_000])
def test_scores_do_not_depend_on_what_tasks_know(corpus, odd_texts, monkeypatch, common):
    training = {i: text for i, text in odd_texts.items() if i % 2}
    monkeypatch.setattr(suffix_tree_lm, "COMMON_WORDS", common)
    monkeypatch.setattr(suffix_tree_lm, "COMMON_GRAMS", common)
    found = suffix_tree_lm.score_documents(corpus(odd_texts), corpus(training)).collect()
    learned = [(text or "").encode().lower().split() for text in training.values()]
    words = collections.Counter(word for text in learned for word in text)
    seen, ends = sum(words.values()), len(training)
    spell = plain_tree(learned)
    for row in found:
        end, no_end = (math.log10((n + 0.5) / (seen + ends + 1)) for n in (ends, seen))
        expected = end
        text = (odd_texts[row.doc_id] or "").encode().lower().split()
        for word, spelled in zip(text, spell(text)):
            mean = math.log10((10**spelled + words[word] / seen) / 2) if words[word] else spelled - math.log10(2)
            expected += mean + no_end
        assert row.score == pytest.approx(expected, rel=1e-9)


def plain_tree(texts: list[list[bytes]]):
    """The suffix tree by its definition, with a dictionary from context to the bytes that follow."""
    depth = suffix_tree_lm.DEPTH
    following = collections.defaultdict(collections.Counter)
    for words in texts:
        padded = b" " * depth + b"".join(word + b" " for word in words)
        for at in range(depth, len(padded)):
            for size in range(depth + 1):
                following[padded[at - size : at]][padded[at]] += 1

    @functools.cache
    def chance(context: bytes, byte: int) -> float:
        own = following[context]
        total = sum(own.values())
        if not context:
            return (own[byte] + suffix_tree_lm.PRIOR / 256) / (total + suffix_tree_lm.PRIOR)
        p, suffix = chance(context[1:], byte), following[context[1:]]
        before = sum(suffix.values())
        gain = sum(n * math.log(n / total * before / suffix[x]) for x, n in own.items() if n)
        if total < suffix_tree_lm.MIN_COUNT or gain < suffix_tree_lm.MIN_GAIN * sum(n > 0 for n in own.values()):
            return p
        return (own[byte] + suffix_tree_lm.PRIOR * p) / (total + suffix_tree_lm.PRIOR)

    def spell(words: list[bytes]) -> list[float]:
        """The log10 probability of each word after the ones before it."""
        before, spelled = b" " * depth, []
        for word in words:
            padded = before + word + b" "
            spelled.append(sum(math.log10(chance(padded[at - depth : at], padded[at])) for at in range(depth, len(padded))))
            before = padded[-depth:]
        return spelled

    return spell


def test_words_are_predicted_from_the_words_before_them(corpus):
    # Made-up texts in which "xa" is always followed by "one" and "xb" by "two".
    texts = {k: "xa one xb two " * 20 if k % 2 else "xb two xa one " * 20 for k in range(20)}
    found = suffix_tree_lm.score_documents(corpus({1: "xa one xb two", 2: "xa two xb one"}), corpus(texts)).collect()
    rows = {row.doc_id: row for row in found}
    assert rows[1].base_score == pytest.approx(rows[2].base_score)
    assert rows[1].tree_score > rows[2].tree_score + 1
    assert rows[1].score > rows[2].score + 0.3


def test_grams_do_not_depend_on_how_texts_are_cut(corpus, monkeypatch):
    texts = {1: "one two  three", 2: None, 3: "", 4: "Two\nthree", 5: "é"}

    def counts():
        found = {}
        for row in suffix_tree_lm.count_grams(corpus(texts).selectExpr("text", "doc_id <> 4 as learned").coalesce(1)).collect():
            found[row.gram] = row.n
        return found

    whole = counts()
    learned = len("one two three ") + len("é ".encode())
    assert sum(whole.values()) == learned
    assert whole[int.from_bytes(b"      t")] == 0
    monkeypatch.setattr(suffix_tree_lm, "COUNTED_BYTES", 5)
    assert counts() == whole


def test_probabilities_add_up_to_at_most_one(corpus):
    training = corpus({k: f"some words {k} about éa thing ab ba aab" for k in range(50)})
    letters = "abcdefghijklmnopqrstuvwxyz0123456789"
    texts = [a + b for a in ["", *letters] for b in letters] + ["", "some", "words", "about", "thing", "éa", "aab", "some words"]
    found = suffix_tree_lm.score_documents(corpus(dict(enumerate(texts))), training).collect()
    assert 0.1 < sum(10**row.score for row in found) <= 1


def test_rare_language_keeps_its_contexts(corpus):
    # A made-up language in a thousandth of the words; its letters are predicted as well as in a corpus of its own.
    texts = {k: "the other words of this text are all in the same language " * 20 for k in range(100)} | {100: "жуки кужи шуки " * 8}
    found = suffix_tree_lm.score_documents(corpus({1: "жуки", 2: "икуж"}), corpus(texts)).collect()
    score = {row.doc_id: row.tree_score for row in found}
    assert score[1] > score[2] + 3


def test_nothing_to_learn_from(corpus):
    found = suffix_tree_lm.score_documents(corpus({1: "a b"}), corpus({})).first()
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 0, 0)
    assert found.base_score == 0.0 and math.isfinite(found.score)


def test_saved_tables_are_small(spark, corpus):
    # Random letters have the most different strings that a text can have.
    rng = random.Random(3)
    texts = {k: "".join(rng.choices("abcdefgh ", k=2000)) for k in range(100)}

    def saved_bytes():
        return sum(path.stat().st_size for path in Path(work_dir(spark).removeprefix("file:")).rglob("*.parquet"))

    before = saved_bytes()
    documents = corpus(texts)
    assert suffix_tree_lm.score_documents(documents, documents.doc_id % 5 != 1).count() == 100
    assert saved_bytes() - before < 18 * 200_000


@pytest.mark.parametrize("bits", [1, 20])
def test_repeated_grams_are_searched_once(monkeypatch, bits):
    monkeypatch.setattr(suffix_tree_lm, "RECENT_BITS", bits)
    searched = []

    class Contexts:
        def nodes(self, grams):
            searched.append(len(grams))
            return grams

    grams = np.array([7, 5, 7, 9, 6, 5], np.int64)
    table = suffix_tree_lm.GramTable(np.array([5, 6, 7]), np.array([-0.5, -0.6, -0.7]))
    recent = suffix_tree_lm.RecentGrams(table, Contexts())
    for _ in range(3):
        found, lacking = recent.find(grams)
        assert found.tolist() == [-0.7, -0.5, -0.7, 0, -0.6, -0.5]
        assert lacking.tolist() == [3]
    if bits == 20:
        # Only the gram that the table lacks is searched again.
        assert searched == [6, 1, 1]


def test_words_are_counted_in_one_pass(corpus, monkeypatch):
    texts = {1: "one Two two", 2: "two three", 3: None, 4: "ONE four"}
    documents = corpus(texts).selectExpr("text", "doc_id % 2 = 1 or doc_id = 4 as learned").coalesce(1)
    for limit in (500_000, 1):
        monkeypatch.setattr(suffix_tree_lm, "COUNTED_WORDS", limit)
        found = {row.word: row.n for row in suffix_tree_lm.count_words(documents).collect()}
        assert found == {"one": 2, "two": 2, "three": 0, "four": 1}


def test_texts_without_words(corpus):
    documents = corpus({1: None, 2: "", 3: " \n"})
    found = suffix_tree_lm.score_documents(documents, documents.doc_id < 3).collect()
    assert {(row.n_tokens, row.n_known, row.train_tokens) for row in found} == {(1, 1, 2)}
    assert all(math.isfinite(row.score) for row in found)
