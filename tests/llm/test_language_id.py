"""Held-out accuracy on two made-up languages, and the defined results of odd texts."""

from __future__ import annotations

import random

from tagtrail.llm import language_id

SYLLABLES = {"xx": ["ka", "to", "mi", "ren", "sol"], "yy": ["schu", "ber", "gné", "ko", "tz"]}


def made_up_text(lang: str, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


def documents(spark, count: int, seed: int):
    rng = random.Random(seed)
    rows = [(k, made_up_text(lang, rng), lang) for k in range(count) for lang in [rng.choice(["xx", "yy"])]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_held_out_accuracy(spark):
    learned = language_id.learn_languages(documents(spark, 300, 1))
    test = documents(spark, 200, 2)
    found = language_id.predict_languages(test, learned).join(test, "doc_id").collect()
    assert sum(row.lang_pred == row.lang for row in found) >= 198
    assert all(0 <= row.score <= 1 for row in found)


def test_odd_texts(spark, corpus, odd_texts):
    learned = language_id.learn_languages(documents(spark, 100, 1))
    found = {r.doc_id: r.lang_pred for r in language_id.predict_languages(corpus(odd_texts), learned).collect()}
    assert {i for i, lang in found.items() if lang == "und"} == {1, 2, 3, 11}
    assert set(found) == set(odd_texts)


def test_nothing_to_learn_from(corpus):
    learned = language_id.learn_languages(corpus({1: "some text"}, lang=None))
    found = language_id.predict_languages(corpus({1: "some text"}), learned).first()
    assert (found.lang_pred, found.score) == ("und", 0.0)
