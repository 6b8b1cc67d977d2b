"""Pattern findings, what the network adds, and redaction.  All credentials here are made up."""

from __future__ import annotations

import random
import re
import string

import numpy as np

from tagtrail.llm import secret_model, secret_scan

KEY = "AKIA" + "Z9" * 8


def made_up_corpus() -> dict[int, str]:
    rng = random.Random(8)
    texts = {}
    for k in range(240):
        secret = "".join(rng.choices("0123456789abcdef", k=rng.randint(20, 40)))
        card = "".join(rng.choices("0123456789", k=16))
        texts[k] = f"some words before password={secret} and more words" if k % 2 else f"the card {card} was used here"
    return texts


def test_patterns(corpus):
    texts = {
        1: f"é PassWord: 'abc_def' x Token=short {KEY} api_key=\"0123456789abcdef01234567\"",
        2: "tokens: nothing1 secret =  abcde",
        3: None,
        4: "AKIA1234 deadbeef",
        5: "ſecret=abcdefgh",
    }
    found = {row.doc_id: row for row in secret_scan.find_secrets(corpus(texts), None).collect()}
    text = texts[1]
    at = text.index(KEY)
    assign = [m.span() for m in re.finditer("PassWord: 'abc_def|api_key=\"0123456789abcdef01234567", text)]
    hexadecimal = text.index("0123456789abcdef")
    assert found[1].spans == (
        f"assign:{assign[0][0]}:{assign[0][1]},access:{at}:{at + len(KEY)},"
        f"assign:{assign[1][0]}:{assign[1][1]},hex:{hexadecimal}:{hexadecimal + 24}"
    )
    assert [found[k].spans for k in (2, 3, 4, 5)] == [""] * 4
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex) == (2, 1, 1)


def test_network_adds_secrets_without_a_name_and_spares_cards(corpus):
    model = secret_scan.learn_secrets(corpus(made_up_corpus()))
    hidden = "some words 9f3a77c01be2d4458aa1 and more"
    card = "the card 4929123412341234 was used here"
    found = {row.doc_id: row for row in secret_scan.find_secrets(corpus({1: hidden, 2: card}), model).collect()}
    assert found[1].spans == "model:11:31" and found[1].n_hex == 0
    assert found[2].spans == ""


WORDS = """annual report results city council meeting winter storm travel guide introduction machine learning history
empire best recipes summer product review update configuration server manager customer account garden music school
river mountain train station market paper kitchen window bridge forest letter picture science doctor weather people
morning evening holiday football theatre library museum village harbour island country language question answer"""


def test_network_tells_random_keys_from_titles_paths_and_numbers(corpus):
    # Made-up keys, none of them in the training texts.
    rng = random.Random(31)
    words = WORDS.split()
    texts = {}
    for k in range(400):
        prose = rng.choices(words[::2], k=30)
        prose[15] = "token=" + "".join(rng.choices("0123456789abcdef", k=20))
        texts[k] = " ".join(prose)
    model = secret_scan.learn_secrets(corpus(texts))

    def marked(token) -> float:
        shown = []
        for _ in range(500):
            before, inside = " ".join(rng.choices(words, k=6)) + " ", token()
            shown.append(secret_model.window(f"{before}{inside} and more", len(before), len(before) + len(inside)))
        return np.mean(model.probabilities(shown) >= model.threshold)

    for length in (12, 16, 20, 32, 40):
        assert marked(lambda: "".join(rng.choices(string.ascii_letters + string.digits, k=length))) >= 0.9
    others = words[1::2]  # words that no training text has
    assert marked(lambda: "-".join(rng.choices(others, k=5)) + f"-{rng.randint(1, 999)}") <= 0.02
    assert marked(lambda: "/" + "/".join(rng.choices(others, k=6)) + f"/{rng.randint(1990, 2030)}") <= 0.02
    assert marked(lambda: "".join(rng.choices(string.digits, k=16))) <= 0.02
    assert marked(lambda: f"{rng.randint(1990, 2030)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}-{rng.randint(1000, 9999)}") <= 0.02


def test_patterns_match_plain_search(corpus):
    # Made-up fragments that form, break and overlap findings when put next to each other.
    rng = random.Random(5)
    parts = ["token", "API_KEY", "passwd", "=", ": ", "'", '"', " ", "\n", "\u00a0", "AKIA", "Z9" * 8, "deadbeef" * 3, "abc", "é", ".", "-", "="]
    texts = {k: "".join(rng.choices(parts, k=40)) for k in range(300)}
    kinds = {
        "assign": r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)""",
        "access": r"(AKIA[A-Z0-9]+)",
        "hex": r"([0-9a-f]+)",
    }
    least = {"assign": 6, "access": 20, "hex": 24}
    for row in secret_scan.find_secrets(corpus(texts), None).collect():
        expected = [
            (m.start(), place, f"{kind}:{m.start()}:{m.end()}")
            for place, (kind, pattern) in enumerate(kinds.items())
            for m in re.finditer(pattern, texts[row.doc_id])
            if len(m.group(1)) >= least[kind]
        ]
        assert row.spans == ",".join(text for *_, text in sorted(expected))


def test_no_documents(corpus):
    assert secret_scan.learn_secrets(corpus({})) is None
    assert secret_scan.find_secrets(corpus({}), None).count() == 0


def test_too_few_examples_give_no_model(corpus):
    assert secret_scan.learn_secrets(corpus({1: "no secret", 2: None})) is None


def test_redaction_keeps_the_rest(spark):
    rows = [(1, f"a {KEY} b", 99, "x"), (2, "clean", 5, "x"), (3, None, None, "x"), (4, "token=0123456789abcdef01234567.", 31, "x")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, _other string")
    clean = secret_scan.redact_secrets(documents, None)
    assert clean.schema == documents.schema
    assert {tuple(row) for row in clean.collect()} == {
        (1, "a [secret] b", 12, "x"),
        (2, "clean", 5, "x"),
        (3, None, None, "x"),
        (4, "[secret]", 8, "x"),
    }


def test_control_characters_and_clashing_columns(corpus):
    # Made-up credentials beside characters that might serve as separators.
    texts = {i: f"note \x01{i} password=abc\x01 password='s3cr3t{i}x' order 4711-0815-{i:04d}-2222 \x00" for i in range(60)}
    documents = corpus(texts)
    model = secret_scan.learn_secrets(documents)
    clean = secret_scan.redact_secrets(documents, model)
    assert clean.schema == documents.schema
    assert all("s3cr3t" not in row.text and row._clean == "y" for row in clean.collect())


def made_up_windows(hard: float) -> tuple[list[str], list[int]]:
    """Two windows per secret, one per card number; a share of the secrets look like card numbers."""
    rng = random.Random(12)
    windows, labels = [], []
    for k in range(600):
        secret = "".join(rng.choices("0123456789" if rng.random() < hard else "abcdef", k=16))
        card = "".join(rng.choices("0123456789", k=16))
        for text, label in ((f"one {secret} ", 1), (f"two {secret} ", 1), (f"one {card} ", 0), (f"two {card[::-1]} ", 0)):
            windows.append(secret_model.window(text, 4, 20))
            labels.append(label)
    return windows, labels


def test_threshold_keeps_recall_when_secrets_are_hard_to_tell():
    windows, labels = made_up_windows(hard=0.2)
    model = secret_model.train(windows, labels)
    chances = model.probabilities([w for w, label in zip(windows, labels) if label])
    assert np.mean(chances >= model.threshold) > 0.95


def test_no_held_out_secret_is_trained_on(monkeypatch):
    windows, labels = made_up_windows(hard=0)
    trained = []
    fit = secret_model._fit_weights
    monkeypatch.setattr(secret_model, "_fit_weights", lambda codes, *rest: trained.append(codes) or fit(codes, *rest))
    secret_model.train(windows, labels, epochs=1)
    seen = {"".join(map(chr, row)) for row in trained[0]}
    sides: dict[str, set[bool]] = {}
    for shown in windows:
        sides.setdefault(shown[secret_model.BEFORE : -secret_model.AFTER], set()).add(shown in seen)
    assert all(len(side) == 1 for side in sides.values())
    assert {True} in sides.values() and {False} in sides.values()


def test_every_finding_is_learned_from(corpus):
    # Made-up passwords, each in a text of its own.
    texts = {k: f"some ordinary words before password=made{k:05d}up and after it" for k in range(2_500)}
    examples = secret_scan.labelled_examples(corpus(texts))
    shown = " ".join(row.shown for row in examples.where("secret").select("shown").distinct().collect())
    assert all(f"made{k:05d}up" in shown for k in texts)


def test_tasks_learn_together(corpus, monkeypatch):
    # Made-up keys; every task sees a part of the findings, and the mean of their networks tells keys from cards.
    monkeypatch.setattr(secret_scan, "TASK_WINDOWS", 100)
    documents = corpus(made_up_corpus())
    assert secret_scan.labelled_examples(documents).select("part").distinct().count() > 2
    model = secret_scan.learn_secrets(documents)
    hidden, card = "some words 9f3a77c01be2d4458aa1 and more", "the card 4929123412341234 was used here"
    chances = model.probabilities([secret_model.window(hidden, 11, 31), secret_model.window(card, 9, 25)])
    assert chances[0] >= model.threshold > chances[1]
