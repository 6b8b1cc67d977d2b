"""Secrets in texts: fixed patterns, and a convolutional network for what the patterns miss.

The patterns find assignments to password-like names, access key ids and long hexadecimal strings.
Every other token of ``MIN_CANDIDATE`` characters or more is a candidate; the network reads it with the
text around it and adds those that look like secrets.

The patterns' findings are its labelled secrets.  Keys come in more lengths and alphabets than one corpus
shows, so each finding also stands for some random keys, in its own place and in ordinary text.  The
counter-examples are tokens known to be harmless: long words and numbers of the same texts, and titles,
paths, names and numbers put together from their words.  What the patterns merely miss is no
counter-example, since it may be a secret.

Every finding of the corpus is learned from.  The examples are dealt to as many tasks as their number needs,
and the tasks' networks are averaged.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.secret_model import AFTER, BEFORE, SecretModel, is_held_out, place, train_on_table, window
from tagtrail.llm.texts import map_texts, read_documents, saved

ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What keys, and also titles, paths and numbers, are made of.
MIN_CANDIDATE = 12
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_CANDIDATE},}}")

#: One of these is in every text with an assignment; looking for them is much faster than the pattern.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Long candidates that are no secrets: words in one case or with a capital, and numbers.
HARMLESS = re.compile(r"[A-Za-z]?[a-z]+|[A-Z]+|[0-9/_=+-]+")
WORD = re.compile(r"(?<![^\s(\"'])[A-Za-z]?[a-z]+(?![^\s.,;:!?)\"'])")
#: Ordinary words taken from each text with a finding, evenly spread.
WORDS_OF_TEXT = 8

#: How keys are written, and their lengths in training; short ones are harder to tell and come more often.
ALPHABETS = (
    "0123456789abcdef",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "-_",
)
LENGTHS = [*range(MIN_CANDIDATE, 24), *range(MIN_CANDIDATE, 65)]
#: Windows of the corpus that one task learns from, on average.
TASK_WINDOWS = 20_000
#: Random keys that a task's findings stand for together, and as many harmless tokens made of words.
MADE_EXAMPLES = 6_000

KINDS = ("assign", "access", "hex", "model")
REPLACEMENT = "[secret]"

#: What a text with findings gives to learn from.
WINDOWS = ("secrets", "harmless", "words")

Span = tuple[int, int, int]  # start, place in KINDS, end


def long_tokens(text: str) -> list[tuple[int, int]]:
    """Where the text has tokens that are long enough for a candidate."""
    found, at = [], 0
    for word in text.split():
        if len(word) >= MIN_CANDIDATE:
            at = text.index(word, at)
            found += [(at + m.start(), at + m.end()) for m in CANDIDATE.finditer(word)]
            at += len(word)
    return found


def pattern_spans(text: str, tokens: list[tuple[int, int]]) -> list[Span]:
    """What the fixed patterns find, by start and then kind; ``tokens`` are the text's long tokens."""
    spans = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    for start, end in tokens:
        if end - start >= 24:
            spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text, start, end)]
    return sorted(spans)


def candidate_spans(tokens: list[tuple[int, int]], known: list[Span]) -> list[tuple[int, int]]:
    """The long tokens that no known span touches."""
    return [(a, b) for a, b in tokens if not any(start < b and a < end for start, _, end in known)]


def all_spans(text: str, model: SecretModel | None) -> list[Span]:
    """The patterns' findings and the candidates that the model takes for secrets."""
    tokens = long_tokens(text)
    spans = pattern_spans(text, tokens)
    candidates = candidate_spans(tokens, spans) if model else []
    chances = model.probabilities([window(text, a, b) for a, b in candidates]) if candidates else []
    return sorted(spans + [(a, 3, b) for (a, b), p in zip(candidates, chances) if p >= model.threshold])


def _examples_of(body: bytes) -> tuple[list[str], list[str], list[str]]:
    """The windows of a text's findings, and of its harmless long tokens and some words if it has findings."""
    text = body.decode()
    tokens = long_tokens(text)
    spans = pattern_spans(text, tokens)
    if not spans:
        return [], [], []
    secrets = []
    for start, kind, end in spans:
        if kind == 0:  # what is assigned is the secret, the name its context
            start = ASSIGN.match(text, start).start(1)
        secrets.append(window(text, start, end))
    harmless = [window(text, a, b) for a, b in candidate_spans(tokens, spans) if HARMLESS.fullmatch(text, a, b)]
    words = [window(text, *m.span()) for m in WORD.finditer(text)]
    return secrets, harmless, words[:: len(words) // WORDS_OF_TEXT + 1]


def random_key(rng: random.Random) -> str:
    """A key in one of the usual alphabets."""
    return "".join(rng.choices(rng.choice(ALPHABETS), k=rng.choice(LENGTHS)))


def harmless_token(words: list[str], rng: random.Random) -> str:
    """A title, path or name made of words, with or without a number at its end, or a number in groups."""
    joint, length, token = rng.choice(["-", "_", "/", ""]), rng.choice(LENGTHS), ""
    if rng.random() < 0.3:
        groups = ["".join(rng.choices(string.digits, k=rng.randint(2, 8))) for _ in range(rng.randint(2, 6))]
        return joint.join(groups).ljust(MIN_CANDIDATE, "0")
    style = rng.choice([str.lower, str.lower, str.capitalize, str.upper]) if joint else str.capitalize
    while len(token) < length:
        token += (joint if token else "") + style(rng.choice(words))
    return token + rng.choice(["", joint + str(rng.randrange(10 ** rng.randint(1, 5))), joint + str(rng.randint(1950, 2050))])


def put_into(shown: str, token: str, rng: random.Random) -> str:
    """Another token in the place of a window's own; half of the time near the start or end of its text."""
    before, after = shown[:BEFORE], shown[-AFTER:]
    if rng.random() < 0.5:
        before, after = before[rng.randint(0, BEFORE) :], after[: rng.randint(0, AFTER)]
    return place(before, token, after)


def _with_made_examples(key: tuple, windows: pd.DataFrame) -> pd.DataFrame:
    """A part's labelled windows: its own, and random keys and harmless tokens put into them."""
    rng = random.Random(7 + int(key[0]))
    secrets, harmless, places = (sorted(windows["shown"][windows["kind"] == kind]) for kind in WINDOWS)
    if places:
        words = [shown[BEFORE:-AFTER].rstrip("\0") for shown in places]
        contexts = secrets + places * (3 * len(secrets) // len(places) + 1)
        for _ in range(MADE_EXAMPLES):
            secrets.append(put_into(rng.choice(contexts), random_key(rng), rng))
            harmless.append(put_into(rng.choice(places), harmless_token(words, rng), rng))
    shown = secrets + harmless
    return pd.DataFrame(
        {
            "part": key[0],
            "shown": shown,
            "secret": [True] * len(secrets) + [False] * len(harmless),
            "held_out": [is_held_out(window) for window in shown],
        }
    )


def labelled_examples(documents: DataFrame) -> DataFrame | None:
    """What the network learns from: (part, shown, secret, held_out); None without findings or words.

    Has every finding of the patterns and every harmless token in the same texts.  Repeated windows count once.
    """

    def build() -> Callable[[bytes], tuple]:
        return _examples_of

    found = map_texts(documents, build, dict.fromkeys(WINDOWS, "array<string>")).where("size(secrets) > 0")
    by_kind = F.explode(F.create_map(*(x for kind in WINDOWS for x in (F.lit(kind), F.col(kind))))).alias("kind", "all")
    windows = saved(found.select(by_kind).select("kind", F.explode("all").alias("shown")).distinct(), "secret_windows")
    counts = {row.kind: row["count"] for row in windows.groupBy("kind").count().collect()}
    if not counts.get("secrets") or not counts.get("words"):
        return None
    part = F.pmod(F.xxhash64("shown"), F.lit(math.ceil(sum(counts.values()) / TASK_WINDOWS)))
    made = windows.groupBy(part.alias("part")).applyInPandas(
        _with_made_examples, "part bigint, shown string, secret boolean, held_out boolean"
    )
    return saved(made, "secret_examples")


def learn_secrets(documents: DataFrame, min_recall: float = 0.98) -> SecretModel | None:
    """Train the network on all findings of the patterns; None when there are too few examples."""
    examples = labelled_examples(documents)
    return None if examples is None else train_on_table(examples, min_recall)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """One row per document: doc_id, findings per pattern, a digest of those and all spans.

    Spans read kind:start:end in code points, the end exclusive, ordered by start and then kind.  A
    null text has none, and repeated rows are each reported.  Without a model only the patterns find secrets.
    """

    def build() -> Callable[[bytes], tuple]:
        def measure(body: bytes) -> tuple:
            spans = all_spans(body.decode(), model)
            base = [span for span in spans if span[1] < 3]
            counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
            return *counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)

        return measure

    columns = {"n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string"}
    return map_texts(documents, build, columns)


def redact_secrets(documents: DataFrame, model: SecretModel | None) -> DataFrame:
    """The documents with every finding replaced by ``[secret]``; overlapping ones become one.

    All other columns stay, and ``n_chars``, where there is one, is counted anew for changed texts.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        def clean(text: str | None) -> str | None:
            if text is None:
                return None
            spans, parts, at = all_spans(text, model), [], 0
            for start, _, end in spans:
                if start >= at:
                    parts += [text[at:start], REPLACEMENT]
                at = max(at, end)
            return "".join([*parts, text[at:]]) if spans else text

        return texts.map(clean)

    clean = documents.select(F.struct("*").alias("old"), redact("text").alias("text"))
    columns = {name: F.col(f"old.`{name}`") for name in documents.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        same = F.col("text").eqNullSafe(F.col("old.text"))
        kind = documents.schema["n_chars"].dataType
        columns["n_chars"] = F.when(same, columns["n_chars"]).otherwise(F.char_length("text").cast(kind))
    return clean.select(*(column.alias(name) for name, column in columns.items()))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document of a data folder."""
    documents = read_documents(spark, data_dir)
    return find_secrets(documents, learn_secrets(documents))
