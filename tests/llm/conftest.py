"""Small document tables for the corpus operators; all texts here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame

# Columns that an operator might use for itself must not get in its way.
SCHEMA = "doc_id bigint, text string, lang string, kept string, fingerprint string, n bigint, _clean string"


@pytest.fixture()
def corpus(spark):
    """Make a documents table, with extra columns of clashing names, from {doc_id: text} or pairs."""

    def make(texts, lang: str | None = "en") -> DataFrame:
        pairs = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, text, lang, "x", None, 1, "y") for i, text in pairs], SCHEMA)

    return make


@pytest.fixture()
def odd_texts() -> dict[int, str | None]:
    """Null, empty, blank, very long, repeated and non-ASCII texts, and a broken emoji."""
    return {
        1: None,
        2: "",
        3: " \t\n\x0b\f\r ",
        4: "word " * 60_000,
        5: "Über die Brücke, ça va",
        6: "Über die Brücke, ça va",
        7: "日本語のテキスト 😀‍",
        8: "\x00 nul",
        9: "one",
        10: "ONE",
        11: "!!! ... 123",
    }
