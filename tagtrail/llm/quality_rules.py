"""Quality rules whose cutoffs carry a guarantee: few good documents are rejected.

Every text is measured once (``measure_quality``).  Two fixed rules reject texts that are very
short or repeat themselves.  The other rules each compare one measured share with a cutoff, and
labelled documents choose the cutoffs per stratum (by default per language):

* a rule's candidate cutoffs form a ladder from lenient to strict, and for each step Spark counts
  the good documents that it would reject;
* an exact binomial test gives the number of rejected good documents that still proves, at the
  chosen confidence, that at most ``max_false_rejection`` of the stratum's good documents go.  The
  confidence is divided by the number of strata and of all combinations of cutoffs (Bonferroni),
  so that searching for the best combination does not weaken the guarantee;
* that number is shared out among the rules.  Within its share, each rule takes the cutoff that
  rejects the most labelled bad documents, where a good one lost weighs as much as ten bad ones.

In a stratum with too few labels for any guarantee only the fixed rules hold: what other strata prove
says nothing about its good documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.llm.texts import map_texts, read_documents, saved, without_ids
from tagtrail.sources.tables import table_path

#: Words of a window that counts as repeated when the text has it twice.
WINDOW_WORDS = 8
#: A text with fewer words fails.
MIN_WORDS = 20
#: A text fails when more than this percentage of its words lie in repeated windows.
MAX_REPEAT_PERCENT = 30

SYMBOLS = b"#*$%&|<>"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Bytes that continue a UTF-8 character.
CONTINUATION = bytes(range(0x80, 0xC0))

MEASURES = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_lines": "bigint",
    "n_capitals": "bigint",
}

#: Rejected bad documents that outweigh one rejected good document.
GOOD_WEIGHT = 10

#: Each rule: what it measures, and its cutoffs from lenient to strict.  Larger values are worse.
RULES = {
    "repeats": ("n_repeat_words / greatest(n_words, 1)", (0.28, 0.25, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    "symbols": ("n_symbols / greatest(word_chars, 1)", (0.4, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03)),
    "dup_lines": ("n_dup_lines / greatest(n_lines, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "capitals": ("n_capitals / greatest(word_chars, 1)", (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2)),
    "word_length": ("word_chars / greatest(n_words, 1)", (40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 10.0)),
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words inside windows of eight words that the text holds at least twice, the first included.

    Windows are compared exactly: two equal halves make equal windows, so three rounds of naming
    pairs by number (words, then pairs, then fours) name every window of eight.
    """
    size = len(words) - WINDOW_WORDS + 1
    number = {word: k for k, word in enumerate(set(words))}
    if size < 2 or len(number) == len(words):
        return 0
    names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    width = 1
    while width < WINDOW_WORDS:
        pairs = names[:-width] * (names.max() + 1) + names[width:]
        distinct, names = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    starts = np.bincount(names)[names] > 1
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:size] += starts
    edges[WINDOW_WORDS:] -= starts
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(body: bytes) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text in UTF-8."""
    words = body.split()
    in_words = b"".join(words)
    lines = [line for line in body.split(b"\n") if line.strip()]
    return (
        len(words),
        len(in_words.translate(None, CONTINUATION)),
        len(in_words) - len(in_words.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        len(lines),
        len(in_words) - len(in_words.translate(None, CAPITALS)),
    )


def measure_quality(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """One row per document: doc_id, its stratum and the values of ``MEASURES``.

    A null text has no words; a null stratum is one of its own.
    """
    source = documents.select("doc_id", "text", F.coalesce(F.col(stratum), F.lit("")).alias("stratum"))
    return map_texts(source, lambda: measure_text, MEASURES, keep=("doc_id", "stratum"))


def allowed_rejections(good: int, max_false_rejection: float, error: float) -> int:
    """The most rejected documents among ``good`` that prove a rejection rate below the maximum.

    That is the largest k with P(X <= k) <= error for X binomial with the maximum as its rate, the
    condition for the exact (Clopper-Pearson) upper bound to lie below it; -1 when no k will do.
    """
    total, k = 0.0, 0
    while k <= good:
        total += math.exp(
            math.lgamma(good + 1)
            - math.lgamma(k + 1)
            - math.lgamma(good - k + 1)
            + k * math.log(max_false_rejection)
            + (good - k) * math.log1p(-max_false_rejection)
        )
        if total > error:
            break
        k += 1
    return k - 1


def learn_cutoffs(
    measured: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05
) -> DataFrame:
    """The cutoffs of every stratum with labels.

    Labels are (doc_id, quality), 1 for good and 0 for bad.  One row per stratum: the number of good documents
    and one column per rule, infinite where the labels prove no cutoff.
    """
    labelled = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    counts = [
        F.count_if((F.expr(share) > cutoff) & (F.col("quality") == quality)).alias(f"{rule}_{k}_{quality}")
        for rule, (share, ladder) in RULES.items()
        for k, cutoff in enumerate(ladder)
        for quality in (0, 1)
    ]
    counted = (
        measured.join(labelled, "doc_id")
        .groupBy("stratum")
        .agg(F.count_if(F.col("quality") == 1).alias("good"), *counts)
        .withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    )
    combinations = math.prod(len(ladder) + 1 for _, ladder in RULES.values())

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = []
            for row in batch.to_pylist():
                allowed = allowed_rejections(
                    row["good"], max_false_rejection, error / (row["strata"] * combinations)
                )
                cutoffs = {"stratum": row["stratum"], "good": row["good"]}
                for rule, (_, ladder) in RULES.items():
                    best, cutoffs[rule] = 0, math.inf
                    for k, cutoff in enumerate(ladder):
                        lost, gain = row[f"{rule}_{k}_1"], row[f"{rule}_{k}_0"] - GOOD_WEIGHT * row[f"{rule}_{k}_1"]
                        if 0 <= lost <= allowed // len(RULES) and gain > best:
                            best, cutoffs[rule] = gain, cutoff
                chosen.append(cutoffs)
            if chosen:
                yield pa.RecordBatch.from_pylist(chosen, schema=arrow)

    arrow = pa.schema(
        [("stratum", pa.string()), ("good", pa.int64())]
        + [(rule, pa.float64()) for rule in RULES]
    )
    columns = ", ".join(f"{rule} double" for rule in RULES)
    return counted.mapInArrow(choose, f"stratum string, good bigint, {columns}")


def judge_quality(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """One row per document: doc_id, its measures, ``base_failed`` and ``kept``.

    ``base_failed`` is the verdict of the fixed rules, ``kept`` that of all rules.  In a stratum
    whose labels prove nothing only the fixed rules reject.  Rows that repeat a doc_id are judged one by one.
    """
    measured = saved(measure_quality(documents, stratum), "quality_measures")
    cutoffs = saved(learn_cutoffs(measured, labels, max_false_rejection, error), "quality_cutoffs")
    failed = F.lit(False)
    for rule, (share, _) in RULES.items():
        failed |= F.expr(share) > F.coalesce(F.col(rule), F.lit(math.inf))
    base_failed = F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")
    return (
        measured.join(cutoffs.select("stratum", *RULES), "stratum", "left")
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & ~failed)
        .select("doc_id", *MEASURES, "base_failed", "kept")
    )


def drop_low_quality(documents: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The documents that pass every rule, with their own columns.

    Rows that share a doc_id go together when one of them fails; a row without doc_id stays.
    """
    return without_ids(documents, judge_quality(documents, labels, stratum).where(~F.col("kept")))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``labels`` table of a data folder: doc_id and quality."""
    return spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document of a data folder."""
    return judge_quality(read_documents(spark, data_dir), read_labels(spark, data_dir))
