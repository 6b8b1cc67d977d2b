"""Language identification with one Bloom filter for all languages.

The filter maps an n-gram to a bitmask of the languages it is typical of.  It is bit-sliced: each slot
holds one bit per language, so a single lookup (the slots of an n-gram's hashes, joined by AND) answers
for every language at once.  A text's language is the one whose bit is set for most of its n-grams,
after the hits that chance alone would give, known from how full each slice is, are taken off.

N-grams are four UTF-8 bytes of lower-cased text in which every run of characters that cannot be part
of a word is one space.  They are counted over all documents to learn from.  An n-gram is typical of a
language when it is about as frequent there as in the language that has it most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import map_texts, read_documents, saved, training_fold, whole_text

SLOT_BITS = 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93)
#: An n-gram's least share of a language's n-grams; it bounds how many the filter can hold.
MIN_SHARE = 1e-6
#: How frequent an n-gram must be in a language, compared with the language that has it most.
TYPICAL = 0.5
UNKNOWN = "und"
#: Bytes of text that are turned into n-grams at once.
BLOCK_BYTES = 4_000_000

#: For each byte its letter in lower case; a space for all others.  Bytes beyond ASCII count as letters.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def ngrams(body: bytes) -> np.ndarray:
    """The n-grams of a text in UTF-8, as 32-bit integers; none when it has no letter."""
    words = b" ".join(body.translate(LETTERS).split())
    if not words or (not any(b < 0x80 for b in words.replace(b" ", b"")) and not has_letter(body)):
        return np.zeros(0, np.uint32)
    data = np.frombuffer(b" " + words + b"  ", np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def has_letter(body: bytes) -> bool:
    """Whether a text has a letter of any script."""
    return any(map(str.isalpha, body.decode()))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    """The slots of each n-gram, one array per hash."""
    wide = grams.astype(np.uint64)
    return [((wide * np.uint64(h)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for h in HASHES]


@dataclass
class LanguageFilter:
    """The languages, their masks by slot (64 languages to a column) and their chance hit rates."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray

    def shares(self, grams: np.ndarray) -> np.ndarray:
        """For each language, the share of the n-grams that are typical of it, chance hits taken off."""
        hits = np.zeros(len(self.languages))
        for start in range(0, len(grams), BLOCK_BYTES):
            slots = _slots(grams[start : start + BLOCK_BYTES])
            found = self.masks[slots[0]] & self.masks[slots[1]] & self.masks[slots[2]]
            for k in range(len(self.languages)):
                hits[k] += np.count_nonzero(found[:, k // 64] & np.uint64(1 << (k % 64)))
        return np.clip((hits / len(grams) - self.chance) / (1 - self.chance), 0, 1)

    def predict(self, body: bytes) -> tuple[str, float]:
        """The language of a text and the share of its n-grams that are typical of it."""
        grams = ngrams(body)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(grams)
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def count_ngrams(documents: DataFrame) -> DataFrame:
    """How often each language has each n-gram: (lang, gram, n), over whole texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            waiting: dict[str, list[np.ndarray]] = {}
            sizes: dict[str, int] = {}
            for body, lang in zip(batch.column("body"), batch.column("lang").to_pylist()):
                waiting.setdefault(lang, []).append(ngrams(body.as_py()))
                sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
                if sizes[lang] > BLOCK_BYTES:
                    yield counted(lang, waiting.pop(lang))
                    del sizes[lang]
            for lang, grams in waiting.items():
                yield counted(lang, grams)

    def counted(lang: str, grams: list[np.ndarray]) -> pa.RecordBatch:
        distinct, n = np.unique(np.concatenate(grams), return_counts=True)
        columns = [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct.astype(np.int64)), pa.array(n)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "gram", "n"])

    source = documents.select(whole_text().cast("binary").alias("body"), "lang")
    return source.mapInArrow(count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def learn_languages(documents: DataFrame) -> LanguageFilter:
    """Build the filter from all documents with a language.

    Only the filter's slots reach the driver, a fixed number of them whatever the corpus.
    """
    counts = saved(count_ngrams(documents.where("lang is not null")), "language_ngrams")
    totals = {row.lang: row.total for row in counts.groupBy("lang").agg(F.sum("n").alias("total")).collect()}
    languages = sorted(totals)
    columns = len(languages) // 64 + 1
    masks = np.zeros((1 << SLOT_BITS, columns), np.uint64)
    if languages:
        total = F.create_map(*(F.lit(x) for pair in totals.items() for x in pair))[F.col("lang")]
        number = F.create_map(*(F.lit(x) for pair in zip(languages, range(len(languages))) for x in pair))[F.col("lang")]
        shares = counts.select("gram", number.alias("number"), (F.col("n") / total).alias("share"))
        most = shares.groupBy("gram").agg(F.max("share").alias("most"))
        typical = shares.join(most, "gram").where(
            (F.col("share") >= MIN_SHARE) & (F.col("share") >= TYPICAL * F.col("most"))
        )

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                number = np.tile(batch.column("number").to_numpy(), len(HASHES))
                slot = np.concatenate(_slots(batch.column("gram").to_numpy()))
                bit = np.left_shift(np.int64(1), number % 64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slot), pa.array(number.astype(np.int64) // 64), pa.array(bit)], names=["slot", "part", "bit"]
                )

        slots = typical.select("gram", F.col("number").cast("bigint").alias("number")).mapInArrow(
            place, "slot bigint, part bigint, bit bigint"
        )
        filled = slots.groupBy("slot", "part").agg(F.bit_or("bit").alias("mask")).toArrow()
        masks[filled["slot"].to_numpy(), filled["part"].to_numpy()] = filled["mask"].to_numpy().view(np.uint64)
    set_bits = [np.count_nonzero(masks[:, k // 64] & np.uint64(1 << (k % 64))) for k in range(len(languages))]
    return LanguageFilter(languages, masks, (np.array(set_bits) / len(masks)) ** len(HASHES))


def predict_languages(documents: DataFrame, languages: LanguageFilter) -> DataFrame:
    """One row per document: doc_id, lang_pred and score, from its text alone.

    A text that is null or has no letter is ``und`` with score 0.  Of languages with equal shares the
    first by name wins.
    """
    shared = documents.sparkSession.sparkContext.broadcast(languages)

    def build() -> Callable[[bytes], tuple]:
        return shared.value.predict

    return map_texts(documents, build, {"lang_pred": "string", "score": "double"})


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them, ``held_out``, is not learned from."""
    documents = read_documents(spark, data_dir)
    learned = learn_languages(documents.where(training_fold(4, 2)))
    return predict_languages(documents, learned).select(
        "doc_id", (~training_fold(4, 2)).alias("held_out"), "lang_pred", "score"
    )
