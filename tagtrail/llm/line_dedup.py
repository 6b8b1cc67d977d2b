"""Boilerplate lines: lines that many documents share stay in one of them only.

Texts are never shuffled to compare lines.  Every long line becomes a 128-bit hash with its document
and position.  The hashes are range-partitioned with their documents, so one line's occurrences lie
next to each other in document order, and a very common line spreads over several partitions.  Each
partition sorts its rows by document and position, streams over them to find a line's first occurrence
in each document, and reports the number of documents and the last of them; the reports are added up.

What goes back to the documents is a bitmap of the lines to keep, compressed by leaving out every
word of bits without a dropped line.  All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.llm.texts import WHITE_SPACE, lower_ascii, read_documents, saved, whole_text

#: Code points that a line must have after stripping to count.
MIN_CHARS = 40
#: Documents that must share a line before it is dropped.
MIN_DOCUMENTS = 5
#: Lines in one word of the bitmap.
WORD_LINES = 62


def _lines() -> Column:
    return F.split(whole_text(), "\n", -1)


def line_occurrences(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per long line: its hash (two halves), doc_id and position from 0.

    Lines are compared without white space at their ends and with A-Z in lower case.
    """
    key = F.btrim(lower_ascii(F.col("line")), F.lit(WHITE_SPACE))
    return (
        documents.select("doc_id", F.posexplode(_lines()).alias("position", "line"))
        .select("doc_id", "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"), "doc_id", "position")
    )


def shared_lines(occurrences: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines found in at least ``min_documents`` documents, with the largest doc_id that has them."""
    order = Window.partitionBy("high", "low", "doc_id").orderBy("position")
    placed = occurrences.repartitionByRange("high", "low", "doc_id").select("*", F.row_number().over(order).alias("nth"))
    first = placed.where("nth = 1")
    return (
        first.groupBy("high", "low")
        .agg(F.count("doc_id").alias("documents"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("high", "low", "keeper")
    )


def keep_bitmaps(occurrences: DataFrame, shared: DataFrame) -> DataFrame:
    """Per document that loses lines: doc_id, n_dropped and the words of its bitmap that have a gap.

    A word is (word, keep): bit k of ``keep`` is set when line word * 62 + k stays.
    """
    dropped = occurrences.join(shared, ["high", "low"]).where("doc_id <> keeper")
    place = F.expr(f"shiftleft(1L, cast(position % {WORD_LINES} as int))")
    words = (
        dropped.groupBy("doc_id", F.expr(f"position div {WORD_LINES}").alias("word"))
        .agg(F.bit_or(place).alias("gone"))
        .select("doc_id", "word", F.bit_count("gone").alias("n"), F.expr(f"{2**WORD_LINES - 1}L & ~gone").alias("keep"))
    )
    return words.groupBy("doc_id").agg(
        F.sum("n").alias("n_dropped"), F.sort_array(F.collect_list(F.struct("word", "keep"))).alias("words")
    )


def _mask() -> Column:
    """The bitmap's words spread out to one byte per line, up to the last gap; null without words.

    Each line then finds its own byte at once, however many lines there are.
    """
    return F.expr(
        f"""cast(array_join(transform(words, (w, i) -> concat(
            repeat('1', cast({WORD_LINES} * (w.word - if(i = 0, 0, get(words, i - 1).word + 1)) as int)),
            reverse(lpad(bin(w.keep), {WORD_LINES}, '0')))), '') as binary)"""
    )


def dedup_lines(
    documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """One row per document: doc_id, n_lines before, n_dropped and kept_text.

    A null or empty text is one empty line.  A line stays in every row of the largest doc_id that
    has it.  Rows that repeat a doc_id must repeat its text; a row without doc_id keeps its lines.
    """
    occurrences = saved(line_occurrences(documents, min_chars), "line_hashes")
    bitmaps = keep_bitmaps(occurrences, shared_lines(occurrences, min_documents))
    kept = F.expr("filter(split(body, '\\n', -1), (line, i) -> i >= length(mask) or substring(mask, i + 1, 1) = X'31')")
    return (
        documents.select("doc_id", whole_text().alias("body"))
        .join(bitmaps, "doc_id", "left")
        .withColumn("mask", _mask())
        .select(
            "doc_id",
            F.size(F.split("body", "\n", -1)).cast("bigint").alias("n_lines"),
            F.coalesce("n_dropped", F.lit(0)).cast("bigint").alias("n_dropped"),
            F.when(F.col("mask").isNull(), F.col("body")).otherwise(F.array_join(kept, "\n")).alias("kept_text"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document of a data folder, and the SHA-256 of what stays of its text."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )
