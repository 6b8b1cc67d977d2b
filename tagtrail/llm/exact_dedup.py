"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

1. Every document gets a 64-bit fingerprint of its normalised text.  Documents are numbered into
   blocks of bounded size; a block sorts its distinct fingerprints, cuts them by owner (a range of
   fingerprint values) and sends each owner its part as Golomb-coded gaps.
2. An owner decodes what the blocks sent and answers each part with a bitmap: one bit for each
   fingerprint, set when another block has it too.
3. The bitmaps meet the blocks again.  A document is a suspect when its bit is set or its own block
   has the fingerprint twice; all others are unique and their texts never move.
4. The suspects' texts are grouped byte by byte.  Each map task first folds its own copies into one
   row, so a text with millions of copies costs one row per task.

A block sends a fingerprint once however many copies it has, so hot texts do not load an owner, and
the number of owners follows the number of fingerprints, so none grows with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import possible_matches, read_documents, saved, whole_text, without_ids

#: Documents in a block: 2 to this power at most.
BLOCK_BITS = 17
#: Fingerprints that one owner compares, on average.
OWNER_FINGERPRINTS = 500_000


def normal_text() -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(whole_text(), r"[\x20\x09-\x0D]+", " ")


def golomb_encode(values: np.ndarray, low_bits: int) -> bytes:
    """Sorted distinct unsigned integers as Golomb codes of their gaps, with divisor 2**low_bits.

    The quotients come first, in unary (that many zeros, then a one), then all remainders in
    binary; keeping the two apart lets both be read back without a loop.
    """
    gaps = np.diff(values, prepend=np.uint64(0))
    ones = np.cumsum((gaps >> np.uint64(low_bits)).astype(np.int64) + 1) - 1
    unary = np.zeros(int(ones[-1]) + 1 if len(ones) else 0, np.uint8)
    unary[ones] = 1
    shifts = np.arange(low_bits, dtype=np.uint64)
    remainders = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    return np.packbits(np.concatenate([unary, remainders.ravel()])).tobytes()


def golomb_decode(code: bytes, count: int, low_bits: int) -> np.ndarray:
    """The integers that ``golomb_encode`` was given; ``count`` of them."""
    bits = np.unpackbits(np.frombuffer(code, np.uint8))
    ones = np.flatnonzero(bits)[:count]
    quotients = np.diff(ones, prepend=-1).astype(np.uint64) - np.uint64(1)
    start = int(ones[-1]) + 1 if count else 0
    remainders = bits[start : start + count * low_bits].reshape(count, low_bits).astype(np.uint64)
    low = (remainders << np.arange(low_bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    return np.cumsum((quotients << np.uint64(low_bits)) | low, dtype=np.uint64)


def gap_bits(count: int, span: int) -> int:
    """The remainder width that suits ``count`` values spread evenly over ``span``."""
    return max(1, int(math.log2(max(2.0, 0.69 * span / max(1, count)))))


PART_SCHEMA = """block bigint, owner bigint, n bigint, least bigint, low_bits bigint, code binary,
    rows array<bigint>, uses array<bigint>"""


def _encode_parts(owners: int):
    """Turn fingerprint rows of whole blocks into one row per block and owner."""
    def encode(block: pd.DataFrame) -> pd.DataFrame:
        order = np.argsort(block["fingerprint"].to_numpy().view(np.uint64), kind="stable")
        values = block["fingerprint"].to_numpy().view(np.uint64)[order]
        rows = block["row"].to_numpy()[order]
        distinct, first, uses = np.unique(values, return_index=True, return_counts=True)
        owner = (((distinct >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)).astype(np.int64)
        parts = []
        for k in np.unique(owner):
            lo, hi = np.searchsorted(owner, [k, k + 1])
            inside = distinct[lo:hi] - distinct[lo]
            low_bits = gap_bits(hi - lo, int(inside[-1]))
            end = first[hi] if hi < len(first) else len(rows)
            parts.append(
                {
                    "block": int(block["block"].iloc[0]),
                    "owner": int(k),
                    "n": int(hi - lo),
                    "least": int(distinct[lo : lo + 1].view(np.int64)[0]),
                    "low_bits": low_bits,
                    "code": golomb_encode(inside, low_bits),
                    "rows": rows[first[lo] : end],
                    "uses": uses[lo:hi],
                }
            )
        return pd.DataFrame(parts)

    return encode


def _compare_parts(parts: pd.DataFrame) -> pd.DataFrame:
    """An owner's answer to every block: a bitmap of the fingerprints that several blocks sent."""
    sent = [
        golomb_decode(p.code, p.n, p.low_bits) + np.array([p.least]).view(np.uint64) for p in parts.itertuples()
    ]
    distinct, blocks = np.unique(np.concatenate(sent), return_counts=True)
    shared = distinct[blocks > 1]
    bitmaps = [np.packbits(np.isin(values, shared, assume_unique=True)).tobytes() for values in sent]
    return pd.DataFrame({"block": parts["block"], "owner": parts["owner"], "shared": bitmaps})


def _suspect_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The row numbers whose fingerprint another row has too."""
    for batch in batches:
        for part in batch.to_pylist():
            shared = np.unpackbits(np.frombuffer(part["shared"], np.uint8), count=part["n"])
            uses = np.array(part["uses"], np.int64)
            rows = np.array(part["rows"], np.int64)[np.repeat((shared > 0) | (uses > 1), uses)]
            yield pa.RecordBatch.from_arrays([pa.array(rows)], names=["row"])


def suspect_rows(fingerprints: DataFrame) -> DataFrame:
    """The rows of (row, fingerprint) whose fingerprint occurs more than once: their ``row``."""
    owners = max(1, math.ceil(fingerprints.count() / OWNER_FINGERPRINTS))
    blocks = fingerprints.select("row", "fingerprint", F.shiftright("row", BLOCK_BITS).alias("block"))
    parts = saved(blocks.groupBy("block").applyInPandas(_encode_parts(owners), PART_SCHEMA), "fingerprint_parts")
    answers = (
        parts.select("block", "owner", "n", "least", "low_bits", "code")
        .groupBy("owner")
        .applyInPandas(_compare_parts, "block bigint, owner bigint, shared binary")
    )
    return (
        parts.select("block", "owner", "n", "rows", "uses")
        .join(answers, ["block", "owner"])
        .mapInArrow(_suspect_rows, "row bigint")
    )


def group_exact_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Documents are copies when their texts are equal after white space is normalised; a null text
    counts as empty, so all empty texts are copies.  The smallest doc_id of a group stays.  A
    doc_id that several rows share counts once for each row in ``group_size``, and its rows agree.
    A row without doc_id is not counted and stays.
    """
    source = documents.select("doc_id", normal_text().alias("body"))
    prints = saved(
        source.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.xxhash64("body").alias("fingerprint"),
            F.sha2("body", 256).alias("text_sha256"),
        ),
        "fingerprints",
    )
    suspect = suspect_rows(prints.select("row", "fingerprint"))
    suspects = saved(prints.join(suspect, "row").select("doc_id").distinct(), "suspects")
    likely = possible_matches(documents.select("doc_id", "text"), "doc_id", suspects)[0]
    groups = saved(
        likely.join(suspects, "doc_id", "left_semi")
        .groupBy(normal_text().alias("body"))
        .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select(F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size"),
        "copy_groups",
    )
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """The documents without later copies of a text, with their own columns.

    Of rows that share a doc_id, all stay or all go.
    """
    return without_ids(documents, group_exact_copies(documents).where(~F.col("kept")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The copy group of every document of a data folder."""
    return group_exact_copies(read_documents(spark, data_dir))
