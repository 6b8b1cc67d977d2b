"""Packing documents into training sequences of several permitted lengths.

Best-fit with bins of variable capacity: pieces are placed from long to short, each into the open bin
that it fills best.  Where none has room, a bin of the length that promises the lowest cost per token
is opened: its cost divided by what it can hold, the piece itself and as much of the remaining, shorter
pieces as fits beside it.  In the end every bin shrinks to the shortest length that holds its contents.

Documents are dealt by number into shards of bounded size that are packed on their own; with tens of
thousands of pieces a shard loses next to nothing against packing all at once.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import map_texts, read_documents, saved
from tagtrail.llm.vocabulary import SPLIT_PATTERN, default_rank_file, read_ranks

SEQUENCE_LENGTHS = (512, 1024, 2048, 4096, 8192)
#: Length at which attention costs as much as everything else.
ATTENTION_LENGTH = 16_384
SHARD_DOCUMENTS = 50_000


def sequence_cost(length: int) -> float:
    """The training cost of a sequence: linear in its length, plus attention, which is quadratic."""
    return length * (1 + length / ATTENTION_LENGTH)


def pack_pieces(
    sizes: np.ndarray, lengths: tuple[int, ...], cost: Callable[[int], float] = sequence_cost
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of at most the largest length: each one's bin and offset, and each bin's length.

    Ties between bins go to the one opened last, ties between lengths to the shorter.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    ordered = sizes[order]
    # The tokens in pieces of at most each size that are still to be placed, as pieces go by size.
    left = np.bincount(ordered, weights=ordered, minlength=lengths[-1] + 1).cumsum()
    placed = np.concatenate([[0], np.cumsum(ordered)])
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    capacity: list[int] = []
    used: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(lengths[-1] + 1)]
    rooms = 0  # bit r is set when a bin with room r is open
    for k, (item, size) in enumerate(zip(order.tolist(), ordered.tolist())):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            remaining = left[-1] - placed[k + 1]
            options = [
                (cost(length) / (size + min(length - size, remaining, left[length - size])), length)
                for length in lengths
                if length >= size
            ]
            room = min(options)[1]
            chosen = len(capacity)
            capacity.append(room)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        room -= size
        if room:
            by_room[room].append(chosen)
            rooms |= 1 << room
    final = np.array(lengths)[np.searchsorted(lengths, np.array(used, np.int64))]
    return bins, offsets, final


def pack_lengths(documents: DataFrame, lengths: tuple[int, ...] = SEQUENCE_LENGTHS) -> DataFrame:
    """Pack documents given as (doc_id, n_tokens): one row per piece.

    A document longer than the largest length is cut: full sequences first, then the rest.  The rows
    have doc_id, token_start and token_end (the piece within the document), sequence_id,
    sequence_length and offset (its place in the sequence).  Documents without tokens have no piece.
    """
    longest = max(lengths)
    numbered = saved(
        documents.where("n_tokens > 0").select(
            # pandas turns integers next to a null into floats, which cannot hold large ids.
            F.coalesce("doc_id", F.lit(0)).alias("doc_id"),
            F.col("doc_id").isNotNull().alias("has_id"),
            "n_tokens",
            F.monotonically_increasing_id().alias("row"),
        ),
        "packing_lengths",
    )
    shards = max(1, math.ceil(numbered.count() / SHARD_DOCUMENTS))

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        tokens = shard["n_tokens"].to_numpy()
        full = (tokens - 1) // longest  # whole sequences before the last piece
        bins, offsets, final = pack_pieces(tokens - full * longest, lengths)
        document = np.repeat(np.arange(len(tokens)), full + 1)
        piece = np.arange(len(document)) - np.repeat(np.cumsum(full + 1) - full - 1, full + 1)
        last = piece == full[document]
        number = np.where(last, bins[document], len(final) + np.cumsum(~last) - 1)
        return pd.DataFrame(
            {
                "doc_id": shard["doc_id"].to_numpy()[document],
                "has_id": shard["has_id"].to_numpy()[document],
                "token_start": piece * longest,
                "token_end": np.where(last, tokens[document], (piece + 1) * longest),
                "sequence_id": (int(shard["shard"].iloc[0]) << 40) + number,
                "sequence_length": np.where(last, final[bins[document]], longest),
                "offset": np.where(last, offsets[document], 0),
            }
        )

    packed = (
        numbered.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(
            pack,
            "doc_id bigint, has_id boolean, token_start bigint, token_end bigint,"
            " sequence_id bigint, sequence_length bigint, offset bigint",
        )
    )
    return packed.withColumn("doc_id", F.when(F.col("has_id"), F.col("doc_id"))).drop("has_id")


@lru_cache(maxsize=1)
def _encoding(ranks: frozenset[tuple[bytes, int]]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=dict(ranks), special_tokens={})


def count_tokens(documents: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per document: doc_id and n_tokens, the end-of-text token included."""
    ranks = frozenset(read_ranks(rank_file or default_rank_file()).items())

    def build() -> Callable[[bytes], tuple[int]]:
        encode = _encoding(ranks).encode_ordinary
        return lambda body: (len(encode(body.decode())) + 1,)

    return map_texts(documents, build, {"n_tokens": "bigint"})


def pack_documents(
    documents: DataFrame, lengths: tuple[int, ...] = SEQUENCE_LENGTHS, rank_file: str | None = None
) -> DataFrame:
    """Count every document's tokens and pack them into sequences; see ``pack_lengths``.

    An empty or null text is its end-of-text token alone.
    """
    return pack_lengths(count_tokens(documents, rank_file), lengths)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document of a data folder lies in the training sequences."""
    return pack_documents(read_documents(spark, data_dir))
