"""Near copies by SimHash: texts whose 64-bit fingerprints differ in a few bits only.

Fingerprints are words in a binary trie, and close pairs come from a self-join of that trie: pairs of
nodes are walked down together, the bits in which their paths differ are added up, and a pair is
dropped as soon as the sum exceeds the allowed distance.

To spread the join over a cluster, the fingerprint is cut into one block more than the distance
allows bits, so two close fingerprints agree in at least one whole block.  For each block the trie is
rotated to start with it, and subtries with equal first blocks are joined on their own, each in one
task.  A subtrie with too many fingerprints for one task is split in the same way by the bits below
its first block, as often as needed: close fingerprints agree in one more part each time, and the
fewer bits are left, the fewer distinct fingerprints there can be.

Equal fingerprints are folded into one before, and a task returns a spanning set of links rather than
all pairs, so neither copies nor clusters of near copies multiply.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.components import component_of
from tagtrail.llm.texts import map_texts, read_documents, saved, without_ids

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
#: Fingerprints that one task joins, on average.
TASK_FINGERPRINTS = 1_000_000
#: Fingerprints that are joined in one piece; larger groups are split.  At least 2 ** the distance allowed.
GROUP_FINGERPRINTS = 2**18
#: Node pairs that are walked down at once.
PAIRS_AT_ONCE = 1_000_000


def simhash(body: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text in UTF-8, as an unsigned integer.

    Words have A-Z lower-cased and are joined by one space into shingles, repeats included; a text
    with fewer words is one shingle, and one without words has fingerprint 0.  A bit is set when it
    is set in more than half of the shingles' XXH64 values.
    """
    words = body.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles: Iterable[bytes] = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
    count = max(1, len(words) - shingle_words + 1)
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), ">u8", count)
    # Long texts are summed in pieces: a hash takes 64 bytes while its bits are spread out.
    ones = np.zeros(64, np.int64)
    for piece in np.split(hashes, range(65_536, count, 65_536)):
        ones += np.unpackbits(piece.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint_texts(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id and its fingerprint as a signed 64-bit integer."""

    def build() -> Callable[[bytes], tuple[int]]:
        def measure(body: bytes) -> tuple[int]:
            value = simhash(body, shingle_words)
            return (value - 2**64 if value >= 2**63 else value,)

        return measure

    return map_texts(documents, build, {"fingerprint": "bigint"})


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking the items a[i] and b[i]: the smallest index of each cluster."""
    while len(a):
        low, high = np.minimum(labels[a], labels[b]), np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels != (parents := labels[labels])).any():
            labels = parents
        apart = labels[a] != labels[b]
        a, b = a[apart], b[apart]
    return labels


def join_trie(values: np.ndarray, first_bit: int, max_distance: int) -> np.ndarray:
    """Cluster sorted distinct 64-bit values: for each, the smallest index it is linked with.

    Values are linked when their first ``first_bit`` bits are equal and at most ``max_distance`` of
    the others differ.  A trie node is a range of the sorted values.  Pairs whose nodes already lie
    in one cluster are dropped, since more links between them change nothing.
    """
    size = len(values)
    labels = np.arange(size)
    ones = {}

    def split(lo: np.ndarray, hi: np.ndarray, bit: int) -> np.ndarray:
        if bit not in ones:
            set_bits = (values >> np.uint64(63 - bit)) & np.uint64(1)
            ones[bit] = np.concatenate([[0], np.cumsum(set_bits, dtype=np.int64)])
        return hi - (ones[bit][hi] - ones[bit][lo])

    prefix = values >> np.uint64(64 - first_bit)
    starts = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
    ends = np.append(starts[1:], size)
    wide = ends - starts > 1
    roots = np.stack([starts[wide], ends[wide], starts[wide], ends[wide], np.zeros(wide.sum(), np.int64)])
    stack = [(first_bit, roots)]
    while stack:
        bit, pairs = stack.pop()
        if pairs.shape[1] > PAIRS_AT_ONCE:
            half = pairs.shape[1] // 2
            stack += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
        a_lo, a_hi, b_lo, b_hi, _ = pairs
        done = (changes[a_lo] == changes[a_hi - 1]) & (changes[b_lo] == changes[b_hi - 1])
        pairs = pairs[:, ~(done & (labels[a_lo] == labels[b_lo]))]
        a_lo, a_hi, b_lo, b_hi, differ = pairs
        leaves = (a_hi - a_lo == 1) & (b_hi - b_lo == 1)
        a, b = a_lo[leaves], b_lo[leaves]
        close = np.bitwise_count(values[a] ^ values[b]) <= max_distance
        labels = _merge(labels, a[close], b[close])
        a_lo, a_hi, b_lo, b_hi, differ = pairs[:, ~leaves]
        if not len(a_lo):
            continue
        a_mid, b_mid = split(a_lo, a_hi, bit), split(b_lo, b_hi, bit)
        other = a_lo != b_lo  # a node paired with itself has only one mixed pair of children
        children = np.concatenate(
            [
                np.stack([a_lo, a_mid, b_lo, b_mid, differ]),
                np.stack([a_mid, a_hi, b_mid, b_hi, differ]),
                np.stack([a_lo, a_mid, b_mid, b_hi, differ + 1]),
                np.stack([a_mid, a_hi, b_lo, b_mid, differ + 1])[:, other],
            ],
            axis=1,
        )
        filled = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_distance)
        alone = (children[0] == children[2]) & (children[1] - children[0] == 1)
        stack.append((bit + 1, children[:, filled & ~alone]))
    return labels


def _share_part(groups: DataFrame, fixed: int, parts: int) -> DataFrame:
    """Every group (path, block) split by each part of the bits that its values do not share yet.

    The first ``fixed`` bits of ``value`` are shared.  The others are cut into ``parts`` parts, and each
    value is given once per part, turned so that this part follows the shared bits.
    """
    free = 64 - fixed
    width = free // parts
    mask = (1 << free) - 1 if fixed else -1
    rest = f"(value & {mask}L)"
    return (
        groups.withColumn("part", F.explode(F.array(*(F.lit(k) for k in range(parts)))))
        .withColumn(
            "value",
            F.expr(
                f"(value & {~mask}L)"
                f" | ((shiftleft({rest}, part * {width}) | shiftrightunsigned({rest}, {free} - part * {width})) & {mask}L)"
            ),
        )
        .select(
            "fingerprint",
            (F.col("path") * parts + F.col("part")).alias("path"),
            "value",
            F.shiftrightunsigned("value", free - width).alias("block"),
        )
    )


def _join_groups(groups: DataFrame, fixed: int, max_distance: int, tasks: int) -> DataFrame:
    """Links (a, b) inside the groups, whose values share their first ``fixed`` bits."""

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        received = list(batches)
        if not received:
            return
        table = pa.Table.from_batches(received)
        paths, prints = table["path"].to_numpy(), table["fingerprint"].to_numpy()
        values = table["value"].to_numpy().view(np.uint64)
        for path in np.unique(paths):
            rows = np.flatnonzero(paths == path)
            rows = rows[np.argsort(values[rows])]
            block = values[rows] >> np.uint64(64 - fixed)
            starts = np.flatnonzero(np.concatenate([[True], block[1:] != block[:-1]]))
            # Whole groups are joined together, up to twice as many values as one may have.
            _, first = np.unique(starts // GROUP_FINGERPRINTS, return_index=True)
            for own in np.split(rows, starts[first[1:]]):
                labels = join_trie(values[own], fixed, max_distance)
                linked = np.flatnonzero(labels != np.arange(len(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints[own[linked]]), pa.array(prints[own[labels[linked]]])], names=["a", "b"]
                )

    dealt = groups.repartition(tasks, "path", "block").select("fingerprint", "path", "value")
    return dealt.mapInArrow(join, "a bigint, b bigint")


def link_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all close fingerprints.

    ``fingerprints`` has one row (fingerprint) per distinct fingerprint.  Two of them can reach each
    other over the links exactly when they can over all close pairs.
    """
    parts = max_distance + 1
    shuffles = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = fingerprints.select("fingerprint", F.lit(0).cast("bigint").alias("path"), F.col("fingerprint").alias("value"))
    rows, fixed, links = fingerprints.count(), 0, None
    while rows or links is None:
        groups = _share_part(groups, fixed, parts)
        fixed += (64 - fixed) // parts
        tasks = max(shuffles, math.ceil(rows * parts / TASK_FINGERPRINTS))
        small, rows = groups, 0
        if 2 ** (64 - fixed) > GROUP_FINGERPRINTS:
            sizes = groups.groupBy("path", "block").agg(F.count(F.lit(1)).alias("size"))
            crowded = saved(sizes.where(F.col("size") > GROUP_FINGERPRINTS), "crowded_simhashes")
            rows = crowded.agg(F.sum("size")).first()[0] or 0
        if rows:
            key = F.broadcast(crowded.select("path", "block"))
            small = groups.join(key, ["path", "block"], "left_anti")
            groups = groups.join(key, ["path", "block"], "left_semi")
        found = _join_groups(small, fixed, max_distance, tasks)
        links = links.union(found) if links else found
    return links


def group_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits) and component_id.

    The component is the smallest doc_id that links of close fingerprints lead to.  Null and empty
    texts share fingerprint 0 and are linked like others; rows that repeat a doc_id each give a row.
    A row without doc_id joins a component and links others like any row, but never names it.
    """
    prints = saved(fingerprint_texts(documents, shingle_words), "simhashes")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct_simhashes")
    components = component_of(link_fingerprints(distinct.select("fingerprint"), max_distance))
    members = distinct.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = members.groupBy("component").agg(F.min("id").alias("component_id"))
    found = members.join(named, "component").select("fingerprint", "component_id")
    return prints.join(found, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_copies(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The document with the smallest doc_id of every group of near copies, with its own columns."""
    grouped = group_near_copies(documents, shingle_words, max_distance)
    return without_ids(documents, grouped.where("component_id <> doc_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and group of every document of a data folder."""
    return group_near_copies(read_documents(spark, data_dir))
