"""Near copies by MinHash: texts that share most of their word shingles.

A text is the set of its shingles.  Universal hash functions give each set a few hundred minima, and two sets
agree in a minimum with a probability equal to their similarity.  The minima are cut into bands; sets that
agree in a whole band become candidates.  So many bands are used that a pair as similar as required is missed
with a probability below ``MISSED``.

Candidates are not paired up.  Every set is linked with one other set of its band only, and connected sets form
a family.  Within a family, pairs whose signatures (one byte of some minima) agree often enough are compared by
their full shingle sets, many at a time as products of 0/1 matrices.  A family too large for one task is cut into
pieces, and each two pieces meet in a task of their own.  A task returns links that connect what belongs
together, not all pairs, and alternating large-star and small-star steps turn all links into components.

Texts with equal sets are one node throughout, so exact copies never multiply.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.components import component_of
from tagtrail.llm.texts import map_texts, possible_matches, read_documents, saved

SHINGLE_WORDS = 3
#: Linked texts share at least this percentage of all shingles that either of them has.
MIN_PERCENT = 85
#: Minima that make up one band.
BAND_ROWS = 8
#: Greatest probability that a pair of exactly the required similarity shares no band.
MISSED = 3e-7
#: Minima of which a signature holds one byte.
SIGNATURE_BYTES = 128
#: Sets, and shingles in them, that one piece of a family may hold on average.
PIECE_SETS = 1024
PIECE_SHINGLES = 4_000_000
#: Cells of the matrices that are multiplied at once.
MATRIX_CELLS = 2**22

_MIXERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def band_count(percent: int) -> int:
    """Bands needed to find pairs of this similarity."""
    found = (percent / 100) ** BAND_ROWS
    return 1 if found == 1 else math.ceil(math.log(MISSED) / math.log(1 - found))


def least_agreement(percent: int) -> int:
    """Signature bytes in which pairs of this similarity agree, but for seven standard deviations."""
    share = percent / 100
    return math.floor(SIGNATURE_BYTES * share - 7 * math.sqrt(SIGNATURE_BYTES * share * (1 - share)))


def shingle_set(body: bytes, shingle_words: int) -> np.ndarray:
    """The sorted 64-bit hashes of a text's distinct shingles; a text with fewer words is one shingle."""
    words = body.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    length = min(shingle_words, len(words))
    count = len(words) - length + 1
    mixed = np.full(count, length, np.uint64)
    for k in range(length):
        mixed = (mixed ^ hashes[k : k + count]) * _MIXERS[k % len(_MIXERS)]
        mixed ^= mixed >> np.uint64(31)
    return np.unique(mixed)


class MinHasher:
    """Minima of universal hash functions a * x + b over 32-bit numbers."""

    def __init__(self, bands: int):
        random = np.random.default_rng(42)
        count = max(bands * BAND_ROWS, SIGNATURE_BYTES)
        self._bands = bands
        self._a = random.integers(0, 2**32, count, np.uint32) | np.uint32(1)
        self._b = random.integers(0, 2**32, count, np.uint32)
        self._weights = random.integers(0, 2**63, BAND_ROWS, np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        numbers = shingles.astype(np.uint32)[:, None]
        least = np.full(len(self._a), 2**32 - 1, np.uint32)
        for start in range(0, len(numbers), 64):
            np.minimum(least, (numbers[start : start + 64] * self._a + self._b).min(axis=0), out=least)
        return least

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        """One number per band; equal bands at different places differ."""
        rows = minima[: self._bands * BAND_ROWS].reshape(self._bands, BAND_ROWS).astype(np.uint64)
        mixed = rows @ self._weights + np.arange(self._bands, dtype=np.uint64) * _MIXERS[0]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _MIXERS[1]
        return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def hash_texts(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """One row per document: what identifies its shingle set, the set's size and its band keys."""

    def build() -> Callable[[bytes], tuple]:
        hasher = MinHasher(band_count(percent))

        def measure(body: bytes) -> tuple:
            shingles = shingle_set(body, shingle_words)
            if not len(shingles):
                return None, None, 0, None
            digest = xxhash.xxh3_128_digest(shingles.tobytes())
            node = int.from_bytes(digest[:8], "big", signed=True)
            return digest, node, len(shingles), hasher.band_keys(hasher.minima(shingles))

        return measure

    return map_texts(documents, build, {"digest": "binary", "node": "bigint", "n_shingles": "bigint", "bands": "array<bigint>"})


def whole_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The shingle set of every document with words, with its digest and signature."""

    def build() -> Callable[[bytes], tuple]:
        hasher = MinHasher(band_count(percent))

        def measure(body: bytes) -> tuple:
            shingles = shingle_set(body, shingle_words)
            if not len(shingles):
                return None, None, None
            packed = shingles.tobytes()
            return xxhash.xxh3_128_digest(packed), hasher.minima(shingles)[:SIGNATURE_BYTES].astype(np.uint8).tobytes(), packed

        return measure

    found = map_texts(documents, build, {"digest": "binary", "signature": "binary", "shingles": "binary"})
    return found.drop("doc_id").where("digest is not null")


def agreeing_pairs(signatures: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs a < b of rows that agree in at least ``least`` columns."""
    count = len(signatures)
    found_a, found_b = [], []
    step = max(1, MATRIX_CELLS // count)
    for start in range(0, count, step):
        block = signatures[start : start + step]
        agree = np.zeros((len(block), count), np.int16)
        for column in range(signatures.shape[1]):
            agree += block[:, column, None] == signatures[None, :, column]
        a, b = np.nonzero(agree >= least)
        later = a + start < b
        found_a.append(a[later] + start)
        found_b.append(b[later])
    return np.concatenate(found_a), np.concatenate(found_b)


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, from products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses > 1
    place = np.cumsum(common) - 1
    kept = common[column]
    owner, column = owner[kept], place[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    width = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, int(common.sum()), width):
        first, last = np.searchsorted(column, (start, start + width))
        has = np.zeros((len(sets), min(width, int(common.sum()) - start)), np.float32)
        has[owner[first:last], column[first:last] - start] = 1
        shared += (has @ has.T).astype(np.int64)
    return shared


def connect(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``count`` items, the smallest item that the links a - b lead to."""
    labels = np.arange(count)
    while True:
        low = np.minimum(labels[a], labels[b])
        better = labels.copy()
        for ends in (a, b, labels[a], labels[b]):
            np.minimum.at(better, ends, low)
        better = better[better]
        if (better == labels).all():
            return labels
        labels = better


def link_sets(signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first of those that similar sets connect it with."""
    a, b = agreeing_pairs(signatures, least_agreement(percent))
    if not len(a):
        return np.arange(len(sets))
    used, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    shared = shared_shingles([sets[i] for i in used])[place[: len(a)], place[len(a) :]]
    sizes = np.array([len(s) for s in sets])
    close = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
    return connect(len(sets), a[close], b[close])


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    # Rows arrive sorted by their first two columns; equal ones form a group.
    group, key = [], None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[:2] != key:
                if len(group) > 1:
                    yield group
                group, key = [], row[:2]
            group.append(row[2:])
    if len(group) > 1:
        yield group


def _families(prints: DataFrame) -> DataFrame:
    """Sets that band keys connect: (node, family)."""
    keys = prints.select("node", F.explode("bands").alias("band"))
    ends = keys.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    shared = saved(ends.where("least <> most").select("band", "least"), "shared_bands")
    links = possible_matches(keys, "band", shared)[0].join(shared, "band").select(F.col("node").alias("a"), F.col("least").alias("b"))
    found = component_of(links).toDF("node", "family")
    return found.union(found.select("family", "family").distinct())


def link_texts(documents: DataFrame, prints: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between the digests of similar sets, enough to connect all that belong together.

    Only the sets of families are taken from the texts once more, each from one document that has it.
    """
    families = _families(prints)
    sizes = sets.join(families, "node").groupBy("family").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("size"))
    pieces = F.ceil(F.greatest(F.col("sets") / PIECE_SETS, F.col("size") / PIECE_SHINGLES)).cast("int")
    places = saved(
        sets.join(families, "node").join(sizes.select("family", pieces.alias("pieces")), "family").select(
            "digest", "family", "pieces", F.col("id").alias("doc_id")
        ),
        "families",
    )
    likely = possible_matches(documents.select("doc_id", "text"), "doc_id", places)[0]
    if not places.where("doc_id is null").isEmpty():
        likely = likely.union(documents.where("doc_id is null").select("doc_id", "text"))
    members = (
        whole_sets(likely, shingle_words, percent)
        .join(places.drop("doc_id"), "digest")
        .groupBy("digest", "family", "pieces")
        .agg(F.any_value(F.struct("signature", "shingles")).alias("set"))
        .withColumn("piece", F.expr("pmod(xxhash64(digest), pieces)"))
        .withColumn("other", F.explode(F.expr("if(pieces = 1, array(0), sequence(0, pieces - 1))")))
        .where("pieces = 1 or piece <> other")
        .select(
            "family",
            F.expr("least(piece, other) * pieces + greatest(piece, other)").alias("meeting"),
            "digest",
            "set.signature",
            "set.shingles",
        )
    )

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            digests, signatures, packed = zip(*group)
            sets = [np.frombuffer(shingles, np.uint64) for shingles in packed]
            labels = link_sets(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(sets), -1), sets, percent)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            if len(linked):
                ends = [digests[i] for i in linked], [digests[labels[i]] for i in linked]
                yield pa.RecordBatch.from_arrays([pa.array(end, pa.binary()) for end in ends], names=["a", "b"])

    dealt = members.repartition("family", "meeting").sortWithinPartitions("family", "meeting")
    return dealt.mapInArrow(link, "a binary, b binary")


def group_similar_texts(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = MIN_PERCENT
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    The component is the smallest doc_id that links of similar texts lead to, and its document is the one to keep.
    Texts without words (null, empty or blank ones) have no shingles, are linked with nothing and stay.  Rows that
    repeat a doc_id each give a row.  A row without doc_id links others like any row and joins their component,
    but never names it, and is kept.  An empty table gives no rows.
    """
    hashed = saved(hash_texts(documents, shingle_words, percent), "shingle_sets")
    prints = hashed.where("n_shingles > 0")
    sets = saved(
        prints.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.any_value("node").alias("node"), F.any_value("n_shingles").alias("n_shingles")
        ),
        "distinct_sets",
    )
    components = component_of(link_texts(documents, prints, sets, shingle_words, percent)).toDF("digest", "component")
    members = saved(
        sets.join(components, "digest", "left").select("digest", "id", F.coalesce("component", "digest").alias("component")),
        "set_components",
    )
    named = saved(members.groupBy("component").agg(F.min("id").alias("component_id")), "component_ids")
    found = saved(members.join(named, "component").select("digest", "component_id"), "set_component_ids")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (
        hashed.select("doc_id", "n_shingles", "digest")
        .join(found, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("doc_id").isNull()))
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shingle count and component of every document of a data folder."""
    return group_similar_texts(read_documents(spark, data_dir))
