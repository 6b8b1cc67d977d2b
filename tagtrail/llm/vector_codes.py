"""Compression of vectors into short codes, one codebook entry for each part of a vector.

Every vector is cut into equal parts, and each part is replaced by the number of the nearest entry in the
codebook of its position (product quantisation).  The codebooks are trained on all vectors by Lloyd's rounds.

During training the parts of all vectors live with the owner of their entry: a table partitioned by position,
entry and salt.  The salt spreads an entry that very many parts choose over several partitions.  A round visits
each part where it is stored.  Parts that keep their entry stay there, unread by anyone else.  Only parts that
change it are shuffled, to the owners of their new entries.  An owner knows the sum and number of its members and
updates them by those that arrived and left, so only the codebooks themselves pass through the driver.

All arithmetic is exact: components are whole numbers, and their range is limited so that every squared distance
fits a double without rounding.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.llm.texts import saved
from tagtrail.sources.tables import table_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components are multiplied by this and rounded down.
SCALE = 4096
#: Parts that one partition of members should hold, on average.
OWNED_PARTS = 4_000_000

MOVES = "born int, position int, entry int, previous int, salt int, members binary"


def component_limit(width: int) -> int:
    """The greatest whole component for which squared distances between parts of ``width`` stay exact."""
    return math.isqrt(2**51 // max(width, 1))


def whole_parts(vectors: pa.Array, parts: int, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, shape (vectors, parts, width); shorter vectors are filled with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    limit = component_limit(width)
    values = np.clip(np.floor(values * scale), -limit, limit).astype(np.int32)
    if not (lengths == parts * width).all():
        filled = np.zeros((len(lengths), parts * width), np.int32)
        filled[np.arange(parts * width) < lengths[:, None]] = values
        values = filled
    return values.reshape(len(lengths), parts, width)


def nearest(members: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of each member's nearest entry, the lower one of equals, and the squared distance."""
    points, centres = members.astype(np.float64), entries.astype(np.float64)
    distances = (points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)
    index = distances.argmin(1)
    return index, distances[np.arange(len(index)), index].astype(np.int64)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall(
        "_vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return vectors.where(F.col("_vector").isNotNull()).where(finite)


def _blocks(
    born: int, position: int, entries: np.ndarray, previous: np.ndarray | None, members: np.ndarray, salts: int, first: int
) -> Iterator[tuple]:
    # Members that move alike travel together, as one row of packed numbers.
    before = np.full(len(entries), -1) if previous is None else previous
    moves, which = np.unique(np.stack([entries, before]), axis=1, return_inverse=True)
    for k, (entry, old) in enumerate(moves.T):
        yield born, position, int(entry), int(old), (first + k) % salts, members[which.ravel() == k].tobytes()


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32()] * 5 + [pa.binary()]
    names = [field.split()[0] for field in MOVES.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _first_assignment(vectors: DataFrame, codebooks: np.ndarray, scale: int, salts: int) -> DataFrame:
    parts, _, width = codebooks.shape

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            cut = whole_parts(batch.column(0), parts, width, scale)
            rows = []
            for position in range(parts):
                members = np.ascontiguousarray(cut[:, position])
                entries, _ = nearest(members, codebooks[position])
                rows += _blocks(1, position, entries, None, members, salts, turn)
            turn += 1
            yield _record_batch(rows)

    return vectors.select("_vector").mapInArrow(assign, MOVES)


def _movers(residents: DataFrame, history: list[np.ndarray], salts: int) -> DataFrame:
    """Parts that leave their owner in this round.

    ``history`` holds the codebooks of all rounds.  Members are never rewritten where they lie: a part stored in
    round ``born`` is still there if it has chosen the same entry in every round since.
    """
    width, current = history[0].shape[2], len(history)

    def leave(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for born, position, entry, packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                members = np.frombuffer(packed, np.int32).reshape(-1, width)
                for codebooks in history[born:-1]:
                    members = members[nearest(members, codebooks[position])[0] == entry]
                chosen, _ = nearest(members, history[-1][position])
                left = chosen != entry
                if left.any():
                    previous = np.full(left.sum(), entry)
                    rows += _blocks(current, position, chosen[left], previous, members[left], salts, turn)
                turn += 1
            yield _record_batch(rows)

    return residents.select("born", "position", "entry", "members").mapInArrow(leave, MOVES)


def _changes(moves: DataFrame, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the moves add to the sums and sizes of all entries; one small row per entry reaches the driver."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for position, entry, previous, packed in zip(*(batch.column(i).to_pylist() for i in range(4))):
                members = np.frombuffer(packed, np.int32).reshape(-1, width)
                for owner, sign in ((entry, 1), (previous, -1)):
                    if owner >= 0:
                        sums[position, owner] += sign * members.sum(0)
                        sizes[position, owner] += sign * len(members)
        table = np.concatenate([sums, sizes[:, :, None]], axis=2).reshape(-1)
        changed = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(changed), pa.array(table[changed])], names=["cell", "value"])

    cells = moves.select("position", "entry", "previous", "members").mapInArrow(add_up, "cell bigint, value bigint")
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for cell, value in cells.groupBy("cell").agg(F.sum("value")).collect():
        total[cell] = value
    total = total.reshape(parts, entries, width + 1)
    return total[:, :, :width], total[:, :, width]


def train_codebooks(
    vectors: DataFrame,
    column: str,
    order: str,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> np.ndarray:
    """Codebooks of shape (parts, entries, width) in whole numbers, trained on every usable vector.

    They start as the parts of the first ``entries`` vectors by ``order`` (nulls last, then by the vector itself);
    with fewer vectors there are fewer entries.  An entry without members keeps its value.
    """
    usable = _usable(vectors.select(F.col(column).cast("array<double>").alias("_vector"), F.col(order).alias("_order")))
    count, length = usable.agg(F.count(F.lit(1)), F.max(F.size("_vector"))).first()
    width = max(1, math.ceil((length or 0) / parts))
    first = usable.orderBy(F.asc_nulls_last("_order"), "_vector").limit(entries).select("_vector").collect()
    start = pa.array([row[0] for row in first], pa.list_(pa.float64()))
    codebooks = whole_parts(start, parts, width, scale).transpose(1, 0, 2).astype(np.int64)
    if not count:
        return codebooks
    salts = max(1, math.ceil(count / OWNED_PARTS))
    history, members = [codebooks], None
    sums, sizes = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
    for _ in range(rounds):
        if members is None:
            moves = _first_assignment(usable, codebooks, scale, salts)
        else:
            moves = _movers(members, history, salts)
        moved = saved(moves.repartition("position", "entry", "salt"), "code_members")
        members = moved if members is None else members.union(moved)
        more, bigger = _changes(moved, codebooks)
        sums, sizes = sums + more, sizes + bigger
        used = sizes[:, :, None] > 0
        codebooks = np.where(used, sums // np.maximum(sizes, 1)[:, :, None], codebooks)
        history.append(codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, column: str, codebooks: np.ndarray, keep: tuple[str, ...], scale: int = SCALE
) -> DataFrame:
    """The ``keep`` columns of usable rows, ``code``, two hex digits for each part, and ``error``, the squared distance."""
    parts, _, width = codebooks.shape
    source = _usable(vectors.select(*keep, F.col(column).cast("array<double>").alias("_vector")))
    schema = ", ".join(f"`{name}` {vectors.schema[name].dataType.simpleString()}" for name in keep)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = whole_parts(batch.column(len(keep)), parts, width, scale)
            found = [nearest(cut[:, position], codebooks[position]) for position in range(parts)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                batch.columns[: len(keep)]
                + [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(sum(d for _, d in found))],
                names=[*keep, "code", "error"],
            )

    return source.mapInArrow(encode, f"{schema}, code string, error bigint")


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, joined by commas, by part, entry and position within the part."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress_vectors(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", label: str = "label") -> DataFrame:
    """One row per usable vector: its id, code, error, the summed error of its label, and the codebooks' digest.

    Vectors that are null, or hold a null, NaN or infinite component, are left out; an empty table gives no rows.
    Vectors shorter than the longest are filled up with zeros, and components beyond ``component_limit`` count
    as that limit.  Rows without an id are compressed like others and start a codebook only after all others.
    Rows that repeat an id or a vector each give a row.  ``label_error`` is null if it exceeds 64 bits.
    """
    codebooks = train_codebooks(vectors, column, order)
    coded = saved(encode_vectors(vectors, column, codebooks, (order, label)).toDF("vec_id", "label", "code", "error"), "vector_codes")
    labels = saved(coded.groupBy("label").agg(F.try_sum("error").alias("label_error")), "label_errors")
    return coded.join(labels, coded["label"].eqNullSafe(labels["label"])).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector in the ``embeddings`` table of a data folder."""
    return compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
