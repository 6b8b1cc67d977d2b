"""What the corpus operators share: reading documents, running a function per text, saving steps."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.session import run_dir
from tagtrail.sources.tables import table_path

#: The white space that separates words: space and \x09-\x0D.  ``bytes.split()`` uses the same set.
WHITE_SPACE = " \t\n\x0b\f\r"

#: Size of the table that tells which rows a join may concern; it has at most a 64th as many rows.
FILTER_BITS = 2**23

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<float>": pa.list_(pa.float32()),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def whole_text() -> Column:
    """The text column, with null read as an empty text."""
    return F.coalesce(F.col("text"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """The text with the letters A-Z, and no others, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def training_fold(buckets: int, held_out: int) -> Column:
    """True for documents to learn from: crc32 of the id's text modulo ``buckets`` is not ``held_out``."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets != held_out


def saved(frame: DataFrame, name: str) -> DataFrame:
    """The frame written as a table in the shared work folder and read back.

    Steps that are read more than once go through here, so no later stage computes them again and
    a lost executor costs only its running tasks.  The files stay until the work folder is cleared.
    """
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def possible_matches(rows: DataFrame, key: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether their ``key`` may occur in the column of that name in ``keys``.

    The first part holds every row that matches and a few others, the second only rows that do not match, among
    them those without a key.  The test is a table of ``FILTER_BITS`` bits, however many keys there are, so it can be
    broadcast: large rows that a join would not change need not be shuffled for it.
    """
    word, mask = "hash div 64", "shiftleft(1L, cast(hash % 64 as int))"
    bits = keys.select(F.expr(f"pmod(xxhash64(`{key}`), {FILTER_BITS}L)").alias("hash"))
    table = saved(
        bits.groupBy(F.expr(word).alias("filter_word")).agg(F.bit_or(F.expr(mask)).alias("filter_mask")), "key_filter"
    )
    own = F.pmod(F.xxhash64(rows[key]), F.lit(FILTER_BITS).cast("bigint"))
    bit = F.call_function("shiftrightunsigned", table["filter_mask"], (own % 64).cast("int")).bitwiseAND(F.lit(1))
    matches = rows[key].isNotNull() & (F.shiftright(own, 6) == table["filter_word"]) & (bit == 1)
    return rows.join(F.broadcast(table), matches, "left_semi"), rows.join(F.broadcast(table), matches, "left_anti")


def without_ids(documents: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``removed``, with their own columns; those without doc_id stay.

    Only documents that may have to go are shuffled, and not the texts of all others.
    """
    ids = saved(removed.select("doc_id").distinct(), "removed_ids")
    likely, others = possible_matches(documents, "doc_id", ids)
    return others.unionByName(likely.join(ids, "doc_id", "left_anti")).select(*documents.columns)


def map_texts(
    documents: DataFrame,
    build: Callable[[], Callable[[bytes], tuple]],
    columns: dict[str, str],
    keep: tuple[str, ...] = ("doc_id",),
) -> DataFrame:
    """Run a function over every whole text: the ``keep`` columns followed by its results.

    ``build`` runs once per task and returns the function, which takes the text as UTF-8 bytes and
    returns one value for each of ``columns`` (name to SQL type).  Texts are read one at a time.
    """
    source = documents.select(*keep, whole_text().cast("binary").alias("_body"))
    kept = ", ".join(f"`{name}` {source.schema[name].dataType.simpleString()}" for name in keep)
    types = [ARROW_TYPES[kind] for kind in columns.values()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = build()
        for batch in batches:
            rows = [measure(body.as_py()) for body in batch.column("_body")]
            values = zip(*rows) if rows else [()] * len(types)
            made = [pa.array(list(value), type=kind) for value, kind in zip(values, types)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(name) for name in keep] + made, names=[*keep, *columns]
            )

    schema = ", ".join([kept] + [f"`{name}` {kind}" for name, kind in columns.items()])
    return source.mapInArrow(run, schema)
