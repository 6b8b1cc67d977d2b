"""Long repeated passages, found with suffix arrays by prefix-free parsing.

A suffix array of the whole corpus would have one entry per byte.  Prefix-free parsing needs far fewer:

1. **Parse.**  A rolling hash picks triggers in every text, and the triggers cut it into phrases.  The
   trigger of a position is the smallest hash in the window after it, so it depends on nothing but the
   passage that starts there: equal passages have their trigger at the same place.
2. **Fold.**  For each trigger, the passages that belong to it share their middle, from the trigger on.
   Triggers with a middle that occurs once are done.  Where a middle always has the same surroundings
   (copies), all its passages repeat.  Only the rest is compared byte by byte, one of each kind.
3. **Order.**  What follows the triggers (the parse) and what precedes them (ends of dictionary phrases,
   read backwards) are sorted, with the lengths of common prefixes between neighbours.  A passage is the
   end of a phrase followed by the text from its trigger, so its place in corpus order is the pair of its
   places in these two suffix arrays, and passages are equal when both pairs of prefixes are.

Matches never cross documents.  Copies are folded before anything is compared, so a comparison grows
with the number of different surroundings of a passage, not with its copies.  A middle in very many
surroundings (a notice on millions of pages) would still fill one task; Spark counts its passages instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.llm.texts import possible_matches, read_documents, saved, whole_text

PASSAGE_BYTES = 400
#: Positions among which a trigger has the smallest hash.
TRIGGER_WINDOW = 256
#: Bytes that the trigger's hash covers.
TRIGGER_BYTES = 12
#: Positions of a text that are parsed at once.
BLOCK = 1 << 20
#: Kinds of surroundings that one task compares, on average.
TASK_CONTEXTS = 100_000
#: Triggers with one middle up to which a single task compares their surroundings.
MIDDLE_TRIGGERS = 50_000

_BASE = 0x9E3779B97F4A7C15
_SIZE = BLOCK + 4 * PASSAGE_BYTES + TRIGGER_WINDOW


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, and a random odd value per byte."""

    def __init__(self) -> None:
        def powers(base: int) -> np.ndarray:
            factors = np.full(_SIZE, base, np.uint64)
            factors[0] = 1
            return np.cumprod(factors, dtype=np.uint64)

        self.up, self.down = powers(_BASE), powers(pow(_BASE, -1, 2**64))
        self.value = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the high bits of a product over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def parse_block(data: np.ndarray, powers: _Powers, length: int = PASSAGE_BYTES) -> tuple[np.ndarray, ...]:
    """The triggers of all passages in a piece of text.

    Returns, per trigger, its position, the first and last start of its passages, a hash of their common
    middle and a hash of their whole extent.
    """
    size, starts = len(data), len(data) - length + 1
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(powers.value[data] * powers.up[:size], out=total[1:])
    window = min(TRIGGER_WINDOW, length // 2)
    reach = starts + window - 1
    hashes = _mixed((total[TRIGGER_BYTES : reach + TRIGGER_BYTES] - total[:reach]) * powers.down[:reach])
    # The position in the low bits settles ties and leads back from the minimum to its place.
    low = np.uint64((1 << _SIZE.bit_length()) - 1)
    keys = (hashes & ~low) | np.arange(reach, dtype=np.uint64)
    keys = np.concatenate([keys, np.full(-reach % window, 2**64 - 1, np.uint64)]).reshape(-1, window)
    ahead = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()[:starts]
    behind = np.minimum.accumulate(keys, axis=1).ravel()[window - 1 : window - 1 + starts]
    trigger = (np.minimum(ahead, behind) & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    last = np.append(first[1:], starts) - 1
    at = trigger[first]
    middle = _mixed((total[at + length - window + 1] - total[at]) * powers.down[at])
    extent = _mixed((total[last + length] - total[first]) * powers.down[first] + (last - first).astype(np.uint64))
    return at, first, last, middle, extent


TRIGGERS = "doc_id bigint, at bigint, first bigint, last bigint, middle bigint, extent bigint"


def parse_texts(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """The triggers of every text, positions in bytes from its start; short texts have none."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        names = [column.split()[0] for column in TRIGGERS.split(", ")]
        for batch in batches:
            found, ids = [], []
            for doc_id, body in zip(batch.column("doc_id").to_pylist(), batch.column("body")):
                data = np.frombuffer(body.as_py(), np.uint8)
                for start in range(0, len(data) - length + 1, BLOCK):
                    parts = parse_block(data[start : start + BLOCK + length - 1], powers, length)
                    found.append([*(x + start for x in parts[:3]), *(x.view(np.int64) for x in parts[3:])])
                    ids += [doc_id] * len(parts[0])
            if found:
                columns = [pa.array(ids, pa.int64())] + [pa.array(np.concatenate(x)) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    source = documents.select("doc_id", whole_text().cast("binary").alias("body"))
    return source.mapInArrow(parse, TRIGGERS)


def suffix_order(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each text in sorted order, and the common prefix of each sorted one with the one before."""
    order = sorted(range(len(texts)), key=texts.__getitem__)
    ranks = np.empty(len(texts), np.int64)
    ranks[order] = np.arange(len(texts))
    common = np.zeros(len(texts), np.int64)
    for k in range(1, len(order)):
        a, b = texts[order[k - 1]], texts[order[k]]
        size = min(len(a), len(b))
        if a[:size] == b[:size]:
            common[k] = size
        else:
            differ = np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size)
            common[k] = differ.argmax()
    return ranks, common


def repeated_offsets(
    before: list[bytes], after: list[bytes], nearest: np.ndarray, uses: np.ndarray, length: int = PASSAGE_BYTES
) -> list[list[tuple[int, int]]]:
    """For triggers with the text before and after them: how far before them repeated passages start.

    Passages of trigger k start between ``nearest[k]`` and ``len(before[k])`` bytes before it, and
    ``uses[k]`` triggers of the corpus are like it.  Returns ranges (nearest, farthest), both included.
    """
    parse_rank, parse_common = suffix_order(after)
    phrase_rank, phrase_common = suffix_order([text[::-1] for text in before])
    farthest = np.array([len(text) for text in before], np.int64)
    ranges: list[list[tuple[int, int]]] = [[] for _ in before]
    open_since = np.full(len(before), -1)
    for back in range(int(farthest.max(initial=0)) + 2):
        here = np.flatnonzero((nearest <= back) & (back <= farthest))
        # Texts have the same number when they agree in the bytes that the passage takes of them.
        left = np.cumsum(phrase_common < back)[phrase_rank[here]]
        right = np.cumsum(parse_common < length - back)[parse_rank[here]]
        _, group = np.unique(left * (len(before) + 1) + right, return_inverse=True)
        repeated = np.zeros(len(before), bool)
        repeated[here] = np.bincount(group, uses[here])[group] > 1 if len(here) else False
        for k in np.flatnonzero(repeated & (open_since < 0)):
            open_since[k] = back
        for k in np.flatnonzero(~repeated & (open_since >= 0)):
            ranges[k].append((int(open_since[k]), back - 1))
            open_since[k] = -1
    return ranges


def _cut_contexts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """From texts with a list of triggers, the text before and after each trigger."""
    schema = pa.schema(
        [(name, pa.int64()) for name in ("middle", "extent", "uses", "nearest")]
        + [("before", pa.binary()), ("after", pa.binary())]
    )
    for batch in batches:
        for body, triggers in zip(batch.column("body"), batch.column("triggers")):
            text = body.as_py()
            rows = [
                {
                    "middle": t["middle"],
                    "extent": t["extent"],
                    "uses": t["uses"],
                    "nearest": t["at"] - t["last"],
                    "before": text[t["first"] : t["at"]],
                    "after": text[t["at"] : t["last"] + length],
                }
                for t in triggers.as_py()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def _compare_contexts(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The repeated passages of each kind of trigger in this task."""
    received = list(batches)
    if not received:
        return
    table = pa.Table.from_batches(received)
    ranges = repeated_offsets(
        table["before"].to_pylist(), table["after"].to_pylist(), table["nearest"].to_numpy(), table["uses"].to_numpy(), length
    )
    rows = [
        {"middle": m, "extent": e, "near": near, "far": far}
        for m, e, found in zip(table["middle"].to_pylist(), table["extent"].to_pylist(), ranges)
        for near, far in found
    ]
    yield pa.RecordBatch.from_pylist(
        rows, schema=pa.schema([(name, pa.int64()) for name in ("middle", "extent", "near", "far")])
    )


def count_passages(contexts: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """The repeated passages of triggers whose surroundings are too many for one task.

    Takes the same rows as the comparison in a task and finds the same ranges.  Every passage becomes a
    row with its SHA-256, and a grouped sum tells which ones occur more than once.
    """
    size = F.octet_length("before")
    back = F.col("back")
    passages = saved(
        contexts.withColumn("back", F.explode(F.sequence(F.col("nearest").cast("int"), size))).select(
            "middle",
            "extent",
            "uses",
            "back",
            F.sha2(
                F.concat(F.substr("before", size - back + 1, back), F.substr("after", F.lit(1), F.lit(length) - back)), 256
            ).alias("passage"),
        ),
        "crowded_passages",
    )
    repeated = saved(passages.groupBy("passage").agg(F.sum("uses").alias("n")).where("n > 1").select("passage"), "repeated_passages")
    # Offsets in a row without a gap keep the same distance to their row number.
    order = Window.partitionBy("middle", "extent").orderBy("back")
    return (
        passages.join(repeated, "passage")
        .select("middle", "extent", "back", (back - F.row_number().over(order)).alias("run"))
        .groupBy("middle", "extent", "run")
        .agg(F.min("back").cast("bigint").alias("near"), F.max("back").cast("bigint").alias("far"))
        .drop("run")
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's repeated stretches and cut them out."""
    for batch in batches:
        rows = []
        for doc_id, body, found in zip(batch.column("doc_id").to_pylist(), batch.column("body"), batch.column("spans")):
            text, spans, kept, at = body.as_py(), [], [], 0
            for start, end in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": start, "end": end})
            for span in spans:
                kept.append(text[at : span["start"]])
                at = span["end"]
            kept.append(text[at:])
            rows.append({"doc_id": doc_id, "n_bytes": len(text), "spans": spans, "kept": b"".join(kept)})
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_pylist(
            rows, schema=pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())])
        )


def remove_repeated_passages(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Cut out every byte that a repeated string of ``length`` bytes covers.

    One row per document: doc_id, n_bytes, spans (what was cut, as byte ranges) and kept (the bytes that
    remain; a cut may split a character).  Every occurrence goes, the first included, wherever the
    string starts again, be it in the same text and overlapping.  A null text is empty.  Rows that
    repeat a doc_id must repeat its text; each then counts as an occurrence.  A row without doc_id keeps
    its text and does not count.
    """
    triggers = saved(parse_texts(documents.where("doc_id is not null"), length), "passage_triggers")
    middles = triggers.groupBy("middle").agg(
        F.count(F.lit(1)).alias("uses"), (F.min("extent") != F.max("extent")).alias("mixed")
    )
    # Saved before the join: Spark can split a common middle's rows only if no aggregate shares their stage.
    crowded = F.col("mixed") & (F.col("uses") > MIDDLE_TRIGGERS)
    middles = saved(
        middles.where("uses > 1").select("middle", "mixed", crowded.alias("crowded")), "repeated_middles"
    )
    repeated = saved(triggers.join(middles, "middle"), "repeated_triggers")
    mixed = repeated.where("mixed")
    texts = documents.select("doc_id", whole_text().cast("binary").alias("body"))

    def contexts(chosen: DataFrame) -> DataFrame:
        """One trigger of each kind, with the text before and after it."""
        kinds = chosen.groupBy("middle", "extent").agg(
            F.count(F.lit(1)).alias("uses"), F.min(F.struct("doc_id", "at", "first", "last")).alias("one")
        )
        by_document = kinds.groupBy(F.col("one.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("middle", "extent", "uses", "one.at", "one.first", "one.last")).alias("triggers")
        )
        by_document = saved(by_document, "document_triggers")
        concerned = possible_matches(texts, "doc_id", by_document)[0].dropDuplicates(["doc_id"])
        with_triggers = concerned.join(by_document, "doc_id").select("body", "triggers")
        return with_triggers.mapInArrow(
            lambda batches: _cut_contexts(batches, length),
            "middle bigint, extent bigint, uses bigint, nearest bigint, before binary, after binary",
        )

    tasks = max(
        int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(mixed.count() / TASK_CONTEXTS)
    )
    found = (
        contexts(mixed.where("not crowded"))
        .repartition(tasks, "middle")
        .mapInArrow(lambda batches: _compare_contexts(batches, length), "middle bigint, extent bigint, near bigint, far bigint")
    )
    if not middles.where("crowded").isEmpty():
        found = found.unionByName(count_passages(contexts(mixed.where("crowded")), length))
    spans = saved(
        repeated.where("not mixed")
        .select("doc_id", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
        .union(
            mixed.join(found, ["middle", "extent"]).select(
                "doc_id", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + length).alias("end")
            )
        )
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("spans")),
        "passage_spans",
    )
    concerned, whole = possible_matches(texts, "doc_id", spans)
    marked = concerned.join(spans, "doc_id", "left").unionByName(whole, allowMissingColumns=True)
    return marked.mapInArrow(
        _remove_spans, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document of a data folder loses to repeated passages, and the SHA-256 of the rest."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
