"""The scan consumer as a Structured Streaming job.

``start_ingest`` reads the scan topic from the earliest message and, every
trigger (30 seconds by default), takes the new messages as one micro-batch:

1. an empty batch is skipped;
2. the batch is decoded once and written to shared storage, valid and rejected messages apart, so a
   first batch that holds all a topic retains needs no cache, and a lost executor repeats only its own tasks;
3. rejected messages go to the quarantine table, one folder per batch id, written in overwrite mode so
   that a replayed batch replaces its own rows instead of adding copies, and so do alerts for bags
   newly delayed or lost, if a folder for them is named;
4. the last-arrived valid scan of every bag in the batch is added to the bag
   table in one commit, which is as large as the batch and not as the table
   (see ``sources.bag_table``);
5. the batch's input rows, valid and rejected messages, observed while it was decoded, are kept in
   a table of counts, if one is named;
6. optional ``on_commit`` callbacks renew reports from the table.

The table is compacted before a batch once enough others have gathered.

Progress is kept in a checkpoint, so a restart resumes after the last
committed batch.  If a failure strikes after the snapshot is published but
before the checkpoint records the batch, the batch is replayed; the upsert
is idempotent, so the replay leaves the same table.  Each batch's input row
count is published as the observed metric ``scan_batch`` in the query's
progress reports.

``bag_state_updates`` is the same fold kept in Spark's state store instead
of a table: a streaming aggregate in update mode that emits, after each
batch, the new current row of every bag the batch touched.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators import scans
from tagtrail.operators.history import delayed_lost_alerts
from tagtrail.schemas import SCAN_COLUMNS
from tagtrail.sources.scan_topic import spread_over_cores
from tagtrail.sources.bag_table import COMPACT_AFTER, BagTable
from tagtrail.sources.tables import with_load_metrics

log = logging.getLogger(__name__)

# Processing-time trigger of the consumer: a batch every 30 seconds.
DEFAULT_TRIGGER = {"processingTime": "30 seconds"}

BATCH_COUNTS = "batch_id bigint, input_rows bigint, valid bigint, rejected bigint"

#: Called after each commit with the table and the number of batches since its base.
OnCommit = Callable[[BagTable, int], None]


def _with_batch_metrics(raw: DataFrame) -> DataFrame:
    return raw.observe("scan_batch", F.count(F.lit(1)).alias("input_rows"))


def apply_scan_batch(
    batch: DataFrame,
    batch_id: int,
    table: BagTable,
    quarantine_root: str | None = None,
    on_commit: tuple[OnCommit, ...] = (),
    counts_root: str | None = None,
    source: str = "",
    alerts_root: str | None = None,
) -> int | None:
    """Apply one batch of raw messages to the bag table; returns the number of batches since its base.

    ``source`` tells batches of different streams apart.  Returns None for an empty batch, which changes nothing.
    """
    if batch.isEmpty():
        log.info("scan batch %s is empty; skipped", batch_id)
        return None
    if table.batches() >= COMPACT_AFTER:
        table.compact(source, but=batch_id)
    valid = F.col("reason").isNull()
    observed, counts = with_load_metrics(
        scans.decode_scans(spread_over_cores(batch)), f"scan_batch_{batch_id}", valid=valid, rejected=~valid
    )
    path = f"{table.root}/decoded/{uuid.uuid4().hex}"
    slim = observed.withColumn("value", F.when(~valid, F.col("value"))).withColumn("accepted", valid)
    slim.write.partitionBy("accepted").parquet(path)
    decoded = batch.sparkSession.read.schema(slim.schema).parquet(path)
    if quarantine_root is not None:
        rejected = scans.one_row_per_message(decoded.where("not accepted").select("seq", "value", "reason"))
        rejected.write.mode("overwrite").parquet(f"{quarantine_root}/batch={batch_id}")
    accepted = decoded.where("accepted").select(*SCAN_COLUMNS)
    if alerts_root is not None:
        alerts = delayed_lost_alerts(accepted, table.before_batch(accepted, source, batch_id))
        alerts.write.mode("overwrite").parquet(f"{alerts_root}/batch={batch_id}")
    version = table.add_scans(accepted, source, batch_id)
    counted = counts.get
    log.info(
        "scan batch %s: %s input rows, %s valid, %s rejected; batch %s since the table's base",
        batch_id,
        *(counted[key] for key in ("rows", "valid", "rejected")),
        version,
    )
    if counts_root is not None:
        row = (batch_id, counted["rows"], counted["valid"], counted["rejected"])
        batch.sparkSession.createDataFrame([row], BATCH_COUNTS).write.mode("overwrite").parquet(
            f"{counts_root}/batch={batch_id}"
        )
    for callback in on_commit:
        callback(table, version)
    return version


def start_ingest(
    raw: DataFrame,
    table: BagTable,
    checkpoint: str,
    quarantine_root: str | None = None,
    trigger: dict | None = None,
    on_commit: tuple[OnCommit, ...] = (),
    query_name: str | None = None,
    counts_root: str | None = None,
    alerts_root: str | None = None,
) -> StreamingQuery:
    """Start the consumer on a streaming frame of raw messages ``(seq, broker_ts, value)``.

    ``trigger`` takes the keyword arguments of ``DataStreamWriter.trigger``;
    use ``{"availableNow": True}`` for a backfill that stops when caught up.
    """
    table.ensure()
    source = hashlib.sha256(checkpoint.encode()).hexdigest()

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        apply_scan_batch(batch, batch_id, table, quarantine_root, on_commit, counts_root, source, alerts_root)

    writer = (
        _with_batch_metrics(raw)
        .writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def bag_updates(raw: DataFrame) -> DataFrame:
    """Streaming frame of changed bags: per batch, the current row of every bag it touched.

    Run it in ``update`` output mode.  State holds one row per bag and never
    expires, because bags are never deleted and late scans are always
    applied; at scale, use the RocksDB state store.
    """
    return scans.latest_per_bag(scans.valid_scans(scans.decode_scans(raw)))


def start_bag_updates(
    raw: DataFrame, target: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each batch's changed bags to ``target/batch=<id>`` (overwritten on replay)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return (
        bag_updates(raw)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def latest_emitted(updates: DataFrame) -> DataFrame:
    """The last emitted row per bag over all batches of an update stream."""
    return scans.latest_per_bag(updates.drop("batch"))
