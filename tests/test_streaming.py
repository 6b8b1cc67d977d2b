"""Streams converge to the batch results for any batch split, restart and replay."""

from __future__ import annotations

import os
import time

import pytest
from helpers import bag_table, message, raw_messages, rows_of

from tagtrail.operators import scans as S
from tagtrail.plans import bags as jobs
from tagtrail.plans import inputs, publishing, streams
from tagtrail.sources.scan_topic import read_scan_stream
from tagtrail.sources.bag_table import BagTable
from tagtrail.streaming.ingest import apply_scan_batch, latest_emitted, start_bag_updates, start_ingest

CATCH_UP = {"availableNow": True}


def land_in_parts(spark, data_dir: str, folder: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Land the topic as ``parts`` files split by seq range, oldest first, one micro-batch each."""
    raw = inputs.scan_messages(spark, data_dir).orderBy("seq").collect()
    size = -(-len(raw) // parts)
    chunks = [raw[i : i + size] for i in range(0, len(raw), size)]
    for i, chunk in enumerate(chunks[start:stop], start=start):
        path = f"{folder}/part-{i:03d}.parquet"
        spark.createDataFrame(chunk, inputs.scan_messages(spark, data_dir).schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    time.sleep(0.01)


def run_ingest(spark, landing: str, table: BagTable, checkpoint: str, quarantine: str) -> None:
    raw = read_scan_stream(spark, landing, maxFilesPerTrigger="1", recursiveFileLookup="true")
    start_ingest(raw, table, checkpoint, quarantine, trigger=CATCH_UP).awaitTermination()


@pytest.fixture(scope="module")
def odd(test_data_root):
    return f"{test_data_root}/odd"


def seeded_table(spark, odd, root: str) -> BagTable:
    table = BagTable(spark, f"{root}/bags")
    table.seed(inputs.bag_state(spark, odd))
    return table


def test_many_batches_equal_one_batch(spark, odd, scratch):
    landing = f"{scratch}/landing"
    land_in_parts(spark, odd, landing, parts=4)
    table = seeded_table(spark, odd, scratch)
    run_ingest(spark, landing, table, f"{scratch}/checkpoint", f"{scratch}/quarantine")
    assert table.batches() == 4
    assert rows_of(table.read()) == rows_of(jobs.refreshed_bags(spark, odd))
    quarantined = spark.read.parquet(f"{scratch}/quarantine").drop("batch")
    assert rows_of(quarantined) == rows_of(jobs.rejected_scan_messages(spark, odd))


def test_restart_resumes_after_last_committed_batch(spark, odd, scratch):
    landing = f"{scratch}/landing"
    table = seeded_table(spark, odd, scratch)
    land_in_parts(spark, odd, landing, parts=5, stop=2)
    run_ingest(spark, landing, table, f"{scratch}/checkpoint", f"{scratch}/quarantine")
    assert table.batches() == 2
    land_in_parts(spark, odd, landing, parts=5, start=2)
    run_ingest(spark, landing, table, f"{scratch}/checkpoint", f"{scratch}/quarantine")
    assert table.batches() == 5
    assert rows_of(table.read()) == rows_of(jobs.refreshed_bags(spark, odd))


def test_replayed_batch_changes_nothing(spark, odd, scratch):
    table = seeded_table(spark, odd, scratch)
    raw = inputs.scan_messages(spark, odd)
    apply_scan_batch(raw, 0, table, f"{scratch}/quarantine")
    once = rows_of(table.read())
    apply_scan_batch(raw, 0, table, f"{scratch}/quarantine")
    assert rows_of(table.read()) == once
    assert spark.read.parquet(f"{scratch}/quarantine").count() == jobs.rejected_scan_messages(spark, odd).count()


def test_empty_batch_is_skipped(spark, odd, scratch):
    table = seeded_table(spark, odd, scratch)
    assert apply_scan_batch(inputs.scan_messages(spark, odd).limit(0), 0, table) is None
    assert table.batches() == 0


def test_changed_bag_stream_converges_to_rebuild(spark, odd, scratch):
    landing = f"{scratch}/landing"
    land_in_parts(spark, odd, landing, parts=3)
    raw = read_scan_stream(spark, landing, maxFilesPerTrigger="1", recursiveFileLookup="true")
    start_bag_updates(raw, f"{scratch}/updates", f"{scratch}/checkpoint", trigger=CATCH_UP).awaitTermination()
    updates = spark.read.parquet(f"{scratch}/updates")
    assert updates.select("batch").distinct().count() == 3
    # Each batch emits only the bags it touched.
    assert updates.count() < 3 * jobs.rebuild_bag_state(spark, odd).count()
    assert rows_of(latest_emitted(updates)) == rows_of(jobs.rebuild_bag_state(spark, odd))
    assert rows_of(S.latest_per_bag(jobs.topic_scans(spark, odd))) == rows_of(jobs.rebuild_bag_state(spark, odd))


def test_crash_after_publishing_a_batch_then_restart(spark, odd, scratch):
    landing = f"{scratch}/landing"
    land_in_parts(spark, odd, landing, parts=3)
    table = seeded_table(spark, odd, scratch)
    crashed = []

    def crash_once_after_second_batch(bags, version):
        # The snapshot of batch 1 is already published when this runs; the
        # checkpoint has not yet recorded the batch, so a restart replays it.
        if version == 2 and not crashed:
            crashed.append(version)
            raise RuntimeError("made-up crash for the test")

    def run():
        raw = read_scan_stream(spark, landing, maxFilesPerTrigger="1", recursiveFileLookup="true")
        query = start_ingest(
            raw, table, f"{scratch}/checkpoint", f"{scratch}/quarantine",
            trigger=CATCH_UP, on_commit=(crash_once_after_second_batch,),
        )
        query.awaitTermination()

    with pytest.raises(Exception):
        run()
    assert crashed == [2]
    run()
    assert rows_of(table.read()) == rows_of(jobs.refreshed_bags(spark, odd))
    quarantined = spark.read.parquet(f"{scratch}/quarantine").drop("batch")
    assert rows_of(quarantined) == rows_of(jobs.rejected_scan_messages(spark, odd))


def test_each_batch_reports_its_input_rows(spark, odd, scratch, caplog):
    import logging

    table = seeded_table(spark, odd, scratch)
    raw = inputs.scan_messages(spark, odd)
    with caplog.at_level(logging.INFO, logger="tagtrail.streaming.ingest"):
        apply_scan_batch(raw, 0, table, f"{scratch}/quarantine")
    assert f"scan batch 0: {raw.count()} input rows" in caplog.text


def test_published_stream_equals_batch_publish_for_any_split(spark, odd, scratch):
    from tagtrail.operators.scans import encode_scans
    from tagtrail.sources.scan_topic import read_scan_log_stream
    from tagtrail.streaming.publish import start_publish

    log = inputs.scan_log(spark, odd).orderBy("scan_id").collect()
    landing = f"{scratch}/scan_log"
    third = -(-len(log) // 3)
    for i in range(3):
        path = f"{landing}/part-{i}.parquet"
        spark.createDataFrame(log[i * third : (i + 1) * third], inputs.scan_log(spark, odd).schema).coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            os.utime(os.path.join(path, name), (2_000_000 + i, 2_000_000 + i))
    stream = read_scan_log_stream(spark, landing, maxFilesPerTrigger="1", recursiveFileLookup="true")
    start_publish(stream, f"{scratch}/topic", f"{scratch}/checkpoint", trigger=CATCH_UP).awaitTermination()
    published = spark.read.parquet(f"{scratch}/topic")
    assert rows_of(published) == rows_of(encode_scans(inputs.scan_log(spark, odd)))


def made_up_scan(seq: int, status: str) -> str:
    return message(
        baggage_id="BAG1", passenger_id="P", scanner_location="Desk", airport_code="QHB", date="2026-03-02",
        time=f"10:00:{seq:02d}", flight_number="FL1", status=status,
    )


def test_message_repeated_in_a_later_batch_changes_nothing(spark, scratch):
    table = BagTable(spark, f"{scratch}/bags")
    stored = ("BAG1", "P", "Desk", "AAA", None, None, "FL1", "Loaded on Plane", 99)
    table.seed(bag_table(spark, [stored, ("BAG2", *stored[1:])]))
    messages = raw_messages(spark, [made_up_scan(1, "Lost"), made_up_scan(2, "Picked Up")])

    def state():
        return {row.baggage_id: row.status for row in table.read().collect()}

    expected = {"BAG1": "Picked Up", "BAG2": "Loaded on Plane"}
    apply_scan_batch(messages, 0, table)
    assert state() == expected
    apply_scan_batch(messages.where("seq = 1"), 1, table)
    assert state() == expected
    table.compact()
    assert state() == expected and table.batches() == 0
    apply_scan_batch(messages.where("seq = 1"), 2, table)
    assert state() == expected


def test_batch_writes_only_the_bags_it_touches(spark, odd, scratch):
    table = seeded_table(spark, odd, scratch)
    apply_scan_batch(raw_messages(spark, [made_up_scan(1, "Lost"), made_up_scan(2, "Lost")]), 0, table)
    newest = max(os.scandir(f"{scratch}/bags/bags"), key=lambda entry: entry.stat().st_mtime)
    assert spark.read.parquet(newest.path).count() == 1


@pytest.fixture(scope="module")
def folder_tables(spark, odd, tmp_path_factory):
    """The odd tables, each stored as a folder of several part files."""
    folder = tmp_path_factory.mktemp("folders")
    for name in ("scan_messages", "scan_log", "bag_state", "airport_pages", "airport_locations"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("stream", "batch"),
    [
        (streams.ingest_scan_stream, jobs.refreshed_bags),
        (streams.bag_state_updates, jobs.rebuild_bag_state),
        (streams.publish_scan_stream, publishing.encoded_scan_log),
        (streams.live_delayed_lost_rate, jobs.current_delayed_lost_rate),
    ],
    ids=lambda job: job.__name__,
)
def test_streams_read_tables_of_several_files(spark, odd, folder_tables, stream, batch):
    assert rows_of(stream(spark, folder_tables)) == rows_of(batch(spark, odd))
