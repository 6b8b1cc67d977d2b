"""The stored bag table: buckets, its log, counts kept by changes, and topics without keys."""

from __future__ import annotations

import pytest
from helpers import airport_table, bag_table, message, raw_messages, rows_of
from pyspark.sql import functions as F

from tagtrail.operators import reports, scans
from tagtrail.plans import inputs
from tagtrail.schemas import AIRPORTS, BAGS
from tagtrail.sources import bag_table as stored
from tagtrail.sources.bag_table import BagTable
from tagtrail.sources.scan_topic import UNKEYED_ARRIVAL, unkeyed_messages
from tagtrail.sources.tables import SnapshotTable
from tagtrail.streaming import ingest
from tagtrail.streaming.ingest import apply_scan_batch
from tagtrail.streaming.live import report_publisher


@pytest.fixture(scope="module")
def odd(test_data_root):
    return f"{test_data_root}/odd"


def scan(bag: str, airport: str | None, status: str | None) -> str:
    """A made-up scan message."""
    return message(
        baggage_id=bag, passenger_id="P", scanner_location="Desk", airport_code=airport, date="2026-03-02",
        time="10:00:00", flight_number="FL1", status=status,
    )


def stored_bags(spark, count: int):
    return bag_table(spark, [(f"BAG{i}", "P", "Desk", "AAA", None, None, "FL1", "In Transit", i) for i in range(count)])


def test_counts_follow_the_bags_for_any_split_and_after_repeats(spark, odd, scratch):
    table = BagTable(spark, f"{scratch}/bags")
    table.seed(inputs.bag_state(spark, odd))
    messages = inputs.scan_messages(spark, odd)
    parts = [messages.where(F.crc32(F.col("seq").cast("string")) % 3 == k) for k in range(3)]
    for batch, part in enumerate([parts[0], parts[1], parts[0], parts[2]]):
        apply_scan_batch(part, batch, table)
        assert rows_of(table.status_counts()) == rows_of(reports.bag_status_counts(table.read()))
    apply_scan_batch(parts[2], 3, table)  # the last batch once more, as after a failure
    table.compact()
    assert rows_of(table.status_counts()) == rows_of(reports.bag_status_counts(table.read()))


def test_bag_leaves_its_old_group(spark, scratch):
    table = BagTable(spark, f"{scratch}/bags")
    table.seed(stored_bags(spark, 2))
    apply_scan_batch(raw_messages(spark, [scan("BAG1", None, "Lost"), scan("BAG1", "BBB", "Lost"), scan("NEW", None, None)]), 0, table)
    assert rows_of(table.status_counts()) == [("AAA", "In Transit", 1), ("BBB", "Lost", 1), (None, None, 1)]


def test_a_batch_reads_and_compaction_rewrites_only_touched_buckets(spark, scratch, monkeypatch):
    table = BagTable(spark, f"{scratch}/bags", buckets=8)
    table.seed(stored_bags(spark, 200))
    read = []
    look_up = BagTable._stored

    def watched(self, entries, buckets=None):
        found = look_up(self, entries, buckets)
        if entries[0].kind == stored.BASE:
            # The condition on buckets chooses folders, so other buckets' files are never opened.
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "bucket#" in plan.split("PartitionFilters: [")[1].split("]")[0]
            read.extend(row[0] for row in found.select(F.input_file_name()).distinct().collect())
        return found

    monkeypatch.setattr(BagTable, "_stored", watched)
    apply_scan_batch(raw_messages(spark, [scan("BAG7", "BBB", "Lost")]), 0, table)
    bucket = {path.split("bucket=")[1].split("/")[0] for path in read}
    assert len(bucket) == 1
    first = next(entry for entry in table._entries() if entry.kind == stored.BASE)
    read.clear()
    table.compact()
    assert {path.split("bucket=")[1].split("/")[0] for path in read} == bucket
    bases = {entry.folder: entry.buckets for entry in table._entries() if entry.kind == stored.BASE}
    assert len(bases.pop(first.folder)) == 7 and [list(map(str, found)) for found in bases.values()] == [list(bucket)]
    assert table.read().count() == 200


def test_repeated_batch_replaces_its_entry_and_batches_are_folded(spark, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "COMPACT_AFTER", 3)
    table = BagTable(spark, f"{scratch}/bags")
    table.seed(stored_bags(spark, 5))
    for batch in (0, 0, 1, 1):
        apply_scan_batch(raw_messages(spark, [scan(f"BAG{batch}", "BBB", "Lost")], first_seq=batch + 1), batch, table, source="a")
    assert table.batches() == 2
    apply_scan_batch(raw_messages(spark, [scan("BAG3", "BBB", "Lost")]), 1, table, source="b")
    assert table.batches() == 3
    # The next batch folds the others first, and a repeated batch all but itself.
    apply_scan_batch(raw_messages(spark, [scan("BAG3", "BBB", "Lost")]), 1, table, source="b")
    assert table.batches() == 1
    assert rows_of(table.status_counts()) == [("AAA", "In Transit", 2), ("BBB", "Lost", 3)]


def test_topic_without_keys_for_any_split(spark, odd, scratch):
    # One bag's messages are spread over four partitions that each count their own offsets.
    partition = (F.col("seq") % 4).cast("int")
    records = inputs.scan_messages(spark, odd).dropDuplicates(["seq"]).select(
        F.col("broker_ts").alias("timestamp"), partition.alias("partition"), (F.col("seq") - partition * 7).alias("offset"), "value"
    )
    table = BagTable(spark, f"{scratch}/bags", arrival=UNKEYED_ARRIVAL)
    table.ensure()
    for batch, own in enumerate((3, 0, 2, 1, 3)):
        apply_scan_batch(unkeyed_messages(records.where(F.col("partition") == own)), batch, table, f"{scratch}/bad")
    found = table.read().select(*[c for c in BAGS.names if c != "seq"], "seq.partition", "seq.offset")
    assert rows_of(found) == rows_of(scans.unkeyed_bag_state(records))


def test_airport_loaded_between_batches_appears_in_the_next_report(spark, scratch):
    table = BagTable(spark, f"{scratch}/bags")
    table.seed(stored_bags(spark, 1))
    airports = SnapshotTable(spark, f"{scratch}/airports", AIRPORTS)
    airports.write(airport_table(spark, [("AAA", "First", 1.0, 2.0)]))

    def report(counts, known):
        return reports.airport_summary_from_counts(reports.located_status_counts(counts, known))

    target = SnapshotTable(spark, f"{scratch}/report", report(table.status_counts(), airports.read()).schema)
    publish = report_publisher(target, report, airports.read)
    apply_scan_batch(raw_messages(spark, [scan("NEW", "BBB", "Lost")]), 0, table, on_commit=(publish,))
    assert [row.airport_code for row in target.read().collect()] == ["AAA"]
    airports.write(airport_table(spark, [("AAA", "First", 1.0, 2.0), ("BBB", "Second", 3.0, 4.0)]))
    apply_scan_batch(raw_messages(spark, [scan("NEW2", "AAA", "Lost")], first_seq=2), 1, table, on_commit=(publish,))
    assert [row.airport_code for row in target.read().collect()] == ["AAA", "BBB"]
