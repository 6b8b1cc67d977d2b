"""Reports that follow bags from scan to scan, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from helpers import BROKER_START, airport_table, bag_table, message, pages, raw_messages, rows_of

from tagtrail.operators import airports as A
from tagtrail.operators import history as H
from tagtrail.operators import scans as S
from tagtrail.plans.dashboard import build_dashboard
from tagtrail.sources.bag_table import BagTable
from tagtrail.streaming.ingest import BATCH_COUNTS, apply_scan_batch

DAY = dt.date(2026, 3, 2)


def scan(seq, tag, time, airport="QHB", status="In Transit", date=DAY):
    return (tag, "P", "Desk", airport, date, time, "FL1", status, seq)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_previous_scan_for_any_block_size(spark, block):
    rng = random.Random(block)
    rows = [(seq, rng.choice(["SELFTEST", "SELFTEST", "A", "B"])) for seq in range(60) if rng.random() < 0.7]
    last, expected = {}, []
    for seq, tag in rows:
        expected.append((seq, tag, last.get(tag)))
        last[tag] = seq
    scans = spark.createDataFrame(rows + rows[::3], "seq long, baggage_id string")
    found = H.with_previous_scan(scans, block).select("seq", "baggage_id", "previous.seq")
    assert rows_of(found) == sorted(expected, key=repr)


def test_dwell_times(spark):
    scans = [
        scan(1, "BAG1", "10:00:00"),
        scan(2, "BAG1", "10:01:00"),
        scan(3, "BAG1", "10:00:30"),  # late: back in time
        scan(4, "BAG1", "10:00:30"),
        scan(5, "BAG1", "10:10:00", "AAA"),  # travelled
        scan(6, "BAG1", None, "AAA"),
        scan(7, "BAG1", "10:20:00", "AAA"),
        scan(8, "BAG2", "23:59:50", None),
        scan(9, "BAG2", "23:59:55", None),
        scan(10, "BAG3", "23:59:50", "AAA"),
        scan(11, "BAG3", "00:00:10", "AAA", date=dt.date(2026, 3, 3)),
    ]
    found = H.bag_dwell_times(bag_table(spark, scans + scans[:2]))
    assert rows_of(found) == [("AAA", 1, 20.0, 20.0), ("QHB", 2, 30.0, 30.0)]


def test_recovery_of_delayed_and_lost_bags(spark):
    scans = [
        scan(1, "BAG1", "10:00:00", status="Delayed"),
        scan(2, "BAG1", "10:05:00", "AAA", "Lost"),
        scan(3, "BAG1", "10:10:00", "AAA", None),  # ends the case of QHB
        scan(4, "BAG1", "10:20:00", "AAA", "Lost"),  # never recovered
        scan(5, "BAG2", "10:00:00", status="lost"),
        scan(6, "BAG2", "10:00:00", status="Lost"),
        scan(7, "BAG2", "09:00:00", status="Picked Up"),  # back in time
        scan(8, "BAG2", "11:00:00", None, "Delayed"),
        scan(9, "BAG2", None, None, "Picked Up"),
        scan(10, "BAG3", "10:00:00", status="Lost"),
        scan(11, "BAG3", "10:20:00"),
    ]
    found = H.delayed_lost_recovery(bag_table(spark, scans + scans[3:7]))
    assert set(rows_of(found)) == {("AAA", 1, 0, None), ("QHB", 3, 3, 900.0), (None, 1, 1, None)}


@pytest.mark.parametrize(
    ("body", "reason"),
    [
        ("", "not_an_object"),
        ("null", "not_an_object"),
        ('{"data": []} x', "not_an_object"),
        ('{"error": {"data": []}}', "missing_data"),
        ('{"Data": [1]}', "missing_data"),
        (' {"data": null} ', "empty_data"),
        ('{"data": [1], "data": []}', "empty_data"),
        ('{"data": {}}', "not_an_array"),
        ('{"data": ""}', "not_an_array"),
    ],
)
def test_why_the_feed_ended(spark, body, reason):
    # Made-up feed pages: a full one, the page under test, and one that comes too late to matter.
    parsed = A.parse_pages(pages(spark, ['{"data": [{}]}', body, "no JSON"]))
    assert rows_of(A.feed_end_reason(parsed)) == [(100, reason)]


def test_feed_without_an_end(spark):
    assert rows_of(A.feed_end_reason(A.parse_pages(pages(spark, ['{"data": [{}]}'])))) == [(None, None)]
    assert rows_of(A.feed_end_reason(A.parse_pages(pages(spark, [])))) == [(None, None)]


def test_unkeyed_topic_takes_the_latest_broker_time(spark):
    # Made-up records: the highest offset and partition belong to the older message.
    def body(status):
        fields = dict.fromkeys(("passenger_id", "scanner_location", "airport_code", "date", "time"))
        return bytearray(message(baggage_id="BAG1", status=status, **fields).encode())

    later = BROKER_START + dt.timedelta(seconds=1)
    rows = [(BROKER_START, 3, 900, body("old")), (later, 0, 5, body("low")), (later, 1, 2, body("new")), (later, 2, 1, bytearray(b"{}"))]
    records = spark.createDataFrame(rows + rows[:1], "timestamp timestamp, partition int, offset long, value binary")
    assert rows_of(S.unkeyed_bag_state(records).select("status", "partition", "offset")) == [("new", 1, 2)]


def test_dashboard_table_for_one_airport(spark):
    bags = bag_table(spark, [scan(1, "A", None, status="Lost"), scan(2, "B", None), scan(3, "C", None, "AAA")])
    airports = airport_table(spark, [("QHB", "Hub", 1.0, 2.0), ("AAA", "Other", 3.0, 4.0)])
    share = pytest.approx(200 / 3)
    found = {tuple(row)[:2]: tuple(row)[2:] for row in build_dashboard(bags, airports, "QHB").as_table().collect()}
    assert found == {
        ("status_distribution", 0): ("In Transit", 1, None, None, None, None, None),
        ("status_distribution", 1): ("Lost", 1, None, None, None, None, None),
        ("delayed_lost_rate", 0): ("QHB", 2, 1, 50.0, None, None, None),
        ("airport_map_points", 0): ("QHB", 2, None, 50.0, "Hub", 1.0, 2.0),
        ("airport_distribution", 0): ("QHB", 2, None, share, None, None, None),
        ("airport_distribution", 1): ("AAA", 1, None, pytest.approx(100 / 3), None, None, None),
        ("airport_choices", 0): ("All", None, None, None, None, None, None),
        ("airport_choices", 1): ("AAA", None, None, None, None, None, None),
        ("airport_choices", 2): ("QHB", None, None, None, None, None, None),
    }
    elsewhere = build_dashboard(bags, airports, "ZZZ").as_table()
    assert {row.report for row in elsewhere.collect()} == {"airport_distribution", "airport_choices"}


def test_counts_of_each_batch(spark, scratch):
    fields = dict.fromkeys(("passenger_id", "scanner_location", "airport_code", "date", "time", "status"))
    good = message(baggage_id="BAG1", **fields)
    table = BagTable(spark, f"{scratch}/bags")
    table.ensure()
    for batch_id, bodies in [(0, [good, "x", good]), (1, ["{}"]), (2, []), (1, ["{}"])]:
        apply_scan_batch(raw_messages(spark, bodies), batch_id, table, f"{scratch}/bad", counts_root=f"{scratch}/counts")
    counts = spark.read.schema(BATCH_COUNTS).parquet(f"{scratch}/counts").drop("batch")
    assert rows_of(counts) == [(0, 3, 2, 1), (1, 1, 0, 1)]
