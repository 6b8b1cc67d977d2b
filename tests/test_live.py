"""Alerts and the live dashboard: the same result for any split, and expected rows for small inputs."""

from __future__ import annotations

import pytest
from helpers import message, raw_messages, rows_of
from test_streaming import land_in_parts

from tagtrail.operators import history, scans
from tagtrail.plans import airport_load, inputs, streams
from tagtrail.plans import bags as jobs
from tagtrail.plans.dashboard import build_dashboard
from tagtrail.sources.bag_table import BagTable
from tagtrail.streaming import ingest
from tagtrail.streaming.ingest import apply_scan_batch


@pytest.fixture(scope="module")
def odd(test_data_root):
    return f"{test_data_root}/odd"


def expected_alerts(spark, odd) -> set[tuple]:
    status = {row.baggage_id: row.status for row in inputs.bag_state(spark, odd).collect()}
    found = set()
    for row in sorted(set(jobs.topic_scans(spark, odd).collect()), key=lambda row: row.seq):
        if row.status in ("Delayed", "Lost") and row.status != status.get(row.baggage_id):
            found.add((row.seq, row.baggage_id, row.status, status.get(row.baggage_id)))
        status[row.baggage_id] = row.status
    return found


def test_alerts_for_any_split_and_after_repeats(spark, odd, scratch, monkeypatch):
    monkeypatch.setattr(ingest, "COMPACT_AFTER", 2)
    table = BagTable(spark, f"{scratch}/bags")
    table.seed(inputs.bag_state(spark, odd))
    messages = inputs.scan_messages(spark, odd)
    first, last = messages.selectExpr("min(seq)", "max(seq)").first()
    cuts = [first, first + (last - first) // 3, first + (last - first) // 2, last + 1]
    parts = [messages.where(f"seq >= {a} and seq < {b}") for a, b in zip(cuts, cuts[1:])]
    # The second batch is repeated after a failure, and the first one's messages arrive again later.
    for batch, part in ((0, 0), (1, 1), (1, 1), (2, 0), (3, 2), (3, 2)):
        apply_scan_batch(parts[part], batch, table, alerts_root=f"{scratch}/alerts")
    alerts = spark.read.parquet(f"{scratch}/alerts").select("seq", "baggage_id", "status", "previous_status")
    assert alerts.count() > 0
    assert sorted(map(tuple, alerts.collect()), key=repr) == sorted(expected_alerts(spark, odd), key=repr)


def test_alert_job_over_a_data_folder(spark, odd):
    found = streams.delayed_lost_alerts(spark, odd).select("seq", "baggage_id", "status", "previous_status")
    assert {tuple(row) for row in found.collect()} == expected_alerts(spark, odd)


def test_live_dashboard_equals_the_reports_over_the_final_tables(spark, odd, scratch):
    # Scans and pages arrive in several batches each.
    land_in_parts(spark, odd, f"{scratch}/scan_messages.parquet", parts=2)
    pages = inputs.airport_pages(spark, odd)
    for k in range(2):
        pages.where(f"page_offset div 100 % 2 = {k}").coalesce(1).write.parquet(f"{scratch}/airport_pages.parquet/part-{k}.parquet")
    inputs.bag_state(spark, odd).write.parquet(f"{scratch}/bag_state.parquet")
    inputs.airport_locations(spark, odd).write.parquet(f"{scratch}/airport_locations.parquet")
    found = streams.live_dashboard(spark, scratch, maxFilesPerTrigger="1", recursiveFileLookup="true")
    expected = build_dashboard(jobs.refreshed_bags(spark, odd), airport_load.loaded_airports(spark, odd)).as_table()
    assert rows_of(found) == rows_of(expected)


def test_unscreened_bags(spark):
    def scan(bag: str, time: str, status: str, place: str = "Gate") -> str:
        """A made-up scan message."""
        return message(
            baggage_id=bag, passenger_id="P", scanner_location=place, airport_code="QHB", date="2026-03-02",
            time=time, flight_number="FL1", status=status,
        )

    bodies = [
        scan("CLEARED", "10:00:00", "Loaded on Plane"),
        scan("CLEARED", "10:00:00", "Security Cleared"),  # arrived late, but at the same time
        scan("LATE", "10:00:00", "Loaded on Plane", "second"),
        scan("LATE", "09:00:00", "Loaded on Plane", "first"),
        scan("LATE", "09:30:00", "Security Cleared"),
        scan("NEVER", "11:00:00", "Loaded on Plane", "one"),
        scan("NEVER", "11:00:00", "Loaded on Plane", "two"),
        scan("NEVER", "08:00:00", "security cleared"),
        scan("WAITING", "08:00:00", "Checked-in"),
    ]
    found = history.unscreened_bags(scans.valid_scans(scans.decode_scans(raw_messages(spark, bodies))))
    assert rows_of(found) == [
        ("LATE", "P", "QHB", "first", "FL1", "2026-03-02 09:00:00", "2026-03-02 09:30:00"),
        ("NEVER", "P", "QHB", "one", "FL1", "2026-03-02 11:00:00", None),
    ]
