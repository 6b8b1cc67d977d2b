"""Reports on neglected bags, passengers and days, and repeated JSON keys, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from helpers import bag_table, message, pages, raw_messages, rows_of

from tagtrail.operators import airports as A
from tagtrail.operators import reports as R
from tagtrail.operators import scans as S

DAY = dt.date(2026, 3, 29)


def bag(tag, passenger, status, date=DAY, time="00:00:00", airport="QHB", seq=1):
    return (tag, passenger, "Desk", airport, date, time, "FL1", status, seq)


def test_stale_bags(spark):
    bags = bag_table(
        spark,
        [
            bag("exactly-24-hours", "P", "Lost"),
            bag("older", "P", "Lost", dt.date(2026, 3, 28), "23:59:59"),
            bag("no-status", None, None, dt.date(2026, 3, 1)),
            bag("picked-up", "P", "Picked Up", dt.date(2026, 3, 1)),
            bag("other-spelling", "P", "picked up", dt.date(2026, 3, 1)),
            bag("no-date", "P", "Lost", None),
            bag("no-time", "P", "Lost", dt.date(2026, 3, 1), None),
            bag("bad-time", "P", "Lost", dt.date(2026, 3, 1), "25:00:00"),
        ],
    )
    found = S.stale_bags(bags, "2026-03-30 00:00:00", 24, "Picked Up").select("baggage_id", "last_scan")
    assert rows_of(found) == [
        ("no-status", "2026-03-01 00:00:00"),
        ("older", "2026-03-28 23:59:59"),
        ("other-spelling", "2026-03-01 00:00:00"),
    ]


def test_affected_passengers(spark):
    statuses = [("A", "Delayed"), ("A", "Lost"), ("A", None), ("B", "In Transit"), ("C", "lost"), (None, "Lost"), ("a", "Lost")]
    bags = bag_table(spark, [bag(f"BAG{k}", *pair) for k, pair in enumerate(statuses)])
    assert rows_of(R.affected_passengers(bags)) == [("A", 3, 1, 1), ("a", 1, 0, 1)]


def test_daily_rate_counts_a_bag_once_per_day_and_airport(spark):
    scans = bag_table(
        spark,
        [
            bag("BAG1", "P", "Lost", seq=1),
            bag("BAG1", "P", "Picked Up", seq=2),
            bag("BAG2", "P", None, seq=3),
            bag("BAG1", "P", "Delayed", airport=None, seq=4),
            bag("BAG1", "P", "In Transit", date=None, seq=5),
        ],
    )
    assert set(rows_of(R.daily_delayed_lost_rate(scans))) == {
        (DAY, "QHB", 2, 1, 50.0),
        (DAY, None, 1, 1, 100.0),
        (None, "QHB", 1, 0, 0.0),
    }


def test_repeated_keys_take_the_last_value_and_trailing_text_is_malformed(spark):
    # Made-up messages: valid JSON with repeated keys, and text after the object.
    fields = dict(
        baggage_id="BAG1", passenger_id="P", scanner_location="Desk", airport_code="QHB", date="2026-03-02",
        time="10:00:00", flight_number="FL1", status="Lost",
    )
    body = message(**fields)
    bodies = [body[:-1] + ', "status": "Delayed"}', body[:-1] + ', "x": 1, "x": 2}', body + ',1] x', body + " {}", body + ' ,"m"]']
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    found = S.decode_scans(raw_messages(spark, bodies)).orderBy("seq").select("reason", "status").collect()
    assert [tuple(row) for row in found] == [(None, "Delayed"), (None, "Lost")] + [("malformed", None)] * 3


def test_page_with_repeated_key_does_not_end_the_feed_and_booleans_are_no_coordinates(spark):
    record = '{"iata_code": "AAA", "iata_code": "BBB", "airport_name": "N", "latitude": "1", "longitude": 2}'
    flag = '{"iata_code": "CCC", "latitude": true, "longitude": true}'
    parsed = A.parse_pages(pages(spark, [f'{{"data": [{record}, {flag}]}}', f'{{"data": [{record}]}}', '{"data": []}']))
    assert rows_of(A.page_record_counts(parsed)) == [(0, 2), (100, 1)]
    outcomes = A.classify_airports(A.flatten_airports(parsed)).select("iata_code", "outcome")
    assert rows_of(outcomes) == [("BBB", "valid"), ("BBB", "valid"), ("CCC", "skipped")]


def test_kafka_records_are_keyed_by_bag(spark):
    scan = (1, "BAG1", "P", "Desk", "QHB", dt.datetime(2026, 3, 2, 10), "FL1", "Lost")
    columns = "scan_id long, baggage_id string, passenger_id string, scanner_location string, airport_code string, scan_ts timestamp, flight_number string, status string"
    records = S.kafka_records(spark.createDataFrame([scan], columns))
    assert records.columns == ["key", "value"] and records.first().key == "BAG1"
