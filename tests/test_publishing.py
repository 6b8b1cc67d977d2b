"""Encoding typed scans as messages: UTC date and time, nulls kept, and the round trip."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tagtrail.operators import scans as S
from tagtrail.plans import inputs, publishing
from tagtrail.schemas import SCAN_LOG

UTC = dt.timezone.utc


def scan_log(spark, rows):
    return spark.createDataFrame(rows, SCAN_LOG)


def test_utc_date_time_whatever_the_session_zone(spark):
    # Made-up scans near midnight and before 1970; the session zone is not UTC.
    rows = [
        (1, "BAG1", "PAX1", "Desk", "IST", dt.datetime(2026, 3, 29, 23, 59, 59, 999999, tzinfo=UTC), "FL1", "Lost"),
        (2, "BAG2", "PAX2", "Desk", "IST", dt.datetime(2026, 3, 30, 0, 0, 0, tzinfo=UTC), None, None),
        (3, "BAG3", None, None, None, None, None, None),
        (4, "BAG4", "PAX4", "Gate", "SAW", dt.datetime(1969, 12, 31, 23, 59, 58, 500000, tzinfo=UTC), "", "Delayed"),
    ]
    got = {r["scan_id"]: (r["date"], r["time"]) for r in S.with_scan_date_time(scan_log(spark, rows)).collect()}
    assert got[1] == (dt.date(2026, 3, 29), "23:59:59")
    assert got[2] == (dt.date(2026, 3, 30), "00:00:00")
    assert got[3] == (None, None)
    assert got[4] == (dt.date(1969, 12, 31), "23:59:58")


def test_messages_keep_nulls_and_decode_back(spark):
    rows = [
        (1, "BAG1", "PAX1", 'Zone "Ñ" \\ Desk', "IST", dt.datetime(2026, 3, 2, 8, 0, 1, 250000, tzinfo=UTC), None, "Lost"),
        (2, None, "PAX2", "Desk", "IST", dt.datetime(2026, 3, 2, 8, 0, 2, tzinfo=UTC), "FL2", "Lost"),
        (3, "BAG3", None, None, None, None, "", None),
    ]
    messages = S.encode_scans(scan_log(spark, rows)).orderBy("scan_id").collect()
    bodies = [json.loads(bytes(m["value"]).decode("utf-8")) for m in messages]
    assert all(list(b) == list(S.MESSAGE_FIELDS) for b in bodies)
    assert bodies[0]["flight_number"] is None and bodies[0]["time"] == "08:00:01"
    assert bodies[2]["date"] is None and bodies[2]["time"] is None

    raw = S.encode_scans(scan_log(spark, rows)).select(F.col("scan_id").alias("seq"), "value")
    decoded = {r["seq"]: r for r in S.decode_scans(raw).collect()}
    assert decoded[1]["reason"] is None and decoded[1]["flight_number"] is None
    assert decoded[1]["scanner_location"] == 'Zone "Ñ" \\ Desk'
    assert decoded[2]["reason"] == "null_key"
    assert decoded[3]["reason"] is None and decoded[3]["flight_number"] == ""


def test_whole_export_round_trips(spark, test_data_root):
    data_dir = f"{test_data_root}/odd"
    published = publishing.publish_scan_log(spark, data_dir)
    log = inputs.scan_log(spark, data_dir)
    assert published.count() == log.count()
    decoded = S.decode_scans(published.select(F.col("scan_id").alias("seq"), "value"))
    expected = S.with_scan_date_time(log).select(
        F.col("scan_id").alias("seq"), *[c for c in S.MESSAGE_FIELDS]
    ).filter(F.col("baggage_id").isNotNull())
    got = decoded.filter(F.col("reason").isNull()).select("seq", *S.MESSAGE_FIELDS)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert decoded.filter(F.col("reason").isNotNull()).select("reason").distinct().collect() in ([], [("null_key",)])
