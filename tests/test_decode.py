"""Scan message decoding: each reject reason, the N/A default and the exact-object rule."""

from __future__ import annotations

import pytest
from brute import decode, latest_per_bag
from helpers import message, raw_messages, rows_of

from tagtrail.operators import scans as S
from tagtrail.plans import bags as jobs
from tagtrail.plans import inputs

# Message bodies made up for the test, with the reason each must get.
GOOD = message(
    baggage_id="BAG1", passenger_id="PAX1", scanner_location="Desk", airport_code="IST",
    date="2026-03-02", time="08:00:00", flight_number="FL1", status="Checked-in",
)
CASES = [
    (GOOD, None),
    ("  " + GOOD + "\n\t", None),
    (GOOD[:-1] + ', "device": {"id": "X", "fw": [1, 2]}, "weight": 21.5}', None),
    (GOOD.replace('"FL1"', "null"), None),
    (GOOD.replace('"FL1"', '""'), None),
    (GOOD.replace(', "flight_number": "FL1"', ""), None),
    (GOOD.replace("Desk", "Zone \\u00d1 Desk"), None),
    (GOOD.replace("Desk", "Zone Ñ Desk"), None),
    (GOOD.replace("IST", " ist"), None),
    (GOOD.replace('"2026-03-02"', "null").replace('"08:00:00"', "null"), None),
    (None, "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ("null", "malformed"),
    ("[]", "malformed"),
    ('"BAG1"', "malformed"),
    (GOOD[:40], "malformed"),
    (GOOD + " " + GOOD, "malformed"),
    (GOOD + "garbage", "malformed"),
    (GOOD + "}", "malformed"),
    (GOOD + "\x00", "malformed"),
    ("[" + GOOD + "]", "malformed"),
    (GOOD.encode("utf-8").replace(b"Desk", b"D\xff\xfesk"), "malformed"),
    (GOOD.replace('"BAG1"', "12345"), "malformed"),
    (GOOD.replace('"FL1"', "101"), "malformed"),
    (GOOD.replace('"Checked-in"', '{"s": 1}'), "malformed"),
    (GOOD.replace('"Checked-in"', "true").replace(', "time": "08:00:00"', ""), "malformed"),
    (GOOD.replace(', "time": "08:00:00"', ""), "missing_field"),
    (GOOD.replace('"baggage_id": "BAG1", ', ""), "missing_field"),
    (GOOD.replace('"BAG1"', "null"), "null_key"),
    (GOOD.replace('"BAG1"', "null").replace(', "status": "Checked-in"', ""), "missing_field"),
    (GOOD.replace("2026-03-02", "2026-02-30"), "bad_timestamp"),
    (GOOD.replace("2026-03-02", "2026-13-01"), "bad_timestamp"),
    (GOOD.replace("2026-03-02", "2026-3-2"), "bad_timestamp"),
    (GOOD.replace("2026-03-02", ""), "bad_timestamp"),
    (GOOD.replace("2026-03-02", "0000-01-01"), "bad_timestamp"),
    (GOOD.replace("08:00:00", "25:00:00"), "bad_timestamp"),
    (GOOD.replace("08:00:00", "12:61:00"), "bad_timestamp"),
    (GOOD.replace("08:00:00", "7:5"), "bad_timestamp"),
    (GOOD.replace("08:00:00", "08:00:00\\n"), "bad_timestamp"),
    (GOOD.replace("08:00:00", "08:00:00\n"), "malformed"),
    (GOOD.replace("08:00:00", "08:00:00.5"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    return S.decode_scans(raw_messages(spark, [body for body, _ in CASES])).orderBy("seq").collect()


@pytest.mark.parametrize("index", range(len(CASES)))
def test_reason(decoded, index):
    body, reason = CASES[index]
    assert decoded[index]["reason"] == reason, body
    raw = body.encode("utf-8") if isinstance(body, str) else body
    assert decode(raw)[0] == reason


def test_valid_fields_kept_exactly(decoded):
    by_seq = {r["seq"]: r for r in decoded}
    assert by_seq[4]["flight_number"] is None
    assert by_seq[5]["flight_number"] == ""
    assert by_seq[6]["flight_number"] == "N/A"
    assert by_seq[7]["scanner_location"] == "Zone Ñ Desk"
    assert by_seq[8]["scanner_location"] == "Zone Ñ Desk"
    assert by_seq[9]["airport_code"] == " ist"
    assert by_seq[10]["date"] is None and by_seq[10]["time"] is None
    assert str(by_seq[1]["date"]) == "2026-03-02"


def test_rejected_rows_keep_their_bytes(decoded):
    for row, (body, reason) in zip(decoded, CASES):
        if reason is not None:
            raw = body.encode("utf-8") if isinstance(body, str) else body
            assert (bytes(row["value"]) if row["value"] is not None else None) == raw
            assert row["baggage_id"] is None


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_whole_topic_matches_plain_python(spark, test_data_root, folder):
    data_dir = f"{test_data_root}/{folder}"
    raw = inputs.scan_messages(spark, data_dir).select("seq", "value").collect()
    expected_reasons = {}
    for seq, value in raw:
        expected_reasons[seq] = decode(bytes(value) if value is not None else None)[0]
    got = dict(jobs.rejected_scan_messages(spark, data_dir).select("seq", "reason").collect())
    assert got == {s: r for s, r in expected_reasons.items() if r is not None}
    valid = {r["seq"] for r in jobs.decode_scan_messages(spark, data_dir).select("seq").collect()}
    assert valid == {s for s, r in expected_reasons.items() if r is None}

    expected = latest_per_bag([(s, bytes(v) if v is not None else None) for s, v in raw])
    rebuilt = jobs.rebuild_bag_state(spark, data_dir).collect()
    assert {r["baggage_id"]: r.asDict() for r in rebuilt} == expected


def test_ingest_counts_law(spark, test_data_root):
    counts = dict(jobs.scan_ingest_counts(spark, f"{test_data_root}/odd").collect())
    assert set(counts) == {"input", "distinct", "valid", "malformed", "missing_field", "null_key", "bad_timestamp"}
    assert counts["distinct"] == sum(counts[k] for k in ("valid", "malformed", "missing_field", "null_key", "bad_timestamp"))
    assert counts["input"] >= counts["distinct"]


def test_empty_topic_counts_are_zero(spark):
    counts = S.decode_scans(raw_messages(spark, []))
    assert rows_of(counts) == []
