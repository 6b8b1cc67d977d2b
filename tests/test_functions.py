"""Column helpers: coordinate truthiness and readability, calendar and clock checks."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tagtrail.functions import (
    coordinate_kind,
    coordinate_text,
    exact_object,
    is_calendar_date,
    is_clock_time,
    is_decimal_text,
    is_truthy_coordinate,
    parse_wrapped,
)

# (JSON value of a coordinate, truthy, readable as a decimal number)
COORDINATES = [
    ('"41.25"', True, True),
    ('"0"', True, True),
    ('""', False, False),
    ("0", False, True),
    ("0.0", False, True),
    ("-0", False, True),
    ("58.003089", True, True),
    ("-99", True, True),
    ("null", False, False),
    ('"abc"', True, False),
    ('"12,5"', True, False),
    ('"N/A"', True, False),
    ('" 12.5 "', True, True),
    ('"1e3"', True, True),
    ('".5"', True, True),
    ('"5."', True, True),
    ('"+7"', True, True),
    ('"--7"', True, False),
]


@pytest.fixture(scope="module")
def coordinates(spark):
    bodies = [(i, '{"latitude": %s}' % value) for i, (value, _, _) in enumerate(COORDINATES)]
    bodies.append((len(COORDINATES), "{}"))
    df = spark.createDataFrame(bodies, "i INT, body STRING")
    obj = exact_object(parse_wrapped(F.col("body")), F.col("body"))
    rows = df.select(
        "i",
        coordinate_kind(obj, "latitude").alias("kind"),
        coordinate_text(obj, "latitude").alias("text"),
    ).select(
        "i", "kind", "text",
        is_truthy_coordinate(F.col("kind"), F.col("text")).alias("truthy"),
        ((F.col("kind") == "number") | is_decimal_text(F.col("text"))).alias("readable"),
    )
    return {r["i"]: r for r in rows.collect()}


@pytest.mark.parametrize("index", range(len(COORDINATES)))
def test_truthiness_and_readability(coordinates, index):
    value, truthy, readable = COORDINATES[index]
    row = coordinates[index]
    assert row["truthy"] is truthy, value
    if truthy:
        assert bool(row["readable"]) is readable, value
    expected_kind = "none" if value == "null" else ("string" if value.startswith('"') else "number")
    assert row["kind"] == expected_kind
    if expected_kind == "string":
        assert row["text"] == json.loads(value)


def test_absent_coordinate_is_none(coordinates):
    row = coordinates[len(COORDINATES)]
    assert row["kind"] == "none" and row["text"] is None and row["truthy"] is False


@pytest.mark.parametrize(
    "text, ok",
    [("2026-03-02", True), ("2024-02-29", True), ("2026-02-29", False), ("2026-3-02", False),
     ("02026-03-02", False), ("2026-03-02 ", False), ("0000-01-01", False), ("9999-12-31", True)],
)
def test_calendar_dates(spark, text, ok):
    assert spark.range(1).select(is_calendar_date(F.lit(text))).first()[0] is ok


@pytest.mark.parametrize(
    "text, ok",
    [("00:00:00", True), ("23:59:59", True), ("24:00:00", False), ("12:60:00", False), ("12:00:60", False),
     ("1:00:00", False), ("12:00", False), ("12:00:00.0", False), ("١٢:٠٠:٠٠", False)],
)
def test_clock_times(spark, text, ok):
    assert spark.range(1).select(is_clock_time(F.lit(text))).first()[0] is ok
