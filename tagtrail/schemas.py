"""Declared schemas of every dataset the library reads or writes.

Nothing is inferred: sources are read with these schemas so that a dirty or
empty input never changes the shape of a result.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight keys of a scan message, in the order producers write them.
MESSAGE_FIELDS = (
    "baggage_id",
    "passenger_id",
    "scanner_location",
    "airport_code",
    "date",
    "time",
    "flight_number",
    "status",
)

# Keys a scan message must carry; flight_number alone may be absent.
REQUIRED_MESSAGE_FIELDS = tuple(f for f in MESSAGE_FIELDS if f != "flight_number")

# Raw scan topic as landed: arrival order, broker time and the message bytes.
RAW_SCANS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("broker_ts", TimestampType(), False),
        StructField("value", BinaryType(), True),
    ]
)

# Typed scan export that is published as messages.
SCAN_LOG = StructType(
    [
        StructField("scan_id", LongType(), False),
        StructField("baggage_id", StringType(), True),
        StructField("passenger_id", StringType(), True),
        StructField("scanner_location", StringType(), True),
        StructField("airport_code", StringType(), True),
        StructField("scan_ts", TimestampType(), True),
        StructField("flight_number", StringType(), True),
        StructField("status", StringType(), True),
    ]
)

# One row per bag: the current state table. Decoded scans share the columns.
BAG_COLUMNS = (
    "baggage_id",
    "passenger_id",
    "scanner_location",
    "airport_code",
    "date",
    "time",
    "flight_number",
    "status",
    "seq",
)

BAGS = StructType(
    [
        StructField("baggage_id", StringType(), False),
        StructField("passenger_id", StringType(), True),
        StructField("scanner_location", StringType(), True),
        StructField("airport_code", StringType(), True),
        StructField("date", DateType(), True),
        StructField("time", StringType(), True),
        StructField("flight_number", StringType(), True),
        StructField("status", StringType(), True),
        StructField("seq", LongType(), False),
    ]
)

SCAN_COLUMNS = ("seq",) + tuple(c for c in BAG_COLUMNS if c != "seq")

# Airport feed, one row per fetched page.
AIRPORT_PAGES = StructType(
    [
        StructField("page_offset", LongType(), False),
        StructField("fetched_at", TimestampType(), False),
        StructField("body", StringType(), False),
    ]
)

# Stored airport dimension, one row per code.
AIRPORTS = StructType(
    [
        StructField("iata_code", StringType(), False),
        StructField("airport_name", StringType(), True),
        StructField("latitude", DoubleType(), True),
        StructField("longitude", DoubleType(), True),
    ]
)

AIRPORT_COLUMNS = tuple(f.name for f in AIRPORTS.fields)

# Rejected scan messages and airport records.
SCAN_REJECTS = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("value", BinaryType(), True),
        StructField("reason", StringType(), False),
    ]
)

AIRPORT_REJECTS = StructType(
    [
        StructField("page_offset", LongType(), False),
        StructField("pos", IntegerType(), False),
        StructField("iata_code", StringType(), True),
        StructField("reason", StringType(), False),
    ]
)
