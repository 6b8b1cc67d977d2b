"""Scan messages: decoding, rejection reasons, per-bag state and encoding.

A scan message is one UTF-8 JSON object with the eight keys of
``MESSAGE_FIELDS``.  The current state of a bag is the last valid scan to
*arrive* (greatest ``seq``), not the one with the latest event time, and it
replaces the stored row entirely, nulls included.

Every transform here is a DataFrame-to-DataFrame function, so the same code
serves a batch backfill, a micro-batch of a stream and a test.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.clock import is_clock_time, parse_calendar_date, utc_date, utc_time
from tagtrail.functions.json import accept_repeated_keys, exact_object, json_kind, object_fields, parse_wrapped
from tagtrail.operators.rows import rows_where
from tagtrail.schemas import BAG_COLUMNS, MESSAGE_FIELDS, REQUIRED_MESSAGE_FIELDS, SCAN_COLUMNS

# Rejection reasons, in the order they are tested: the first that applies wins.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
NULL_KEY = "null_key"
BAD_TIMESTAMP = "bad_timestamp"
REJECT_REASONS = (MALFORMED, MISSING_FIELD, NULL_KEY, BAD_TIMESTAMP)

# Flight number stored when a message has no flight_number key at all.
NO_FLIGHT = "N/A"

# JSON kinds a message field may hold: a string or null.
_TEXT_KINDS = ("STRING", "VOID")


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def decode_scans(raw: DataFrame) -> DataFrame:
    """Decode every raw message row into typed scan columns and a reject reason.

    Input columns: ``seq`` and ``value`` (message bytes); others are dropped.
    Output: ``seq``, ``value``, ``reason`` (null for a valid message) and the
    eight typed fields, which are null for rejected messages.  Repeated rows
    of one message stay repeated; callers that need one row per message
    de-duplicate on ``seq`` where the de-duplication is cheapest for them.
    """
    accept_repeated_keys(raw)
    text = F.col("value").cast("string")
    # The parse sits in a projection of its own and every later test reads
    # its result, so each message is parsed once.
    wrapped = raw.select("seq", "value", F.when(F.is_valid_utf8(text), parse_wrapped(text)).alias("_wrapped"))
    parsed = wrapped.select("seq", "value", exact_object(F.col("_wrapped"), text).alias("_obj"))
    obj = F.col("_obj")
    fields = parsed.select("seq", "value", "_obj", object_fields(obj, MESSAGE_FIELDS).alias("_f"))
    kinds = fields.select(
        "seq",
        "value",
        "_obj",
        *[json_kind(F.col(f"_f.{k}")).alias(f"_kind_{k}") for k in MESSAGE_FIELDS],
        *[F.col(f"_f.{k}").cast("string").alias(f"_text_{k}") for k in MESSAGE_FIELDS],
    )

    def kind(k: str) -> Column:
        return F.col(f"_kind_{k}")

    def text_of(k: str) -> Column:
        return F.col(f"_text_{k}")

    wrong_type = _any([kind(k).isNotNull() & ~kind(k).isin(*_TEXT_KINDS) for k in MESSAGE_FIELDS])
    missing = _any([kind(k).isNull() for k in REQUIRED_MESSAGE_FIELDS])
    date_value = parse_calendar_date(text_of("date"))
    bad_time = (text_of("date").isNotNull() & date_value.isNull()) | (
        text_of("time").isNotNull() & ~is_clock_time(text_of("time"))
    )
    reason = (
        F.when(obj.isNull() | wrong_type, F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(kind("baggage_id") == "VOID", F.lit(NULL_KEY))
        .when(bad_time, F.lit(BAD_TIMESTAMP))
    )
    flight = F.when(kind("flight_number").isNull(), F.lit(NO_FLIGHT)).otherwise(text_of("flight_number"))
    staged = kinds.select(
        "seq",
        "value",
        reason.alias("reason"),
        *[text_of(k).alias(k) for k in MESSAGE_FIELDS if k not in ("date", "flight_number")],
        date_value.alias("date"),
        flight.alias("flight_number"),
    )
    valid = F.col("reason").isNull()
    return staged.select(
        "seq",
        "value",
        "reason",
        *[F.when(valid, F.col(c)).alias(c) for c in SCAN_COLUMNS if c != "seq"],
    )


def valid_scans(decoded: DataFrame) -> DataFrame:
    """Typed scans of the accepted messages, one row per input row."""
    return rows_where(decoded, F.col("reason").isNull(), list(SCAN_COLUMNS))


def rejected_scans(decoded: DataFrame) -> DataFrame:
    """Rejected messages with their bytes unchanged and the reason, one row per input row."""
    return rows_where(decoded, F.col("reason").isNotNull(), ["seq", "value", "reason"])


def one_row_per_message(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows with equal ``seq`` are copies of one message."""
    return df.dropDuplicates(["seq"])


def latest_per_bag(scans: DataFrame, columns: Iterable[str] = BAG_COLUMNS) -> DataFrame:
    """The last-arrived scan of each bag: its id and the given columns of that scan.

    An aggregate with a map-side partial step: a bag that holds a large
    share of all scans (a scanner self-test tag, say) is reduced to one row
    per map task before the shuffle, so no task receives the whole group.
    Repeated deliveries need no prior de-duplication, since copies carry the
    same ``seq`` and the same fields.
    """
    others = [c for c in columns if c != "baggage_id"]
    return (
        scans.groupBy("baggage_id")
        .agg(F.max_by(F.struct(*others), F.col("seq")).alias("_row"))
        .select("baggage_id", *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def unkeyed_bag_state(records: DataFrame) -> DataFrame:
    """Current state of every bag from a topic whose messages have no keys.

    One bag's scans are then spread over partitions, so offsets alone do not order them: the last arrival
    is the one with the latest broker time, then the highest partition and offset.  Takes the columns
    ``timestamp``, ``partition``, ``offset`` and ``value`` of a Kafka source.
    """
    arrival = F.struct("timestamp", "partition", "offset")
    latest = latest_per_bag(valid_scans(decode_scans(records.select(arrival.alias("seq"), "value"))))
    return latest.select(*[c for c in BAG_COLUMNS if c != "seq"], "seq.partition", "seq.offset")


def upsert_bags(current: DataFrame, scans: DataFrame, columns: Iterable[str] = BAG_COLUMNS) -> DataFrame:
    """Apply scans to a bag table: each bag's last-arrived scan replaces its whole row.

    A report that needs few ``columns`` names them, so that only those are shuffled.

    Bags without scans keep their stored row; no bag is removed.  The stored
    ``seq`` plays no part, so a scan replaces the row even when the table
    was written by a later message.  Written as one union and one grouped
    aggregate (a single shuffle on ``baggage_id``) instead of a join of the
    table with the scans' own aggregate.  Applying the same scans twice gives
    the same table.
    """
    others = [c for c in columns if c != "baggage_id"]
    needed = list(dict.fromkeys(["baggage_id", "seq", *others]))
    tagged = current.select(*needed, F.lit(0).alias("_from_scan")).unionByName(
        scans.select(*needed, F.lit(1).alias("_from_scan"))
    )
    return (
        tagged.groupBy("baggage_id")
        .agg(F.max_by(F.struct(*others), F.struct("_from_scan", "seq")).alias("_row"))
        .select("baggage_id", *[F.col(f"_row.{c}").alias(c) for c in others])
    )


def bag_changes(current: DataFrame, scans: DataFrame) -> DataFrame:
    """Stored against refreshed airport and status for every bag with a valid scan.

    ``is_new`` marks bags the stored table does not hold yet; their old
    values are null.  One union and one aggregate, as in ``upsert_bags``.
    """
    tagged = current.select("baggage_id", "airport_code", "status", "seq", F.lit(0).alias("_from_scan")).unionByName(
        scans.select("baggage_id", "airport_code", "status", "seq", F.lit(1).alias("_from_scan"))
    )
    stored = F.col("_from_scan") == 0
    scanned = F.col("_from_scan") == 1
    agg = tagged.groupBy("baggage_id").agg(
        F.max(F.when(stored, F.struct("airport_code", "status"))).alias("_old"),
        F.max_by(F.struct("airport_code", "status"), F.when(scanned, F.col("seq"))).alias("_new"),
        F.count_if(stored).alias("_stored_rows"),
        F.count_if(scanned).alias("_scans"),
    )
    return agg.filter(F.col("_scans") > 0).select(
        "baggage_id",
        (F.col("_stored_rows") == 0).alias("is_new"),
        F.col("_old.airport_code").alias("old_airport_code"),
        F.col("_new.airport_code").alias("new_airport_code"),
        F.col("_old.status").alias("old_status"),
        F.col("_new.status").alias("new_status"),
    )


def event_text(date: Column, time: Column) -> Column:
    """A scan's event instant as ``yyyy-MM-dd HH:mm:ss`` text, null when date or time is missing."""
    return F.when(date.isNotNull() & time.isNotNull(), F.concat_ws(" ", date.cast("string"), time))


def stale_bags(bags: DataFrame, reference: str, hours: int, final_status: str) -> DataFrame:
    """Bags last scanned more than ``hours`` before a UTC time whose status is not the final one.

    Both times are compared as UTC date and time text, so the session's time zone plays no part.  Bags
    without a date or a valid time of day are left out.
    """
    limit = (datetime.fromisoformat(reference) - timedelta(hours=hours)).isoformat(" ")
    last = event_text(F.col("date"), F.when(is_clock_time(F.col("time")), F.col("time")))
    return (
        bags.withColumn("last_scan", last)
        .where((F.col("last_scan") < limit) & ~F.col("status").eqNullSafe(F.lit(final_status)))
        .select(
            "baggage_id", "passenger_id", "airport_code", "scanner_location", "flight_number", "status", "last_scan"
        )
    )


def late_arriving_scans(scans: DataFrame) -> DataFrame:
    """Bags whose last-arrived scan is older in event time than another of their scans.

    These are the bags an event-time ordering would put in the wrong state.
    Event text sorts like the instant it names, so plain string ``max`` is
    the latest event.
    """
    with_event = scans.select("baggage_id", "seq", event_text(F.col("date"), F.col("time")).alias("_event"))
    agg = with_event.groupBy("baggage_id").agg(
        F.max_by(F.struct("seq", "_event"), F.col("seq")).alias("_last"),
        F.max("_event").alias("newest_event"),
    )
    return agg.filter(
        F.col("_last._event").isNotNull() & (F.col("_last._event") < F.col("newest_event"))
    ).select(
        "baggage_id",
        F.col("_last.seq").alias("last_seq"),
        F.col("_last._event").alias("last_event"),
        "newest_event",
    )


def with_scan_date_time(df: DataFrame, ts_col: str = "scan_ts") -> DataFrame:
    """Add the UTC ``date`` and whole-second UTC ``time`` that scan messages carry."""
    ts = F.col(ts_col)
    return df.withColumn("date", utc_date(ts)).withColumn("time", utc_time(ts))


def encode_scans(scans: DataFrame, ts_col: str = "scan_ts", key_col: str = "scan_id") -> DataFrame:
    """Turn typed scans into eight-key JSON messages, one per row.

    Output: ``key_col`` and ``value`` (UTF-8 JSON bytes).  Nulls are written
    as JSON null, never dropped, because a missing ``flight_number`` key
    would be read back as ``N/A``.
    """
    dated = with_scan_date_time(scans, ts_col)
    payload = F.struct(
        *[
            (F.col(k).cast("string") if k == "date" else F.col(k)).alias(k)
            for k in MESSAGE_FIELDS
        ]
    )
    return dated.select(
        key_col,
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )


def kafka_records(scans: DataFrame) -> DataFrame:
    """Typed scans as records for a Kafka topic, keyed by bag so that one partition keeps a bag's order."""
    return encode_scans(scans, key_col="baggage_id").withColumnRenamed("baggage_id", "key")
