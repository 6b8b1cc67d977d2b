"""Airport feed: paging, flattening, coordinate checks and the insert-only load.

The feed is a run of JSON pages requested at offsets 0, 100, 200, ...  It
ends at the first page that is not an object with a non-empty ``data``
array; that page and every later one are ignored, while a short page does
not end it.  Records pass when both coordinates are truthy, and the first
passing record of a code is kept for good: later records and later loads
never update a stored airport.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtrail.functions.coordinates import coordinate_kind, coordinate_text, is_decimal_text, is_truthy_coordinate
from tagtrail.functions.json import accept_repeated_keys, exact_object, field_kind, field_text, parse_wrapped
from tagtrail.operators.rows import rows_where
from tagtrail.schemas import AIRPORT_COLUMNS

NULL_KEY = "null_key"
BAD_COORDINATE = "bad_coordinate"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Every page with its parsed ``data`` array and whether it ends the feed.

    Output: ``page_offset``, ``data`` (ARRAY<VARIANT> or null), ``ends_feed`` and ``kind``, the JSON kind
    of the data ('' when the page has none, null when it is not exactly one JSON object).
    """
    accept_repeated_keys(pages)
    wrapped = pages.select("page_offset", "body", parse_wrapped(F.col("body")).alias("_wrapped"))
    parsed = wrapped.select("page_offset", exact_object(F.col("_wrapped"), F.col("body")).alias("_obj"))
    data_kind = field_kind(F.col("_obj"), "data")
    data = F.when(
        data_kind.startswith("ARRAY"),
        F.try_variant_get(F.col("_obj"), "$.data", "array<variant>"),
    )
    kind = F.when(F.col("_obj").isNotNull(), F.coalesce(data_kind, F.lit("")))
    with_data = parsed.select("page_offset", data.alias("data"), kind.alias("kind"))
    return with_data.select(
        "page_offset",
        "data",
        (F.col("data").isNull() | (F.size("data") == 0)).alias("ends_feed"),
        "kind",
    )


def feed_end(parsed: DataFrame) -> DataFrame:
    """One row, ``end_page_offset``: the offset of the first page that ends the feed, or null."""
    return parsed.agg(F.min(F.when(F.col("ends_feed"), F.col("page_offset"))).alias("end_page_offset"))


def feed_end_reason(parsed: DataFrame) -> DataFrame:
    """One row: the offset of the page that ends the feed and why it does, both null for a feed without end.

    An error response has no data (``missing_data``), while the regular end is a page with empty data.
    """
    kind = F.col("kind")
    reason = (
        F.when(kind.isNull(), F.lit("not_an_object"))
        .when(kind == "", F.lit("missing_data"))
        .when((kind == "VOID") | kind.startswith("ARRAY"), F.lit("empty_data"))
        .otherwise(F.lit("not_an_array"))
    )
    return parsed.where("ends_feed").agg(
        F.min("page_offset").alias("end_page_offset"), F.min_by(reason, "page_offset").alias("reason")
    )


def pages_before_end(parsed: DataFrame) -> DataFrame:
    """The parsed pages that precede the feed's end.

    The end offset is a scalar subquery: Spark computes it once with a
    partial aggregate and filters the pages against it, with no join.
    """
    end = feed_end(parsed).scalar()
    return parsed.filter(end.isNull() | (F.col("page_offset") < end))


def page_record_counts(parsed: DataFrame) -> DataFrame:
    """``page_offset`` and ``records``, the size of its data array, for the pages before the end."""
    return pages_before_end(parsed).select("page_offset", F.size("data").cast("int").alias("records"))


def flatten_airports(parsed: DataFrame) -> DataFrame:
    """One row per record of the pages before the end, positions kept.

    Coordinates stay as sent: ``*_type`` is 'string', 'number' or 'none'
    (absent or null) and the value is the string unchanged or the number in
    decimal, so the truthiness rule can tell ``"0"`` from ``0``.
    """
    # The generator takes an expression rather than the bare column, so the
    # optimizer does not add a non-empty-array filter that it would push
    # below the page parse.
    records = pages_before_end(parsed).select(
        "page_offset", F.posexplode(F.when(~F.col("ends_feed"), F.col("data"))).alias("pos", "_rec")
    )
    rec = F.col("_rec")
    return records.select(
        "page_offset",
        F.col("pos").cast("int").alias("pos"),
        field_text(rec, "iata_code").alias("iata_code"),
        field_text(rec, "airport_name").alias("airport_name"),
        coordinate_text(rec, "latitude").alias("latitude"),
        coordinate_kind(rec, "latitude").alias("latitude_type"),
        coordinate_text(rec, "longitude").alias("longitude"),
        coordinate_kind(rec, "longitude").alias("longitude_type"),
    )


def _has_truthy_coordinates() -> Column:
    return is_truthy_coordinate(F.col("latitude_type"), F.col("latitude")) & is_truthy_coordinate(
        F.col("longitude_type"), F.col("longitude")
    )


def _unreadable(kind: str, value: str) -> Column:
    # A truthy coordinate that cannot be stored as a double.
    return (F.col(kind) != "number") & ~is_decimal_text(F.col(value))


def _reject_reason() -> Column:
    return F.when(F.col("iata_code").isNull(), F.lit(NULL_KEY)).when(
        _unreadable("latitude_type", "latitude") | _unreadable("longitude_type", "longitude"),
        F.lit(BAD_COORDINATE),
    )


def classify_airports(records: DataFrame) -> DataFrame:
    """Flattened records with ``outcome``: 'skipped', 'rejected' or 'valid', and ``reason`` for rejects."""
    truthy = _has_truthy_coordinates()
    reason = _reject_reason()
    return records.select(
        "*",
        F.when(~truthy, F.lit("skipped")).when(reason.isNotNull(), F.lit("rejected")).otherwise(F.lit("valid")).alias(
            "outcome"
        ),
        F.when(truthy, reason).alias("reason"),
    )


def valid_airports(records: DataFrame) -> DataFrame:
    """Records with two truthy, readable coordinates, as doubles; no range check."""
    kept = rows_where(
        classify_airports(records),
        F.col("outcome") == "valid",
        ["page_offset", "pos", "iata_code", "airport_name", "latitude", "longitude"],
    )
    return kept.select(
        "page_offset",
        "pos",
        "iata_code",
        "airport_name",
        F.col("latitude").try_cast("double").alias("latitude"),
        F.col("longitude").try_cast("double").alias("longitude"),
    )


def rejected_airports(records: DataFrame) -> DataFrame:
    """Records that pass the truthiness test but cannot be stored, with the first reason that applies."""
    return rows_where(
        classify_airports(records), F.col("outcome") == "rejected", ["page_offset", "pos", "iata_code", "reason"]
    )


def first_per_airport(valid: DataFrame) -> DataFrame:
    """The first valid record of each code by (page_offset, pos); later records never override it."""
    return (
        valid.groupBy("iata_code")
        .agg(
            F.min_by(F.struct("airport_name", "latitude", "longitude"), F.struct("page_offset", "pos")).alias("_first")
        )
        .select("iata_code", "_first.airport_name", "_first.latitude", "_first.longitude")
    )


def new_airports(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Incoming airports whose code the stored table does not hold, compared exactly."""
    return incoming.join(stored.select("iata_code"), "iata_code", "left_anti").select(*AIRPORT_COLUMNS)


def load_airports(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """The airport table after an insert-only load: stored rows unchanged plus the new codes."""
    return stored.select(*AIRPORT_COLUMNS).unionByName(new_airports(incoming, stored))


def conflicting_airports(valid: DataFrame) -> DataFrame:
    """Codes the feed sends with more than one distinct (name, latitude, longitude); nulls compare equal."""
    return (
        valid.groupBy("iata_code")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct(F.struct("airport_name", "latitude", "longitude")).alias("versions"),
        )
        .filter(F.col("versions") > 1)
    )


def airport_load_counts(parsed: DataFrame, stored: DataFrame) -> DataFrame:
    """One row describing a load: pages read, the end offset and record counts by outcome.

    ``records = skipped + rejected + valid``.  The pages are flattened once; every page before the end
    has a first record, which stands for the page.
    """
    code = F.when(F.col("outcome") == "valid", F.col("iata_code")).alias("code")
    groups = (
        classify_airports(flatten_airports(parsed))
        .groupBy("outcome", code)
        .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("pos") == 0).alias("pages"))
    )
    known = stored.select(F.col("iata_code").alias("code"), F.lit(True).alias("known"))

    def total(column: str, outcome: str | None = None) -> Column:
        counted = F.col(column) if outcome is None else F.when(F.col("outcome") == outcome, F.col(column))
        return F.coalesce(F.sum(counted), F.lit(0)).cast("long")

    counts = groups.join(known, "code", "left").agg(
        total("pages").alias("pages_read"),
        total("records").alias("records"),
        *[total("records", outcome).alias(outcome) for outcome in ("skipped", "rejected", "valid")],
        F.count("code").alias("codes"),
        F.count_if(F.col("code").isNotNull() & F.col("known").isNull()).alias("inserted"),
    )
    return counts.select("pages_read", feed_end(parsed).scalar().alias("end_page_offset"), *counts.columns[1:])
