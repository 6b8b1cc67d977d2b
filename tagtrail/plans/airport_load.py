"""Jobs on the airport feed and the stored airport table.

The load reads the feed up to its first empty page, keeps records with two
truthy coordinates, sets aside those that cannot be stored, and inserts
the first record of every code the table does not hold yet.  Stored rows
are never updated, so a second load of the same feed adds nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import airports
from tagtrail.plans import inputs
from tagtrail.schemas import AIRPORT_REJECTS, AIRPORTS
from tagtrail.session import run_dir
from tagtrail.sources.tables import SnapshotTable, with_load_metrics

log = logging.getLogger(__name__)


def parsed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return airports.parse_pages(inputs.airport_pages(spark, data_dir))


def read_airport_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages before the end of the feed, with the number of records each holds."""
    return airports.page_record_counts(parsed_pages(spark, data_dir))


def airport_feed_end_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: where the feed ended and why, so that an error response is not taken for its end."""
    return airports.feed_end_reason(parsed_pages(spark, data_dir))


def flatten_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per feed record before the end, coordinates as sent."""
    return airports.flatten_airports(parsed_pages(spark, data_dir))


def valid_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed records with two usable coordinates, as doubles."""
    return airports.valid_airports(flatten_airport_records(spark, data_dir))


def rejected_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with truthy coordinates that cannot be stored, with the reason."""
    return airports.rejected_airports(flatten_airport_records(spark, data_dir))


def quarantine_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unstorable feed records to a quarantine table and return what it holds."""
    table = SnapshotTable(spark, run_dir(spark, "airport_quarantine"), AIRPORT_REJECTS)
    table.write(rejected_airport_records(spark, data_dir))
    return table.read()


def first_airport_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first valid feed record of each code."""
    return airports.first_per_airport(valid_airport_records(spark, data_dir))


def new_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First feed records of codes the stored airport table does not hold."""
    return airports.new_airports(first_airport_per_code(spark, data_dir), inputs.airport_locations(spark, data_dir))


def loaded_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport table after taking in the feed (not written)."""
    return airports.load_airports(inputs.airport_locations(spark, data_dir), first_airport_per_code(spark, data_dir))


def airport_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: pages read, the end offset, and records read, skipped, rejected, kept and inserted."""
    return airports.airport_load_counts(parsed_pages(spark, data_dir), inputs.airport_locations(spark, data_dir))


def conflicting_airport_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes the feed sends more than once with a differing name or coordinates."""
    return airports.conflicting_airports(valid_airport_records(spark, data_dir))


def load_into(table: SnapshotTable, pages: DataFrame, quarantine: SnapshotTable | None = None) -> int:
    """Load landed feed pages into a stored airport table; returns the published version.

    Creates the table when it does not exist, writes unstorable records to
    ``quarantine`` when given, and publishes the stored rows plus the new
    codes as one snapshot, so the insert commits as a whole.  The number of
    records read is reported by ``airport_load_counts``.
    """
    table.ensure()
    records, read = with_load_metrics(airports.flatten_airports(airports.parse_pages(pages)), "airport_records")
    if quarantine is not None:
        quarantine.write(airports.rejected_airports(records))
    stored = table.read()
    incoming = airports.first_per_airport(airports.valid_airports(records))
    version = table.write(airports.load_airports(stored, incoming))
    log.info("airport load read %s records and published version %s", read.get.get("rows"), version)
    return version


def load_airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the airport load against a copy of the stored table and return the table after it."""
    root = run_dir(spark, "airport_table")
    table = SnapshotTable(spark, f"{root}/airports", AIRPORTS)
    table.write(inputs.airport_locations(spark, data_dir))
    quarantine = SnapshotTable(spark, f"{root}/quarantine", AIRPORT_REJECTS)
    load_into(table, inputs.airport_pages(spark, data_dir), quarantine)
    return table.read()


# Restatements in DuckDB SQL over the source tables registered as
# views under their names; the tests compare them with the jobs above.

# Pages in offset order with whether each ends the feed, the records of the
# pages before the end, and the records' outcome.
FEED_RECORDS_SQL = """
pages AS (
    SELECT page_offset, body,
           NOT coalesce(json_valid(body) AND json_type(body) = 'OBJECT'
                        AND json_type(body, '$.data') = 'ARRAY'
                        AND json_array_length(body, '$.data') > 0, false) AS ends_feed
    FROM airport_pages
),
kept_pages AS (
    SELECT page_offset, body, CAST(json_array_length(body, '$.data') AS INTEGER) AS records FROM pages
    WHERE page_offset < coalesce((SELECT min(page_offset) FROM pages WHERE ends_feed), 9223372036854775807)
),
positions AS (
    SELECT page_offset, body, CAST(unnest(range(records)) AS INTEGER) AS pos FROM kept_pages
),
records AS (
    SELECT page_offset, pos, json_extract(body, '$.data[' || pos || ']') AS rec FROM positions
),
flat AS (
    SELECT page_offset, pos,
           rec ->> '$.iata_code' AS iata_code,
           rec ->> '$.airport_name' AS airport_name,
           rec ->> '$.latitude' AS latitude,
           CASE WHEN json_type(rec, '$.latitude') IS NULL OR json_type(rec, '$.latitude') = 'NULL' THEN 'none'
                WHEN json_type(rec, '$.latitude') = 'VARCHAR' THEN 'string'
                WHEN json_type(rec, '$.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE 'none' END AS latitude_type,
           rec ->> '$.longitude' AS longitude,
           CASE WHEN json_type(rec, '$.longitude') IS NULL OR json_type(rec, '$.longitude') = 'NULL' THEN 'none'
                WHEN json_type(rec, '$.longitude') = 'VARCHAR' THEN 'string'
                WHEN json_type(rec, '$.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE 'none' END AS longitude_type
    FROM records
),
checked AS (
    SELECT *,
           coalesce(CASE latitude_type WHEN 'string' THEN length(latitude) > 0
                                       WHEN 'number' THEN CAST(latitude AS DOUBLE) <> 0 END, false)
           AND coalesce(CASE longitude_type WHEN 'string' THEN length(longitude) > 0
                                            WHEN 'number' THEN CAST(longitude AS DOUBLE) <> 0 END, false) AS truthy,
           CASE WHEN iata_code IS NULL THEN 'null_key'
                WHEN (latitude_type <> 'number'
                      AND NOT regexp_full_match(latitude, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
                  OR (longitude_type <> 'number'
                      AND NOT regexp_full_match(longitude, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*'))
                THEN 'bad_coordinate' END AS problem
    FROM flat
),
valid_records AS (
    SELECT page_offset, pos, iata_code, airport_name,
           CAST(trim(latitude) AS DOUBLE) AS latitude, CAST(trim(longitude) AS DOUBLE) AS longitude
    FROM checked WHERE truthy AND problem IS NULL
),
firsts AS (
    SELECT iata_code, airport_name, latitude, longitude FROM valid_records
    QUALIFY row_number() OVER (PARTITION BY iata_code ORDER BY page_offset, pos) = 1
),
new_codes AS (
    SELECT f.* FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM airport_locations a WHERE a.iata_code = f.iata_code)
),
loaded AS (
    SELECT iata_code, airport_name, latitude, longitude FROM airport_locations
    UNION ALL SELECT iata_code, airport_name, latitude, longitude FROM new_codes
)"""

AIRPORT_PAGES_READ_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT page_offset, records FROM kept_pages"

FLAT_AIRPORT_RECORDS_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT * FROM flat"

VALID_AIRPORT_RECORDS_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT * FROM valid_records"

REJECTED_AIRPORT_RECORDS_SQL = (
    f"WITH {FEED_RECORDS_SQL}\nSELECT page_offset, pos, iata_code, problem AS reason FROM checked "
    "WHERE truthy AND problem IS NOT NULL"
)

FIRST_AIRPORT_PER_CODE_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT * FROM firsts"

NEW_AIRPORT_CODES_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT * FROM new_codes"

LOADED_AIRPORT_LOCATIONS_SQL = f"WITH {FEED_RECORDS_SQL}\nSELECT * FROM loaded"

AIRPORT_LOAD_COUNTS_SQL = f"""WITH {FEED_RECORDS_SQL}
SELECT (SELECT count(*) FROM kept_pages) AS pages_read,
       (SELECT min(page_offset) FROM pages WHERE ends_feed) AS end_page_offset,
       (SELECT count(*) FROM checked) AS records,
       (SELECT count(*) FROM checked WHERE NOT truthy) AS skipped,
       (SELECT count(*) FROM checked WHERE truthy AND problem IS NOT NULL) AS rejected,
       (SELECT count(*) FROM valid_records) AS valid,
       (SELECT count(*) FROM firsts) AS codes,
       (SELECT count(*) FROM new_codes) AS inserted"""

CONFLICTING_AIRPORT_RECORDS_SQL = f"""WITH {FEED_RECORDS_SQL}
SELECT iata_code, count(*) AS records,
       count(DISTINCT (coalesce(airport_name, '<null>'), coalesce(CAST(latitude AS VARCHAR), '<null>'),
                       coalesce(CAST(longitude AS VARCHAR), '<null>'))) AS versions
FROM valid_records GROUP BY iata_code
HAVING versions > 1"""
