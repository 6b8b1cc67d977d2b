"""Jobs on the scan topic and the bag table.

Each function takes a session and a data folder and returns a DataFrame.
Jobs whose purpose is to store something (the refreshed bag table, the
quarantine) write it under the session's work folder first and return
what was committed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators import history, reports, scans
from tagtrail.plans import inputs
from tagtrail.schemas import BAG_COLUMNS, BAGS, SCAN_REJECTS
from tagtrail.session import run_dir
from tagtrail.sources.tables import SnapshotTable

# Arrival cut-off of the as-of refresh: messages the broker accepted before it.
AS_OF_CUTOFF = datetime(2026, 3, 16, 0, 0, 0, tzinfo=timezone.utc)

# What the rate and status reports read of a bag.
REPORT_COLUMNS = ("airport_code", "status")

# Stale bags: those last scanned more than this before the reference time.
STALE_REFERENCE = "2026-03-30 00:00:00"
STALE_HOURS = 24
FINAL_STATUS = "Picked Up"

# Outcomes of a scan load, in report order.
INGEST_OUTCOMES = ("input", "distinct", "valid") + scans.REJECT_REASONS


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return scans.decode_scans(inputs.scan_messages(spark, data_dir))


def topic_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid typed scans of the whole topic, repeated deliveries not yet removed."""
    return scans.valid_scans(_decoded(spark, data_dir))


def decode_scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid message; an absent flight number becomes 'N/A'."""
    return scans.one_row_per_message(topic_scans(spark, data_dir))


def rejected_scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per rejected message: its seq, its bytes unchanged and the reason."""
    return scans.one_row_per_message(scans.rejected_scans(_decoded(spark, data_dir)))


def quarantine_scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected messages to a quarantine table and return what it holds."""
    table = SnapshotTable(spark, run_dir(spark, "scan_quarantine"), SCAN_REJECTS)
    table.write(rejected_scan_messages(spark, data_dir))
    return table.read()


def scan_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of a load by outcome: input rows, distinct messages, valid ones and each reject reason.

    Only ``(seq, reason)`` is shuffled to fold repeated deliveries, and the
    partial aggregate collapses copies before the shuffle.  All seven
    outcomes are produced by one aggregate and an unpivot, zeros included.
    """
    # Copies of a message share its reason, so the largest reason code per
    # seq is the message's own; integer codes keep both aggregates hashed.
    code = F.lit(0)
    for i, name in enumerate(scans.REJECT_REASONS, start=1):
        code = F.when(F.col("reason") == name, F.lit(i)).otherwise(code)
    per_message = (
        _decoded(spark, data_dir)
        .select("seq", code.alias("reason_code"))
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("reason_code").alias("reason_code"))
    )
    reason_code = F.col("reason_code")
    totals = per_message.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("input"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(reason_code == 0).alias("valid"),
        *[F.count_if(reason_code == i).alias(r) for i, r in enumerate(scans.REJECT_REASONS, start=1)],
    )
    return totals.unpivot([], list(INGEST_OUTCOMES), "outcome", "messages").select(
        "outcome", F.col("messages").cast("long").alias("messages")
    )


def rebuild_bag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of every bag from the whole topic alone: its last-arrived valid scan."""
    return scans.latest_per_bag(topic_scans(spark, data_dir))


def refreshed_bags(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = BAG_COLUMNS) -> DataFrame:
    """The stored bag table after taking in every valid scan of the topic (not written)."""
    return scans.upsert_bags(inputs.bag_state(spark, data_dir), topic_scans(spark, data_dir), columns)


def refresh_bag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole topic into the stored bag table and publish the result as one snapshot.

    The stored table is only read; the refreshed table is written once, as
    the first snapshot of a new table, and becomes visible only when the
    write has committed.  A failed write leaves the stored table as it was.
    """
    table = SnapshotTable(spark, run_dir(spark, "bag_table"), BAGS)
    table.write(refreshed_bags(spark, data_dir))
    return table.read()


def bag_state_as_of(spark: SparkSession, data_dir: str, cutoff: datetime = AS_OF_CUTOFF) -> DataFrame:
    """The stored bag table after taking in only the messages the broker accepted before ``cutoff``.

    The arrival filter reaches the Parquet scan of the topic.
    """
    raw = inputs.scan_messages(spark, data_dir).filter(F.col("broker_ts") < F.lit(cutoff))
    return scans.upsert_bags(inputs.bag_state(spark, data_dir), scans.valid_scans(scans.decode_scans(raw)))


def bag_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each bag the topic touches: stored and refreshed airport and status."""
    return scans.bag_changes(inputs.bag_state(spark, data_dir), topic_scans(spark, data_dir))


def late_arriving_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags whose last-arrived scan is older in event time than another of their scans."""
    return scans.late_arriving_scans(topic_scans(spark, data_dir))


def topic_delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-or-lost rate per airport over the bags rebuilt from the topic alone."""
    return reports.delayed_lost_rate(scans.latest_per_bag(topic_scans(spark, data_dir), REPORT_COLUMNS))


def current_delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed-or-lost rate per airport after the bag table has taken in the whole topic."""
    return reports.delayed_lost_rate(refreshed_bags(spark, data_dir, REPORT_COLUMNS))


def stale_bags(
    spark: SparkSession, data_dir: str, reference: str = STALE_REFERENCE, hours: int = STALE_HOURS
) -> DataFrame:
    """Bags that nobody has scanned for ``hours`` before ``reference`` (UTC) and that were not picked up."""
    return scans.stale_bags(refreshed_bags(spark, data_dir), reference, hours, FINAL_STATUS)


def affected_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers with a bag that is delayed or lost right now, and how many of their bags are."""
    return reports.affected_passengers(refreshed_bags(spark, data_dir, ("passenger_id", "status")))


def daily_delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and airport: bags scanned there, and the share reported delayed or lost there that day."""
    return reports.daily_delayed_lost_rate(topic_scans(spark, data_dir))


def bag_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: the time between consecutive scans of a bag there, to spot slow transfer points."""
    return history.bag_dwell_times(topic_scans(spark, data_dir))


def delayed_lost_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: cases of delayed or lost bags, how many were recovered and how long that took."""
    return history.delayed_lost_recovery(topic_scans(spark, data_dir))


def unscreened_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags that were loaded on a plane without a security clearance before."""
    return history.unscreened_bags(topic_scans(spark, data_dir))


# Restatements in DuckDB SQL over the source tables registered as
# views under their names.  They restate each job's result independently of
# the Spark code above, and the tests compare the two.

_MESSAGE_FIELD_SQL = ("baggage_id", "passenger_id", "scanner_location", "airport_code", "date", "time", "flight_number", "status")
_REQUIRED_FIELD_SQL = tuple(f for f in _MESSAGE_FIELD_SQL if f != "flight_number")

# Every message row, its fields and its reject reason (null when valid).
DECODED_MESSAGES_SQL = (
    """
texts AS (
    SELECT seq, broker_ts, value, try(decode(value)) AS txt FROM scan_messages
),
objects AS (
    SELECT seq, broker_ts, value,
           CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS j
    FROM texts
),
fields AS (
    SELECT seq, broker_ts, value, j,
"""
    + ",\n".join(f"           json_type(j, '$.{k}') AS t_{k}, j ->> '$.{k}' AS {k}" for k in _MESSAGE_FIELD_SQL)
    + """
    FROM objects
),
decoded AS (
    SELECT seq, broker_ts, value,
           CASE WHEN j IS NULL OR """
    + " OR ".join(f"coalesce(t_{k} NOT IN ('VARCHAR', 'NULL'), false)" for k in _MESSAGE_FIELD_SQL)
    + """ THEN 'malformed'
                WHEN """
    + " OR ".join(f"t_{k} IS NULL" for k in _REQUIRED_FIELD_SQL)
    + """ THEN 'missing_field'
                WHEN t_baggage_id = 'NULL' THEN 'null_key'
                WHEN (date IS NOT NULL AND NOT coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                                        AND NOT starts_with(date, '0000')
                                                        AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, false))
                  OR (time IS NOT NULL AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'))
                THEN 'bad_timestamp'
           END AS reason,
           baggage_id, passenger_id, scanner_location, airport_code, date, time,
           CASE WHEN t_flight_number IS NULL THEN 'N/A' ELSE flight_number END AS flight_number,
           status
    FROM fields
),
valid AS (
    SELECT DISTINCT seq, baggage_id, passenger_id, scanner_location, airport_code, CAST(date AS DATE) AS date, time,
           flight_number, status
    FROM decoded WHERE reason IS NULL
),
latest AS (
    SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY baggage_id ORDER BY seq DESC) = 1
),
refreshed AS (
    SELECT baggage_id, passenger_id, scanner_location, airport_code, date, time, flight_number, status, seq FROM latest
    UNION ALL
    SELECT s.baggage_id, s.passenger_id, s.scanner_location, s.airport_code, s.date, s.time, s.flight_number, s.status, s.seq
    FROM bag_state s WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.baggage_id = s.baggage_id)
)"""
)

_BAG_COLUMNS_SQL = "baggage_id, passenger_id, scanner_location, airport_code, date, time, flight_number, status, seq"


def _rate_sql(bags: str) -> str:
    return f"""
SELECT airport_code,
       count(*) AS total_baggage,
       count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS delayed_lost_baggage,
       CAST(count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS DOUBLE) * 100 / count(*) AS delayed_lost_percentage
FROM {bags}
GROUP BY airport_code
ORDER BY delayed_lost_percentage DESC, airport_code ASC NULLS LAST"""


DECODED_SCAN_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_SQL}\nSELECT * FROM valid"

REJECTED_SCAN_MESSAGES_SQL = f"WITH {DECODED_MESSAGES_SQL}\nSELECT DISTINCT seq, value, reason FROM decoded WHERE reason IS NOT NULL"

SCAN_INGEST_COUNTS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
per_message AS (SELECT DISTINCT seq, reason FROM decoded)
SELECT 'input' AS outcome, (SELECT count(*) FROM scan_messages) AS messages
UNION ALL SELECT 'distinct', (SELECT count(*) FROM per_message)
UNION ALL SELECT 'valid', (SELECT count(*) FROM per_message WHERE reason IS NULL)
UNION ALL SELECT r, (SELECT count(*) FROM per_message WHERE reason = r)
FROM (VALUES ('malformed'), ('missing_field'), ('null_key'), ('bad_timestamp')) AS reasons(r)"""

REBUILT_BAG_STATE_SQL = f"WITH {DECODED_MESSAGES_SQL}\nSELECT {_BAG_COLUMNS_SQL} FROM latest"

REFRESHED_BAG_STATE_SQL = f"WITH {DECODED_MESSAGES_SQL}\nSELECT {_BAG_COLUMNS_SQL} FROM refreshed"

BAG_STATE_AS_OF_SQL = (
    "WITH "
    + DECODED_MESSAGES_SQL.replace(
        "FROM scan_messages", "FROM scan_messages WHERE broker_ts < TIMESTAMPTZ '2026-03-16 00:00:00+00'"
    )
    + f"\nSELECT {_BAG_COLUMNS_SQL} FROM refreshed"
)

BAG_STATE_CHANGES_SQL = f"""WITH {DECODED_MESSAGES_SQL}
SELECT l.baggage_id, s.baggage_id IS NULL AS is_new,
       s.airport_code AS old_airport_code, l.airport_code AS new_airport_code,
       s.status AS old_status, l.status AS new_status
FROM latest l LEFT JOIN bag_state s ON s.baggage_id = l.baggage_id"""

LATE_ARRIVING_SCANS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
events AS (
    SELECT baggage_id, seq,
           CASE WHEN date IS NOT NULL AND time IS NOT NULL THEN strftime(date, '%Y-%m-%d') || ' ' || time END AS event
    FROM valid
),
per_bag AS (
    SELECT baggage_id, max(seq) AS last_seq, arg_max(event, seq) AS last_event, max(event) AS newest_event
    FROM events GROUP BY baggage_id
)
SELECT baggage_id, last_seq, last_event, newest_event FROM per_bag
WHERE last_event IS NOT NULL AND last_event < newest_event"""

TOPIC_DELAYED_LOST_RATE_SQL = f"WITH {DECODED_MESSAGES_SQL}" + _rate_sql("latest")

CURRENT_DELAYED_LOST_RATE_SQL = f"WITH {DECODED_MESSAGES_SQL}" + _rate_sql("refreshed")


BAG_DWELL_TIMES_SQL = f"""WITH {DECODED_MESSAGES_SQL},
steps AS (
    SELECT airport_code, lag(airport_code) OVER bag AS airport_before,
           epoch(date + time::TIME) - lag(epoch(date + time::TIME)) OVER bag AS seconds
    FROM valid WINDOW bag AS (PARTITION BY baggage_id ORDER BY seq)
)
SELECT airport_code, count(*) AS steps, avg(seconds) AS mean_seconds, median(seconds) AS median_seconds
FROM steps WHERE airport_code = airport_before AND seconds >= 0 GROUP BY airport_code"""

DELAYED_LOST_RECOVERY_SQL = f"""WITH {DECODED_MESSAGES_SQL},
flagged AS (
    SELECT baggage_id, seq, airport_code, epoch(date + time::TIME) AS at,
           coalesce(status IN ('Delayed', 'Lost'), false) AS missing
    FROM valid
),
starts AS (
    SELECT * FROM flagged
    QUALIFY missing AND NOT coalesce(lag(missing) OVER (PARTITION BY baggage_id ORDER BY seq), false)
),
ends AS (SELECT * FROM flagged WHERE NOT missing),
cases AS (
    SELECT s.airport_code, e.seq IS NOT NULL AS recovered, e.at - s.at AS seconds
    FROM starts s ASOF LEFT JOIN ends e ON s.baggage_id = e.baggage_id AND s.seq < e.seq
)
SELECT airport_code, count(*) AS cases, count(*) FILTER (WHERE recovered) AS recovered,
       median(seconds) FILTER (WHERE seconds >= 0) AS median_seconds
FROM cases GROUP BY airport_code"""
