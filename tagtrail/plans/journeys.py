"""Jobs on the whole scan history: journeys, routes, hourly backlogs and early warnings.

The bag table keeps only each bag's latest scan, so these jobs start from the scan topic.  They read the history
several times; it is therefore decoded once and written to the session's work folder.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrail.operators import journeys, scans
from tagtrail.plans import inputs
from tagtrail.plans.bags import DECODED_MESSAGES_SQL
from tagtrail.session import run_dir
from tagtrail.sources.tables import SnapshotTable

# Scans that arrived before this teach the risk of a later delay or loss; the scans from then on are rated.
RISK_CUTOFF = datetime(2026, 3, 23, 0, 0, 0, tzinfo=timezone.utc)


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    table = SnapshotTable(spark, run_dir(spark, name), rows.schema)
    table.write(rows)
    return table.read()


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scan of the topic once, with the time the broker accepted it as ``broker_ts``."""
    arrival = F.struct("seq", "broker_ts").alias("seq")
    decoded = scans.valid_scans(scans.decode_scans(inputs.scan_messages(spark, data_dir).select(arrival, "value")))
    columns = [c for c in decoded.columns if c not in ("seq", "passenger_id", "scanner_location", "flight_number")]
    history = decoded.select("seq.seq", "seq.broker_ts", *columns)
    return _stored(spark, scans.one_row_per_message(history), "scan_history")


def bag_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bag's journey, one row per stay at an airport, to trace where it has been."""
    return journeys.bag_stays(scan_history(spark, data_dir)).drop("missing")


def bag_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route between airports: bags, their usual travel time, and the share delayed or lost."""
    return journeys.bag_movements(journeys.bag_stays(scan_history(spark, data_dir)))


def hourly_delayed_lost_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delayed-or-lost rate per airport at the end of every hour, to see backlogs build up and clear."""
    changes = journeys.hourly_bag_changes(inputs.bag_state(spark, data_dir), scan_history(spark, data_dir))
    return journeys.hourly_delayed_lost_backlog(_stored(spark, changes, "hourly_bag_changes"))


def delay_risk(spark: SparkSession, data_dir: str, cutoff: datetime = RISK_CUTOFF) -> DataFrame:
    """An early warning for each scan since ``cutoff``: how likely its bag is reported delayed or lost later."""
    rated = journeys.scans_with_outcome(scan_history(spark, data_dir), F.lit(cutoff))
    return journeys.delay_risk(_stored(spark, rated, "scan_outcomes"))


# Restatements in DuckDB SQL over the source tables, written independently of the Spark code above.

_STAYS_SQL = f"""WITH {DECODED_MESSAGES_SQL},
timed AS (
    SELECT *, strftime(date, '%Y-%m-%d') || ' ' || time AS event FROM valid
    WHERE date IS NOT NULL AND time IS NOT NULL AND airport_code IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN airport_code = lag(airport_code) OVER bag THEN 0 ELSE 1 END AS arrives
    FROM timed WINDOW bag AS (PARTITION BY baggage_id ORDER BY event, seq)
),
numbered AS (SELECT *, sum(arrives) OVER (PARTITION BY baggage_id ORDER BY event, seq) AS stop FROM marked),
stays AS (
    SELECT baggage_id, CAST(stop AS INTEGER) AS stop, any_value(airport_code) AS airport_code,
           min(event) AS first_scan, max(event) AS last_scan, count(*) AS scans,
           last(status ORDER BY event, seq) AS last_status,
           coalesce(bool_or(status IN ('Delayed', 'Lost')), false) AS missing
    FROM numbered GROUP BY baggage_id, stop
)"""

BAG_JOURNEYS_SQL = f"{_STAYS_SQL}\nSELECT * EXCLUDE (missing) FROM stays"

BAG_MOVEMENTS_SQL = f"""{_STAYS_SQL},
moves AS (
    SELECT a.airport_code AS from_airport, b.airport_code AS to_airport, a.baggage_id, a.missing OR b.missing AS missing,
           epoch(b.first_scan::TIMESTAMP) - epoch(a.last_scan::TIMESTAMP) AS seconds
    FROM stays a JOIN stays b ON a.baggage_id = b.baggage_id AND b.stop = a.stop + 1
)
SELECT from_airport, to_airport, count(*) AS moves, median(seconds) AS median_seconds,
       count(DISTINCT baggage_id) AS total_baggage,
       count(DISTINCT baggage_id) FILTER (WHERE missing) AS delayed_lost_baggage,
       100.0::DOUBLE * count(DISTINCT baggage_id) FILTER (WHERE missing) / count(DISTINCT baggage_id) AS delayed_lost_percentage
FROM moves GROUP BY from_airport, to_airport"""

HOURLY_DELAYED_LOST_BACKLOG_SQL = f"""WITH {DECODED_MESSAGES_SQL},
arrived AS (
    SELECT DISTINCT baggage_id, seq, airport_code, status, date_trunc('hour', broker_ts) + INTERVAL 1 HOUR AS hour_end
    FROM decoded WHERE reason IS NULL
),
hours AS (SELECT DISTINCT hour_end AS as_of FROM arrived),
scanned AS (
    SELECT as_of, baggage_id, airport_code, status FROM hours JOIN arrived ON hour_end <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, baggage_id ORDER BY seq DESC) = 1
),
bags AS (
    SELECT as_of, airport_code, status FROM scanned
    UNION ALL
    SELECT as_of, airport_code, status FROM (SELECT * FROM hours, bag_state) s ANTI JOIN scanned USING (as_of, baggage_id)
)
SELECT as_of, airport_code, count(*) AS total_baggage,
       count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS delayed_lost_baggage,
       100.0::DOUBLE * count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) / count(*) AS delayed_lost_percentage
FROM bags GROUP BY as_of, airport_code"""

DELAY_RISK_SQL = f"""WITH {DECODED_MESSAGES_SQL},
arrived AS (
    SELECT DISTINCT baggage_id, seq, status, coalesce(status IN ('Delayed', 'Lost'), false) AS missing,
           broker_ts < TIMESTAMPTZ '2026-03-23 00:00:00+00' AS known
    FROM decoded WHERE reason IS NULL
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY baggage_id ORDER BY seq) AS place,
           coalesce(seq < max(seq) FILTER (WHERE missing AND known) OVER (PARTITION BY baggage_id), false) AS ends_badly
    FROM arrived
),
usual AS (
    SELECT seq, baggage_id, status, known, ends_badly, CASE WHEN place < 8 THEN place WHEN place < 16 THEN 8 ELSE 16 END AS stage
    FROM placed WHERE NOT missing
),
overall AS (SELECT (count(*) FILTER (WHERE ends_badly) + 0.5::DOUBLE) / (count(*) + 1) AS share FROM usual WHERE known),
rated AS (
    SELECT seq, baggage_id, known,
           count(*) FILTER (WHERE known) OVER same_stage AS stage_n,
           count(*) FILTER (WHERE known AND ends_badly) OVER same_stage AS stage_bad,
           count(*) FILTER (WHERE known) OVER same_status AS n,
           count(*) FILTER (WHERE known AND ends_badly) OVER same_status AS bad
    FROM usual WINDOW same_stage AS (PARTITION BY stage), same_status AS (PARTITION BY stage, status)
)
SELECT seq, baggage_id, (bad + 10 * (stage_bad + 10 * share) / (stage_n + 10)) / (n + 10) AS risk
FROM rated, overall WHERE NOT known"""
