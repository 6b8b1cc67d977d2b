"""Jobs that turn the typed scan export into scan messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.operators import scans
from tagtrail.plans import inputs
from tagtrail.session import run_dir
from tagtrail.sources.scan_topic import publish_messages


def scan_date_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scan's UTC date and whole-second UTC time, whatever the session time zone."""
    return scans.with_scan_date_time(inputs.scan_log(spark, data_dir)).select("scan_id", "date", "time")


def encoded_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One eight-key JSON message per row of the scan export (not published)."""
    return scans.encode_scans(inputs.scan_log(spark, data_dir))


def publish_scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scan export as messages to a topic folder and return what was written."""
    target = f"{run_dir(spark, 'scan_topic')}/messages"
    publish_messages(encoded_scan_log(spark, data_dir), target)
    return spark.read.parquet(target)


# Restatement in DuckDB SQL over the source tables registered as
# views under their names; the tests compare it with the job above.

SCAN_DATE_TIME_SQL = """
SELECT scan_id,
       CAST(timezone('UTC', scan_ts) AS DATE) AS date,
       strftime(timezone('UTC', scan_ts), '%H:%M:%S') AS time
FROM scan_log"""
