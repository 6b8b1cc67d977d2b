"""The source tables of a data folder, read with their declared schemas.

A data folder holds one Parquet table per source: ``scan_messages`` (the
landed topic), ``scan_log`` (the typed scan export), ``bag_state`` (the
stored bag table), ``airport_pages`` (the landed feed) and
``airport_locations`` (the stored airport table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.schemas import AIRPORTS, BAGS, SCAN_LOG
from tagtrail.sources.airport_feed import read_airport_pages
from tagtrail.sources.scan_topic import read_scan_messages, spread_over_cores
from tagtrail.sources.tables import read_parquet_table, table_path


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic, spread over every core when it arrives in fewer splits than cores.

    Decoding is the CPU-heavy step of every scan job.  A topic landed as a
    few large files yields fewer scan tasks than there are cores, so the
    rows are dealt round-robin across all of them first; a topic landed as
    many files already has more splits than cores and is left as it is.
    """
    return spread_over_cores(read_scan_messages(spark, table_path(data_dir, "scan_messages")))


def scan_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "scan_log"), SCAN_LOG)


def bag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "bag_state"), BAGS)


def airport_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_airport_pages(spark, table_path(data_dir, "airport_pages"))


def airport_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_table(spark, table_path(data_dir, "airport_locations"), AIRPORTS)
