"""Streaming jobs over a data folder, run until the landed input is consumed.

Each job starts its stream with the ``availableNow`` trigger, which takes
everything landed so far in one or more micro-batches and then stops, and
returns what the stream committed.  In production the same functions in
``tagtrail.streaming`` run with a processing-time trigger against the live
topic.
"""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators import reports
from tagtrail.plans import inputs
from tagtrail.plans.dashboard import dashboard_from_counts
from tagtrail.schemas import AIRPORT_REJECTS, AIRPORTS, BAGS
from tagtrail.session import run_dir
from tagtrail.sources.airport_feed import read_airport_page_stream
from tagtrail.sources.scan_topic import read_scan_log_stream, read_scan_stream
from tagtrail.sources.bag_table import BagTable
from tagtrail.sources.tables import SnapshotTable, table_path
from tagtrail.streaming.airports import start_airport_load
from tagtrail.streaming.ingest import BATCH_COUNTS, latest_emitted, start_bag_updates, start_ingest
from tagtrail.streaming.live import report_publisher
from tagtrail.streaming.publish import start_publish

# Stop when everything landed so far has been processed.
CATCH_UP = {"availableNow": True}


def _scan_stream(spark: SparkSession, data_dir: str, **options: str) -> DataFrame:
    return read_scan_stream(spark, table_path(data_dir, "scan_messages"), **options)


def run_ingest(
    spark: SparkSession,
    data_dir: str,
    root: str,
    on_commit=(),
    **stream_options: str,
) -> BagTable:
    """Seed a bag table from the stored one, consume the whole topic into it and return the table."""
    table, query = start_seeded_ingest(spark, data_dir, root, on_commit, **stream_options)
    query.awaitTermination()
    return table


def start_seeded_ingest(
    spark: SparkSession, data_dir: str, root: str, on_commit=(), alerts: bool = False, **stream_options: str
) -> tuple[BagTable, StreamingQuery]:
    """Seed a bag table from the stored one and start consuming the whole topic into it."""
    table = BagTable(spark, f"{root}/bags")
    if not table.exists():
        table.seed(inputs.bag_state(spark, data_dir))
        # Reports start from the stored table, before any batch arrives.
        for callback in on_commit:
            callback(table, 0)
    query = start_ingest(
        _scan_stream(spark, data_dir, **stream_options),
        table,
        checkpoint=f"{root}/checkpoint",
        quarantine_root=f"{root}/quarantine",
        trigger=CATCH_UP,
        on_commit=tuple(on_commit),
        counts_root=f"{root}/counts",
        alerts_root=f"{root}/alerts" if alerts else None,
    )
    return table, query


def ingest_scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consumer run over the whole topic: the bag table after the stream is consumed."""
    return run_ingest(spark, data_dir, run_dir(spark, "scan_ingest")).read()


def scan_batch_counts(spark: SparkSession, data_dir: str, **stream_options: str) -> DataFrame:
    """Input rows, valid and rejected messages of every micro-batch of the consumer, repeats included."""
    root = run_dir(spark, "scan_counts")
    # A topic without messages makes no batch; its result is this empty one.
    spark.createDataFrame([], BATCH_COUNTS).write.parquet(f"{root}/counts/batch=-1")
    run_ingest(spark, data_dir, root, **stream_options)
    return spark.read.schema(BATCH_COUNTS).parquet(f"{root}/counts").select("batch_id", "input_rows", "valid", "rejected")


def bag_state_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The changed-bag stream over the whole topic, reduced to the last row emitted per bag."""
    root = run_dir(spark, "bag_updates")
    # A topic without messages makes no batch; its result is this empty one.
    spark.createDataFrame([], BAGS).write.parquet(f"{root}/updates/batch=-1")
    query = start_bag_updates(
        _scan_stream(spark, data_dir),
        f"{root}/updates",
        f"{root}/checkpoint",
        trigger=CATCH_UP,
    )
    query.awaitTermination()
    return latest_emitted(spark.read.parquet(f"{root}/updates"))


def publish_scan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the scan export as a stream of messages to a topic folder and return what was written."""
    root = run_dir(spark, "scan_publish")
    # An export without rows makes no batch; the topic is then this empty folder of files.
    spark.createDataFrame([], "scan_id bigint, value binary").write.parquet(f"{root}/messages")
    query = start_publish(
        read_scan_log_stream(spark, table_path(data_dir, "scan_log")),
        f"{root}/messages",
        f"{root}/checkpoint",
        trigger=CATCH_UP,
    )
    query.awaitTermination()
    return spark.read.schema("scan_id bigint, value binary").parquet(f"{root}/messages")


def live_delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate report recomputed after every ingest batch; returns the last one published."""
    root = run_dir(spark, "live_rate")
    schema = reports.delayed_lost_rate(inputs.bag_state(spark, data_dir)).schema
    rates = SnapshotTable(spark, f"{root}/report", schema)
    run_ingest(spark, data_dir, root, on_commit=[report_publisher(rates, reports.delayed_lost_rate_from_counts)])
    return reports.worst_airports_first(rates.read())


def live_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located-bag status counts recomputed after every ingest batch; returns the last one published."""
    root = run_dir(spark, "live_status")

    def airports() -> DataFrame:
        return inputs.airport_locations(spark, data_dir)

    def report(counts: DataFrame, known: DataFrame) -> DataFrame:
        return reports.status_distribution_from_counts(reports.located_status_counts(counts, known))

    schema = reports.status_distribution(inputs.bag_state(spark, data_dir), airports()).schema
    counts = SnapshotTable(spark, f"{root}/report", schema)
    run_ingest(spark, data_dir, root, on_commit=[report_publisher(counts, report, airports)])
    return counts.read().orderBy("bag_count", "status", ascending=[False, True])


ALERTS = (
    "seq bigint, baggage_id string, passenger_id string, airport_code string, scanner_location string, "
    "flight_number string, status string, previous_status string"
)


def delayed_lost_alerts(spark: SparkSession, data_dir: str, **stream_options: str) -> DataFrame:
    """An alert for every scan that reports a bag newly delayed or lost, written as its batch is processed."""
    root = run_dir(spark, "alerts")
    # A topic without messages makes no batch; its result is this empty one.
    spark.createDataFrame([], ALERTS).write.parquet(f"{root}/alerts/batch=-1")
    start_seeded_ingest(spark, data_dir, root, alerts=True, **stream_options)[1].awaitTermination()
    return spark.read.schema(ALERTS).parquet(f"{root}/alerts").drop("batch")


def live_dashboard(spark: SparkSession, data_dir: str, **stream_options: str) -> DataFrame:
    """The whole application at once: scans and airport pages stream in, and each batch renews every report.

    All reports of one renewal come from one state of the bag table and one of the airport table.
    """
    root = run_dir(spark, "live_dashboard")
    airports = SnapshotTable(spark, f"{root}/airports", AIRPORTS)
    airports.write(inputs.airport_locations(spark, data_dir))
    sample = reports.bag_status_counts(inputs.bag_state(spark, data_dir))
    board = SnapshotTable(spark, f"{root}/board", dashboard_from_counts(sample, airports.read()).as_table().schema)
    one_at_a_time = Lock()

    def renew(table: BagTable, batches: int = 0) -> None:
        with one_at_a_time:
            board.write(dashboard_from_counts(table.status_counts(), airports.read()).as_table())

    table, scans = start_seeded_ingest(spark, data_dir, f"{root}/scans", on_commit=[renew], **stream_options)
    pages = start_airport_load(
        read_airport_page_stream(spark, table_path(data_dir, "airport_pages"), **stream_options),
        airports,
        f"{root}/feed",
        SnapshotTable(spark, f"{root}/feed_quarantine", AIRPORT_REJECTS),
        trigger=CATCH_UP,
        on_load=lambda: renew(table),
    )
    for query in (scans, pages):
        query.awaitTermination()
    return board.read()
