"""Reports kept current while scans stream in.

A batch takes every bag that it changes out of its old group and adds it to its new one, so the bag table always
knows how many bags are in each state (see ``sources.bag_table``).  After each commit the reports are renewed from
these counts alone, and from the airport table as it stands then; no report reads the bags.  Each report is itself
published as a snapshot, so a reader always sees one that was computed from a single state of both tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tagtrail.sources.bag_table import BagTable
from tagtrail.sources.tables import SnapshotTable
from tagtrail.streaming.ingest import OnCommit


def report_publisher(
    target: SnapshotTable,
    report: Callable[..., DataFrame],
    airports: Callable[[], DataFrame] | None = None,
) -> OnCommit:
    """An ingest callback that publishes a report on the bags per airport and status after each batch.

    ``airports`` is asked for the airport table each time, so airports loaded in between appear in the next report;
    the report then takes them as its second argument.
    """

    def publish(table: BagTable, batches: int) -> None:
        target.write(report(table.status_counts(), *([airports()] if airports else [])))

    return publish
