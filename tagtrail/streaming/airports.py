"""Loading the airport table while feed pages arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators import airports
from tagtrail.schemas import AIRPORT_PAGES
from tagtrail.sources.tables import SnapshotTable
from tagtrail.streaming.ingest import DEFAULT_TRIGGER


def start_airport_load(
    pages: DataFrame,
    table: SnapshotTable,
    root: str,
    quarantine: SnapshotTable | None = None,
    trigger: dict | None = None,
    on_load: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Take feed pages into the stored airport table as they arrive, and call ``on_load`` after each batch.

    The pages are landed below ``root``, a repeated batch in place of its first copy, and every batch loads all
    pages so far into the table as it was when the stream first started.  A feed is small, and this way the end of
    the feed and the first record of a code do not depend on how the pages are split into batches.
    """
    table.ensure()
    start = SnapshotTable(table.spark, f"{root}/start", table.schema)
    if not start.exists():
        start.write(table.read())

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/pages/batch={batch_id}")
        landed = batch.sparkSession.read.schema(AIRPORT_PAGES).parquet(f"{root}/pages").select(*AIRPORT_PAGES.names)
        records = airports.flatten_airports(airports.parse_pages(landed))
        if quarantine is not None:
            quarantine.write(airports.rejected_airports(records).dropDuplicates(["page_offset", "pos"]))
        table.write(airports.load_airports(start.read(), airports.first_per_airport(airports.valid_airports(records))))
        on_load()

    return (
        pages.writeStream.foreachBatch(run_batch)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
