"""The airport feed: JSON pages fetched at offsets 0, 100, 200, ...

Pages are landed as rows ``(page_offset, fetched_at, body)`` and read with a
declared schema.  Paging order comes from ``page_offset``, so the pages can
be read in any number of partitions; the end of the feed is applied after
reading (see ``tagtrail.operators.airports.pages_before_end``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagtrail.schemas import AIRPORT_PAGES
from tagtrail.sources.scan_topic import file_stream


def read_airport_pages(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Landed feed pages with the declared page schema."""
    return spark.read.schema(AIRPORT_PAGES).options(**options).format(fmt).load(path).select(
        *[f.name for f in AIRPORT_PAGES.fields]
    )


def read_airport_page_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """Feed pages as a stream, as they are landed."""
    return file_stream(spark, path, AIRPORT_PAGES, fmt, options).select(*AIRPORT_PAGES.names)
