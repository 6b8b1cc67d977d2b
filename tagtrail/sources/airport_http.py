"""Fetching the airport feed over HTTP as a partitioned Spark source.

The feed answers ``GET <url>?limit=<n>&offset=<k>`` with one JSON page.
Its length is unknown until an empty page arrives, so the pages are fetched in
rounds: each asks for as many pages as all before it, split into offset ranges
that run as separate tasks, until one round holds the end of the feed.  A feed
of n pages thus takes at most about 2n requests and few rounds.  Every round is
landed to storage once, so later steps never refetch its pages, and the
end-of-feed rule is applied in Spark (``tagtrail.operators.airports.pages_before_end``).
HTTP errors raise and fail the task.
"""

from __future__ import annotations

import datetime as dt
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tagtrail.operators.airports import feed_end, parse_pages
from tagtrail.schemas import AIRPORT_PAGES

SOURCE_NAME = "airport_feed"

#: Pages of the first round.
FIRST_PAGES = 8
#: A feed that has not ended after this many pages is taken to be broken.
MAX_PAGES = 100_000


class OffsetRange(InputPartition):
    """Pages ``first``, ``first + page_size``, ... below ``stop``."""

    def __init__(self, first: int, stop: int):
        super().__init__((first, stop))
        self.first = first
        self.stop = stop


class AirportFeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", "100"))
        self.first_page = int(options.get("first_page", "0"))
        self.pages = int(options["pages"])
        self.pages_per_task = int(options.get("pages_per_task", "10"))
        self.timeout = float(options.get("timeout_seconds", "60"))

    def partitions(self) -> list[OffsetRange]:
        step = self.page_size * self.pages_per_task
        start, stop = self.page_size * self.first_page, self.page_size * (self.first_page + self.pages)
        return [OffsetRange(first, min(first + step, stop)) for first in range(start, stop, step)]

    def read(self, partition: OffsetRange):
        for offset in range(partition.first, partition.stop, self.page_size):
            url = self.url.format(offset=offset, limit=self.page_size)
            with urllib.request.urlopen(url, timeout=self.timeout) as response:
                body = response.read().decode("utf-8")
            yield (offset, dt.datetime.now(dt.timezone.utc), body)


class AirportFeedSource(DataSource):
    """``spark.read.format("airport_feed")`` with options ``url`` (a template with
    ``{offset}`` and ``{limit}``), ``first_page``, ``pages``, ``page_size`` and ``pages_per_task``."""

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return "page_offset BIGINT, fetched_at TIMESTAMP, body STRING"

    def reader(self, schema) -> AirportFeedReader:
        return AirportFeedReader(self.options)


def fetch_airport_pages(spark: SparkSession, url: str, pages: int, first_page: int = 0, **options: str) -> DataFrame:
    """A stretch of the feed's pages as a DataFrame (fetched again on every action)."""
    spark.dataSource.register(AirportFeedSource)
    return (
        spark.read.format(SOURCE_NAME)
        .options(url=url, pages=str(pages), first_page=str(first_page), **options)
        .load()
        .select(*[F.col(f.name).cast(f.dataType) for f in AIRPORT_PAGES.fields])
    )


def land_airport_pages(
    spark: SparkSession, url: str, target: str, first_pages: int = FIRST_PAGES, max_pages: int = MAX_PAGES, **options: str
) -> DataFrame:
    """Fetch the whole feed once into Parquet at ``target`` and return the landed pages.

    Raises when no page within ``max_pages`` ends the feed, since the airport list would be cut short.
    """
    landed, size = 0, first_pages
    while landed < max_pages:
        size = min(size, max_pages - landed)
        path = f"{target}/first_page={landed}"
        fetch_airport_pages(spark, url, size, landed, **options).write.mode("errorifexists").parquet(path)
        if feed_end(parse_pages(spark.read.schema(AIRPORT_PAGES).parquet(path))).first()["end_page_offset"] is not None:
            return spark.read.schema(AIRPORT_PAGES).parquet(target).select(*AIRPORT_PAGES.names)
        landed += size
        size = landed
    raise RuntimeError(f"the airport feed did not end within {max_pages} pages")
