"""The stored bag table: a base and the batches of scans since, both cut into buckets by bag.

A batch writes only the bags that it touches, and looks up only their buckets to see what it changes.  Readers lay
the batches over the base: a bag that the topic has set keeps the row of its last-arrived scan, whatever batch
brought it, so a message that is delivered again in a later batch cannot bring an old state back.

Beside the bags, the table keeps how many of them are in each state (airport and status).  A batch takes every bag
it changes out of its old group and adds it to its new one, so reports need not read the bags again.

What belongs to the table stands in a small log, published as one snapshot for each commit: bags and counts change
together, and a batch that is repeated after a failure replaces its own entry.  After ``COMPACT_AFTER`` batches the
buckets they touched are written anew as part of the base; all others stay as they are.  There must be one writer
at a time, and old files are left to the storage's retention rules.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, IntegerType, LongType, StringType, StructType

from tagtrail.operators.reports import bag_status_counts, moved_status_counts
from tagtrail.operators.scans import latest_per_bag
from tagtrail.schemas import BAG_COLUMNS, BAGS
from tagtrail.sources.tables import SnapshotTable

#: Buckets of a new table.  A table keeps the number that it was made with.
BUCKETS = 16
#: Batches after which their buckets are folded into the base.
COMPACT_AFTER = 16

BASE, BATCH, COUNTS = "base", "batch", "counts"

#: One entry for each folder that belongs to the table, and the buckets that are valid there.
LOG = (
    StructType()
    .add("kind", StringType())
    .add("source", StringType())
    .add("batch", LongType())
    .add("folder", StringType())
    .add("buckets", ArrayType(IntegerType()))
    .add("bucket_count", IntegerType())
)


class BagTable:
    """One current row per bag, stored under ``root``.

    ``arrival`` is the type of ``seq``, which orders scans by their arrival: a number, or several columns for a
    topic whose messages have no keys (``sources.scan_topic.UNKEYED_ARRIVAL``).
    """

    def __init__(self, spark: SparkSession, root: str, arrival: DataType | None = None, buckets: int = BUCKETS):
        self._spark = spark
        self.root = root
        self._buckets = buckets
        self._log = SnapshotTable(spark, f"{root}/log", LOG)
        self._known: dict[int, list[Row]] = {}  # the log's entries as of the version last seen
        # The base also remembers which rows the topic has set; only later arrivals replace those.
        self._schema = StructType([field for field in BAGS.fields if field.name != "seq"])
        self._schema = self._schema.add("seq", arrival or LongType()).add("from_topic", BooleanType())

    def exists(self) -> bool:
        return self._log.exists()

    def _entries(self) -> list[Row]:
        version = self._log.current_version()
        if version not in self._known:
            self._known = {version: self._log.read(version).collect()}
        return self._known[version]

    def _entry(self, kind: str, folder: str, buckets: Iterable[int] = (), source: str = "", batch: int | None = None) -> Row:
        return Row(**dict(zip(LOG.names, (kind, source, batch, folder, sorted(buckets), self._buckets))))

    def _commit(self, entries: list[Row]) -> None:
        version = self._log.write(self._spark.createDataFrame(entries, LOG).coalesce(1))
        self._known = {version: entries}

    def _write_bags(self, bags: DataFrame) -> str:
        """Write rows in a new folder, one part for each bucket."""
        folder = uuid.uuid4().hex
        bucket = F.pmod(F.xxhash64("baggage_id"), F.lit(self._buckets)).cast("int")
        # Rebalancing splits a bucket that is too large for one task.
        rows = bags.select(*self._schema.names, bucket.alias("bucket")).hint("rebalance", "bucket")
        rows.sortWithinPartitions("bucket", "baggage_id").write.partitionBy("bucket").parquet(f"{self.root}/bags/part={folder}")
        return folder

    def _write_counts(self, counts: DataFrame) -> Row:
        folder = uuid.uuid4().hex
        counts.write.parquet(f"{self.root}/counts/{folder}")
        return self._entry(COUNTS, folder)

    def _stored(self, entries: list[Row], buckets: Iterable[int] | None = None) -> DataFrame:
        """The rows of the named folders and their ``bucket``, of some buckets only where they are given."""
        wanted = None if buckets is None else set(buckets)
        valid = {
            entry.folder: [b for b in entry.buckets if wanted is None or b in wanted] for entry in entries if entry.kind != COUNTS
        }
        valid = {folder: found for folder, found in valid.items() if found}
        if not valid:
            return self._spark.createDataFrame([], self._schema).withColumn("bucket", F.lit(0))
        belongs = F.lit(False)
        for folder, found in valid.items():
            belongs |= (F.col("part") == folder) & F.col("bucket").isin(found)
        schema = StructType(list(self._schema.fields)).add("part", StringType()).add("bucket", IntegerType())
        reader = self._spark.read.schema(schema).option("basePath", f"{self.root}/bags")
        rows = reader.parquet(*[f"{self.root}/bags/part={folder}" for folder in valid])
        return rows.where(belongs).drop("part")

    @staticmethod
    def _folded(stored: DataFrame) -> DataFrame:
        """The current row of each bag."""
        others = [column for column in stored.columns if column not in ("baggage_id", "bucket")]
        newest = F.max_by(F.struct(*others), F.struct("from_topic", "seq")).alias("newest")
        return stored.groupBy("baggage_id").agg(newest).select("baggage_id", "newest.*")

    def seed(self, bags: DataFrame) -> None:
        """Start the table from rows that any scan of their bag replaces."""
        kind = self._schema["seq"].dataType
        seq = F.col("seq") if bags.schema["seq"].dataType == kind else F.lit(None).cast(kind)
        base = self._entry(BASE, self._write_bags(bags.withColumn("seq", seq).withColumn("from_topic", F.lit(False))), range(self._buckets))
        self._commit([base, self._write_counts(bag_status_counts(self._stored([base])))])

    def ensure(self) -> None:
        """Create the table, empty, unless it exists."""
        if not self.exists():
            self.seed(self._spark.createDataFrame([], self._schema))

    def batches(self) -> int:
        """The batches that are not part of the base yet."""
        return sum(entry.kind == BATCH for entry in self._entries())

    @staticmethod
    def _without(entries: list[Row], source: str, batch: int | None) -> list[Row]:
        return [e for e in entries if batch is None or (e.kind, e.source, e.batch) != (BATCH, source, batch)]

    def before_batch(self, scans: DataFrame, source: str = "", batch: int | None = None) -> DataFrame:
        """The bags of the buckets that a batch scans, as they were before it, also when it is repeated.

        ``from_topic`` tells whether a scan has set the row; only later arrivals are new then.
        """
        entries = self._without(self._entries(), source, batch)
        bucket = F.pmod(F.xxhash64("baggage_id"), F.lit(entries[0].bucket_count)).cast("int")
        touched = [row[0] for row in scans.select(bucket).distinct().collect()]
        return self._folded(self._stored(entries, touched))

    def add_scans(self, scans: DataFrame, source: str = "", batch: int | None = None) -> int:
        """Commit the last-arrived scan of every bag in a batch; returns the batches since the base.

        ``source`` and ``batch`` name the batch, so that a repeated one replaces its first copy.
        """
        entries = self._entries()
        self._buckets = entries[0].bucket_count
        folder = self._write_bags(latest_per_bag(scans).withColumn("from_topic", F.lit(True)))
        changed = self._stored([self._entry(BATCH, folder, range(self._buckets))])
        touched = [row.bucket for row in changed.select("bucket").distinct().collect()]
        counts = next(entry for entry in entries if entry.kind == COUNTS)
        if touched:
            before = self._stored(entries, touched).select("baggage_id", "airport_code", "status", "seq", "from_topic")
            counts = self._write_counts(moved_status_counts(self._counts(counts), self._folded(before), changed))
        written = self._entry(BATCH, folder, touched, source, batch)
        entries = [*(e for e in self._without(entries, source, batch) if e.kind != COUNTS), written, counts]
        since = sum(entry.kind == BATCH for entry in entries)
        self._commit(entries)
        return since

    def read(self) -> DataFrame:
        """The current row of every bag."""
        return self._folded(self._stored(self._entries())).select(*BAG_COLUMNS)

    def _counts(self, entry: Row) -> DataFrame:
        return self._spark.read.schema("airport_code string, status string, bags bigint").parquet(f"{self.root}/counts/{entry.folder}")

    def status_counts(self) -> DataFrame:
        """Bags per airport code and status, as of the last commit."""
        return self._counts(next(entry for entry in self._entries() if entry.kind == COUNTS))

    def compact(self, source: str = "", but: int | None = None) -> None:
        """Fold the batches into the base, all but one that may be repeated.

        Buckets that no batch has touched are neither read nor written.
        """
        everything = self._entries()
        entries = self._without(everything, source, but)
        spared = [entry for entry in everything if entry not in entries]
        touched = {bucket for entry in entries if entry.kind == BATCH for bucket in entry.buckets}
        self._buckets = entries[0].bucket_count
        kept = [
            self._entry(BASE, entry.folder, set(entry.buckets) - touched)
            for entry in entries
            if entry.kind == BASE and set(entry.buckets) - touched
        ]
        if touched:
            kept.append(self._entry(BASE, self._write_bags(self._folded(self._stored(entries, touched))), touched))
        self._commit(kept + spared + [entry for entry in entries if entry.kind == COUNTS])
