"""Reading source tables and publishing table snapshots atomically.

A stored table (the bag table, the airport table) lives under one root
folder as numbered snapshot folders ``snapshot-000...N``.  A write never
touches an existing snapshot: it writes the next folder, and Spark's job
commit drops the ``_SUCCESS`` marker there only once every file is in
place.  Readers take the highest-numbered snapshot that has the marker, so
a failed or half-finished write leaves the previous snapshot current and
readable, and a new table becomes visible as a whole.  This is also why an
upsert can read the current snapshot and write the next one in the same
job: Spark refuses to overwrite a path that the job itself reads.

There must be one writer per table at a time (one ingest stream, one
airport load).  Old snapshots are kept; removing them is left to the
storage's retention rules.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_PREFIX = "snapshot-"
_SNAPSHOT_RE = re.compile(r"^snapshot-(\d+)$")
SUCCESS_MARKER = "_SUCCESS"


def read_parquet_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def with_load_metrics(df: DataFrame, name: str, **counted: Column) -> tuple[DataFrame, Observation]:
    """Count the rows of a load as they flow through its first action.

    The count is read from ``observation.get["rows"]`` once that action has
    run; it costs no extra pass over the data.  Rows that meet a condition of
    ``counted`` are counted too, under its name.
    """
    observation = Observation(name)
    metrics = [F.count_if(condition).alias(key) for key, condition in counted.items()]
    return df.observe(observation, F.count(F.lit(1)).alias("rows"), *metrics), observation


def table_path(data_dir: str, name: str) -> str:
    """Location of a source table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class _FileSystem:
    """The Hadoop file system behind a path, reached through the session's JVM gateway."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        self._root = self._path_cls(root)
        self._fs = self._root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def qualified_root(self) -> str:
        return self._fs.makeQualified(self._root).toString()

    def children(self) -> list[str]:
        if not self._fs.exists(self._root):
            return []
        return [status.getPath().getName() for status in self._fs.listStatus(self._root) if status.isDirectory()]

    def exists(self, relative: str) -> bool:
        return self._fs.exists(self._path_cls(self._root, relative))


class SnapshotTable:
    """A table published as immutable, numbered snapshots under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self._fs = _FileSystem(spark, root)
        self.root = self._fs.qualified_root()

    def _snapshot_versions(self) -> list[int]:
        return sorted(int(m.group(1)) for m in (_SNAPSHOT_RE.match(n) for n in self._fs.children()) if m)

    def current_version(self) -> int | None:
        """The highest snapshot with its commit marker.

        Markers are checked from the newest folder down, so a table with a
        long history costs one listing and usually one marker check.
        """
        for version in reversed(self._snapshot_versions()):
            if self._fs.exists(f"{SNAPSHOT_PREFIX}{version:020d}/{SUCCESS_MARKER}"):
                return version
        return None

    def committed_versions(self) -> list[int]:
        """Every snapshot that was written completely."""
        return [v for v in self._snapshot_versions() if self._fs.exists(f"{SNAPSHOT_PREFIX}{v:020d}/{SUCCESS_MARKER}")]

    def read_all(self) -> DataFrame:
        """The rows of all committed snapshots together."""
        paths = [self.snapshot_path(version) for version in self.committed_versions()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def exists(self) -> bool:
        return self.current_version() is not None

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/{SNAPSHOT_PREFIX}{version:020d}"

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of one committed snapshot: the current one unless ``version`` is given.

        The path is resolved once, so every report built on the returned
        frame reads the same snapshot even while a writer publishes the next.
        """
        if version is None:
            version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table at {self.root} has no committed snapshot")
        return self.spark.read.schema(self.schema).parquet(self.snapshot_path(version))

    def ensure(self) -> None:
        """Create the table, empty, unless a committed snapshot exists."""
        if not self.exists():
            self.write(self.spark.createDataFrame([], self.schema))

    def write(self, rows: DataFrame) -> int:
        """Publish ``rows`` as the next snapshot and return its version.

        Every committed snapshot folder is immutable, so the next version is
        one above the highest folder of any state; a folder left by a failed
        write is never reused.
        """
        used = self._snapshot_versions()
        version = (used[-1] + 1) if used else 0
        ordered = rows.select(*[f.name for f in self.schema.fields])
        ordered.write.mode("errorifexists").parquet(self.snapshot_path(version))
        return version
