"""The scan topic: reading raw messages and publishing encoded scans.

Raw messages always take the shape ``(seq BIGINT, broker_ts TIMESTAMP,
value BINARY)``, where ``seq`` orders arrivals.  Two transports give that
shape:

* ``parquet`` — messages landed as Parquet files that carry their own
  ``seq`` (the batch backfill and the file-based stream).
* ``kafka`` — a live topic.  Producers key each message by ``baggage_id``,
  so all scans of a bag share one partition and the partition's offsets
  order them; ``seq`` packs ``(partition, offset)`` into one BIGINT that is
  unique and preserves each bag's arrival order.  Needs the Kafka connector
  on the cluster's classpath.

A topic without keys spreads a bag's scans over partitions, so offsets alone do
not order them.  Read with ``keyed=False``, ``seq`` holds three columns instead:
the broker's time, then partition and offset (``UNKEYED_ARRIVAL``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType, LongType, StructType, TimestampType

from tagtrail.schemas import RAW_SCANS, SCAN_LOG

# Bits of ``seq`` given to the Kafka offset; the partition number sits above them.
KAFKA_OFFSET_BITS = 40

#: Arrival order of a topic without keys: the type of ``seq`` in its messages and in their bag table.
UNKEYED_ARRIVAL = (
    StructType().add("timestamp", TimestampType()).add("partition", IntegerType()).add("offset", LongType())
)


def unkeyed_messages(records: DataFrame) -> DataFrame:
    """Records of a topic without keys, batch or stream, as messages whose ``seq`` orders them over all partitions."""
    arrival = F.struct(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in UNKEYED_ARRIVAL])
    return records.select(arrival.alias("seq"), F.col("timestamp").alias("broker_ts"), "value")


def _from_kafka(df: DataFrame, keyed: bool = True) -> DataFrame:
    if not keyed:
        return unkeyed_messages(df)
    seq = F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS) + F.col("offset")
    return df.select(seq.alias("seq"), F.col("timestamp").alias("broker_ts"), "value")


def read_scan_messages(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """All messages of the topic, from the earliest, as a batch DataFrame."""
    if fmt == "kafka":
        raw = spark.read.format("kafka").option("startingOffsets", "earliest").options(**options).load()
        return _from_kafka(raw)
    return spark.read.schema(RAW_SCANS).options(**options).format(fmt).load(path).select(
        *[f.name for f in RAW_SCANS.fields]
    )


def spread_over_cores(df: DataFrame) -> DataFrame:
    """Deal the rows of a batch round-robin over every core when it has fewer partitions than cores.

    Decoding messages is CPU-bound, and a topic landed as a few large files,
    or a micro-batch from a topic with few partitions, would otherwise leave
    most cores idle.  Inputs that already have a partition per core are
    returned unchanged, so large inputs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path names a single file rather than a folder, in whatever file system it lies."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).isFile(location)


def file_stream(spark: SparkSession, path: str, schema, fmt: str, options: dict[str, str]) -> DataFrame:
    """New files of a folder, or a single file, as a stream."""
    reader = spark.readStream.schema(schema).format(fmt)
    if _is_file(spark, path):
        # Streams watch folders: watch the file's own and keep only that file.
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", name).options(**options).load(folder)
    return reader.options(**options).load(path)


def read_scan_stream(
    spark: SparkSession, path: str | None, fmt: str = "parquet", keyed: bool = True, **options: str
) -> DataFrame:
    """The topic as a streaming DataFrame, from the earliest message, with the declared message schema.

    ``keyed=False`` reads a Kafka topic whose messages have no keys; its bag table takes ``UNKEYED_ARRIVAL``.
    """
    if fmt == "kafka":
        raw = (
            spark.readStream.format("kafka")
            .option("startingOffsets", "earliest")
            .options(**options)
            .load()
        )
        return _from_kafka(raw, keyed)
    return file_stream(spark, path, RAW_SCANS, fmt, options).select(*[f.name for f in RAW_SCANS.fields])


def read_scan_log_stream(spark: SparkSession, path: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The typed scan export read as a stream of new rows."""
    return file_stream(spark, path, SCAN_LOG, fmt, options)


def publish_messages(messages: DataFrame, path: str, fmt: str = "parquet", **options: str) -> None:
    """Write a batch of encoded messages to the topic (``kafka``) or to a folder (a file format).

    For Kafka, take them from ``operators.scans.kafka_records``, which keys each one by its bag.
    """
    writer = messages.write.format(fmt).options(**options)
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode("append").save(path)


def stream_writer(messages: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", **options: str) -> DataStreamWriter:
    """A stream writer that appends encoded messages to the topic or a folder.

    A folder gets every batch exactly once.  Kafka may get a batch again after a failure; readers of the topic
    tell repeated messages by their content.
    """
    writer = messages.writeStream.format(fmt).option("checkpointLocation", checkpoint).options(**options)
    if fmt != "kafka":
        writer = writer.option("path", path)
    return writer.outputMode("append")
