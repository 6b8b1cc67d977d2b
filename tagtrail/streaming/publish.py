"""Publishing the typed scan export as a stream of scan messages.

Each new export row becomes one eight-key JSON message, and a restart resumes
after the last written batch.  The file sink writes every batch exactly once;
the Kafka sink may write a batch again after a failure (at least once).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tagtrail.operators import scans
from tagtrail.sources.scan_topic import stream_writer


def start_publish(
    scan_log: DataFrame, target: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, **options: str
) -> StreamingQuery:
    """Encode a streaming scan export and append the messages to ``target``."""
    if fmt == "kafka":
        messages = scans.kafka_records(scan_log)
    else:
        messages = scans.encode_scans(scan_log)
    writer = stream_writer(messages, target, checkpoint, fmt, **options)
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
