"""Session settings and the shared work folder.

Jobs that write (table snapshots, stream checkpoints, quarantine tables)
write under the folder the cluster names in ``spark.checkpoint.dir``, which
every executor can reach.  ``work_dir`` reads that setting from the
session.  Only a local-mode session without the setting gets a fresh
temporary folder of its own; a cluster session without it is an error,
because a machine-local folder would not survive the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings the jobs are written for: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "tagtrail", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    value = sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if value:
        return value
    try:
        return spark.conf.get(CHECKPOINT_DIR_KEY)
    except Exception:
        return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's written tables and checkpoints."""
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder every executor can reach before running jobs that write"
        )
    local = tempfile.mkdtemp(prefix="tagtrail-")
    spark.sparkContext.setCheckpointDir(local)
    return _configured_checkpoint_dir(spark).rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
