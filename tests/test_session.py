"""The shared work folder comes from the session's checkpoint setting."""

from __future__ import annotations

from tagtrail.session import run_dir, work_dir


def test_work_dir_is_the_configured_checkpoint_folder(spark):
    configured = spark.sparkContext.getCheckpointDir()
    assert configured
    assert work_dir(spark) == configured.rstrip("/")


def test_each_run_gets_a_fresh_folder(spark):
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second
    assert first.startswith(work_dir(spark) + "/job/")
