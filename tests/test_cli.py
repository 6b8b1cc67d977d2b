"""The command-line runner prints a job's result."""

from __future__ import annotations

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_runs_a_job_from_the_command_line(test_data_root):
    result = subprocess.run(
        [sys.executable, "-m", "tagtrail", "delayed_lost_rate", f"{test_data_root}/sf0.001",
         "--master", "local[2]", "--show", "3", "--conf", "spark.ui.enabled=false"],
        cwd=REPO, capture_output=True, text=True, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "delayed_lost_percentage" in result.stdout


def test_unknown_job_is_refused(test_data_root):
    result = subprocess.run(
        [sys.executable, "-m", "tagtrail", "no_such_job", f"{test_data_root}/sf0.001", "--master", "local[1]",
         "--conf", "spark.ui.enabled=false"],
        cwd=REPO, capture_output=True, text=True, timeout=300,
    )
    assert result.returncode != 0 and "unknown job" in result.stderr


def test_job_arguments_pass_through(test_data_root):
    result = subprocess.run(
        [sys.executable, "-m", "tagtrail", "delayed_lost_rate_at_hub", f"{test_data_root}/sf0.001",
         "--master", "local[2]", "--arg", "airport=NO SUCH AIRPORT", "--conf", "spark.ui.enabled=false"],
        cwd=REPO, capture_output=True, text=True, timeout=300,
    )
    assert result.returncode == 0, result.stderr[-2000:]
    assert "QHB" not in result.stdout and "delayed_lost_percentage" in result.stdout
