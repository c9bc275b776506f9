"""The command-line runner finds jobs by name and writes their result."""

from __future__ import annotations

import os

import pytest

from tripmart.__main__ import find_job, main
from tripmart.plans import layers


def test_runs_a_job_into_a_path(spark, sf001, fresh_dir):
    out = os.path.join(fresh_dir, "funnel")
    assert main(["quality_funnel", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 4


def test_unknown_job_is_refused():
    assert find_job("refresh_layers") is layers.refresh_layers
    with pytest.raises(SystemExit):
        find_job("no_such_job")
