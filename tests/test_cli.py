"""The command-line runner finds every job and runs one."""

import os
import tempfile

from jobtide.__main__ import main


def test_runs_a_job(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "report")
    assert main(["address_report", sf_small, "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
