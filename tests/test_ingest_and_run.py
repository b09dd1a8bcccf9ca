"""Ingest, append and the whole daily run over the smallest stored tables."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F
from jobtide.plans.daily_run import run_day


def _scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_daily_run_end_to_end(spark, sf_small):
    out = run_day(spark, sf_small, _scratch(), run_date="2025-07-01")
    new_days = {r.query_day for r in out["new_rows"].select("query_day").distinct().collect()}
    digest = out["digest"].collect()
    assert {r.query_day for r in digest} == new_days
    assert all(0 < len(r.top_jobs) <= 10 for r in digest)
    snaps = out["snapshots"]
    assert snaps.where(F.col("query_date") == dt.date(2025, 7, 1)).count() > 0
    assert snaps.groupBy("report", "query_date", "dim").count().where(
        (F.col("count") > 1) & (F.col("query_date") == dt.date(2025, 7, 1))
    ).count() == 0
