"""Snapshot upserts: replacement by key, NULL keys, other days kept, replay idempotent."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from jobtide.operators.ids import assign_ids
from jobtide.sinks.snapshots import ensure_table, read_snapshots, upsert_snapshots

# Snapshot rows made up for the test, with a NULL key and a NULL date.
SEED = [
    (1, dt.date(2025, 6, 30), "Ha Noi", 5.0, 9.0, 4.0, 10),
    (2, dt.date(2025, 7, 1), "Ha Noi", 5.0, 9.0, 4.0, 11),
    (3, dt.date(2025, 7, 1), "Ha Noi", 6.0, 9.0, 4.0, 12),
    (4, dt.date(2025, 7, 1), None, None, 3.0, 1.5, 2),
    (5, dt.date(2025, 7, 1), "Da Nang", None, 3.0, 1.5, 2),
    (6, None, "Hue", None, 1.0, 0.5, 1),
]
SCHEMA = (
    "id long, query_date date, address string, min_salary double, max_salary double, "
    "avg_salary double, total_jobs long"
)
LATEST = [("address", "Ha Noi", None, 20.0, 8.0, 40), ("address", None, 1.0, 4.0, 2.0, 3),
          ("address", "Can Tho", 2.0, 6.0, 3.0, 5)]
LATEST_SCHEMA = "target string, dim string, min_salary double, max_salary double, avg_salary double, total_jobs long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: t[0])


def test_upsert(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "address_snapshots")
    ensure_table(spark, path, "address", spark.createDataFrame(SEED, SCHEMA))
    latest = spark.createDataFrame(LATEST, LATEST_SCHEMA)
    upsert_snapshots(spark, path, "address", latest, "2025-07-01")
    first = _rows(read_snapshots(spark, path, "address"))
    d1, d0 = dt.date(2025, 7, 1), dt.date(2025, 6, 30)
    assert first == [
        (1, d0, "Ha Noi", 5.0, 9.0, 4.0, 10),
        (2, d1, "Ha Noi", None, 20.0, 8.0, 40),
        (4, d1, None, 1.0, 4.0, 2.0, 3),
        (5, d1, "Da Nang", None, 3.0, 1.5, 2),
        (6, None, "Hue", None, 1.0, 0.5, 1),
        (7, d1, "Can Tho", 2.0, 6.0, 3.0, 5),
    ]
    upsert_snapshots(spark, path, "address", latest, "2025-07-01")
    assert _rows(read_snapshots(spark, path, "address")) == first
    upsert_snapshots(spark, path, "address", latest, "2025-07-02")
    again = _rows(read_snapshots(spark, path, "address"))
    assert len(again) == len(first) + 3 and max(r[0] for r in again) == 10


def test_ids_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).withColumn("x", F.col("id") * 2).drop("id")
    out = assign_ids(df, 41).collect()
    assert sorted(r.id for r in out) == list(range(42, 1042))
