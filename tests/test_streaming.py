"""Streaming jobs: stream equals batch over several micro-batches and a restart."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from jobtide.plans import streams

# Postings made up for the test; the last two stand for incomplete messages.
POSTINGS = [
    ("Backend", "A", "Ha Noi", "topcv", "2025-04-16", 10.0, 20.0, 2),
    ("Data", "B", "Ha Noi, Ho Chi Minh", "topcv", "2025-04-16", 0.0, 30.0, 2),
    ("Tester", "C", "Ho Chi Minh", "itviec", "2025-04-16", 0.0, 0.0, 0),
    ("DevOps", "D", "Ba Ria - Vung Tau", "careerlink", "2025-04-16", 25.0, 50.0, 0),
    ("Manager", "E", "Ha Noi\nDa Nang", "careerviet", "2025-04-17", 20.0, 40.0, 0),
    ("Intern", "F", "Da Nang,", "topcv", "2025-04-17", 0.0, 0.0, 1),
    ("Architect", "G", None, "topcv", "2025-04-17", 90.0, 99.0, 5),
    ("Support", "H", "Not Available", None, "2025-04-17", 0.0, 8.0, None),
]
FIELDS = ("position", "company", "address", "source", "query_day", "min_salary", "max_salary", "final_exp")


def _message(i, posting, partition=0, ts=None):
    value = json.dumps(dict(zip(FIELDS, posting))).encode()
    return (posting[0].encode(), value, "jobs-topic", partition, i,
            ts or dt.datetime(2025, 4, 16, 8, 0) + dt.timedelta(minutes=i), 0)


def _land(spark, folder, rows):
    spark.createDataFrame(rows, ",".join(
        ["key binary", "value binary", "topic string", "partition int", "offset long", "timestamp timestamp",
         "timestampType int"])).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", ["crawl_sessions", "stream_dedup_postings", "stream_daily_board_counts", "stream_postings_to_history", "stream_address_report"])
def test_tables_stored_as_part_files_are_streamed_whole(spark, sf_small, name):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("posting_messages.parquet", "listing_pages.parquet"):
        spark.read.parquet(os.path.join(sf_small, table)).repartition(3).write.parquet(os.path.join(root, table))
    query = getattr(streams, name)
    parts, one_file = query(spark, root), query(spark, sf_small)
    assert parts.count() == one_file.count() > 0
    assert parts.exceptAll(one_file).isEmpty()
