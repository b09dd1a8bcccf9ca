"""Streaming jobs run as bounded drains of the stored posting topic.

Each job reads ``posting_messages`` as a stream from its earliest message
(the file source stands in for the broker), runs with an available-now
trigger so it stops once the input is drained, and returns the final result
read back from what it published or stored.  Checkpoints, topics and tables
go to a fresh folder under the shared working folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans.messages import _DECODED_SQL
from jobtide.session import run_folder
from jobtide.sources.topics import stored_table, stream_topic
from jobtide.streaming import crawls
from jobtide.streaming import postings as sp
from jobtide.streaming import reports as sr


def _posting_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored posting topic as a stream from its earliest message."""
    return stream_topic(
        spark, data_dir, max_files_per_trigger=max_files_per_trigger, file_glob="posting_messages.parquet"
    )


def run_salary_reports(
    spark: SparkSession, messages: DataFrame, root: str, reports: tuple[str, ...] = sr.REPORTS
) -> DataFrame:
    """Drain ``messages`` through the report queries; return final report rows."""
    topics = os.path.join(root, "report-topics")
    queries = sr.start_report_queries(messages, topics, os.path.join(root, "checkpoints"), reports)
    sr.await_all(queries)
    return sr.final_report_rows(spark, topics, reports)


def stream_salary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole streaming report job; the final row per report and dimension."""
    root = run_folder(spark, "stream-reports")
    return run_salary_reports(spark, _posting_stream(spark, data_dir), root)


def stream_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running address report; the last emitted row per location."""
    root = run_folder(spark, "stream-address")
    rows = run_salary_reports(spark, _posting_stream(spark, data_dir), root, ("address",))
    return rows.select(F.col("dim").alias("address_cleaned"), "min_salary", "max_salary", "avg_salary", "total_jobs")


def reports_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report message the streaming job published, by topic."""
    root = run_folder(spark, "reports-publish")
    topics = os.path.join(root, "report-topics")
    sr.await_all(sr.start_report_queries(_posting_stream(spark, data_dir), topics, os.path.join(root, "checkpoints")))
    return sr.published_reports(spark, topics)


def stream_daily_board_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per collection day and board, late postings counted in their day."""
    root = run_folder(spark, "stream-daily-counts")
    out = os.path.join(root, "changelog")
    q = sp.start_daily_board_counts(_posting_stream(spark, data_dir), out, os.path.join(root, "checkpoint"))
    sr.await_all([q])
    return sp.latest_rows(spark, out, ["query_day", "source"], sp.DAILY_COUNTS_SCHEMA)


def stream_dedup_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct posting message once, with its earliest copy."""
    root = run_folder(spark, "stream-dedup")
    out = os.path.join(root, "deduped")
    q = sp.start_dedup_postings(_posting_stream(spark, data_dir), out, os.path.join(root, "checkpoint"))
    sr.await_all([q])
    return sp.read_deduped(spark, out)


def stream_postings_to_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting messages stored exactly once; undecodable ones quarantined."""
    root = run_folder(spark, "stream-history")
    table = os.path.join(root, "history")
    q = sp.start_postings_to_history(
        _posting_stream(spark, data_dir), table, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint")
    )
    sr.await_all([q])
    return sp.read_history(spark, table)


# DuckDB statements of the final results (the stored topic drained in one run).
STREAM_DEDUP_POSTINGS_SQL = """
SELECT key, value,
       arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
       arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
       min("timestamp") AS "timestamp"
FROM posting_messages GROUP BY key, value
"""

STREAM_DAILY_BOARD_COUNTS_SQL = f"""
SELECT query_day, source, count(*) AS postings, count(*) FILTER (WHERE max_salary > 0) AS stated
FROM ({_DECODED_SQL}) GROUP BY query_day, source
"""

STREAM_POSTINGS_TO_HISTORY_SQL = f"""
WITH objects AS (
  SELECT "partition", "offset" FROM (SELECT "partition", "offset", decode(value) AS v FROM posting_messages)
  WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END)
SELECT d."partition", d."offset", position, company, address, source, query_day, min_salary, max_salary,
       final_exp AS experience
FROM ({_DECODED_SQL}) d JOIN objects o ON d."partition" = o."partition" AND d."offset" = o."offset"
"""


def crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each board's page fetches split into crawls by their pauses."""
    root = run_folder(spark, "crawl-sessions")
    schema = "crawl_id bigint, source string, page_no int, fetched_at timestamp"
    fetches = spark.readStream.schema(schema).parquet(stored_table(data_dir, "listing_pages.parquet"))
    out = os.path.join(root, "sessions")
    crawls.start_crawl_sessions(fetches, out, os.path.join(root, "checkpoint")).awaitTermination()
    return crawls.latest_sessions(spark, out)
