"""The whole daily run, in the order the jobs depend on each other.

1. Ingest the listing pages that are new: cards -> postings, appended to the
   jobs table and published to the posting topic.
2. Drain the posting topic's new messages through the streaming salary reports,
   which carry their totals on and publish changed rows to the report topics.
3. Upsert the new report messages' latest totals into the three snapshot tables
   under the run's date.
4. Build the digest of the days that received postings.

Tables, topics and reading positions live in one store.  Runs on a lasting
store continue where the last one stopped: a page is ingested once, and a
posting is counted once.
"""

from __future__ import annotations

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.listing_html import BOARD_SELECTORS
from jobtide.functions.messages import REPORT_TOPICS
from jobtide.operators import history as hops
from jobtide.operators.parallel import spread
from jobtide.plans.ingest import ingest_new_pages
from jobtide.plans.snapshots import store_new_reports
from jobtide.session import run_folder
from jobtide.sinks.jobs_table import read_jobs, table_exists
from jobtide.sinks.snapshots import SNAPSHOT_TABLES
from jobtide.sources.tables import read_table
from jobtide.sources.topics import MESSAGE_SCHEMA, stream_topic
from jobtide.streaming import reports as sr

DEFAULT_RUN_DATE = "2025-07-01"


def _ensure_topic(spark: SparkSession, path: str) -> None:
    """A stream needs its topic's folder to exist, even before any message does."""
    if not table_exists(spark, path):
        spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("append").parquet(path)


def run_store(
    spark: SparkSession, pages: DataFrame, root: str, run_date: str | None = None, stored: str | None = None
) -> dict[str, DataFrame]:
    """Run every step on the store at ``root``; returns each step's output.

    ``run_date`` is today unless given.  ``stored`` names a data folder whose
    history, topics and snapshots the store takes over in its first run; give
    the same in every run.
    """
    run_date = run_date or date.today().isoformat()
    jobs_path, topic = os.path.join(root, "jobs"), os.path.join(root, "posting-topic")
    report_topics = os.path.join(root, "report-topics")

    new_rows = ingest_new_pages(
        spark, pages, jobs_path, topic,
        seed=read_table(spark, stored, "job_history") if stored else None,
    )

    postings = stream_topic(spark, topic)
    if stored:
        postings = stream_topic(spark, stored, file_glob="posting_messages.parquet").unionByName(postings)
    sr.await_all(sr.start_report_queries(postings, report_topics, os.path.join(root, "checkpoints")))

    for name, _ in REPORT_TOPICS.values():
        _ensure_topic(spark, os.path.join(report_topics, name, "batch=none"))
    reports = stream_topic(spark, os.path.join(report_topics, "*", "batch=*"))
    seeds = None
    if stored:
        reports = stream_topic(spark, stored, file_glob="report_messages.parquet").unionByName(reports)
        seeds = {t: read_table(spark, stored, name) for t, name in SNAPSHOT_TABLES.items()}
    snapshots = store_new_reports(spark, reports, root, run_date, seeds)

    days = new_rows.select("query_day").distinct()
    digest = hops.daily_digest(read_jobs(spark, jobs_path).join(days, "query_day", "left_semi"))
    return {"new_rows": new_rows, "snapshots": snapshots, "digest": digest}


def run_day(spark: SparkSession, data_dir: str, root: str, run_date: str | None = None) -> dict[str, DataFrame]:
    """One daily run over the saved pages of ``data_dir``, on the store at ``root``."""
    return run_store(spark, spread(read_table(spark, data_dir, "listing_pages")), root, run_date, stored=data_dir)


def daily_market_run(
    spark: SparkSession, data_dir: str, run_date: str | None = DEFAULT_RUN_DATE, store: str | None = None
) -> DataFrame:
    """End-to-end daily run; returns the digest of the days that got postings."""
    out = run_day(spark, data_dir, store or run_folder(spark, "daily-run"), run_date)
    return out["digest"].orderBy(F.col("query_day"))


def successive_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three daily runs on one store, and what each added for every board.

    The first run sees the pages of the first half of the collection, the others
    all pages; the third finds nothing new.
    """
    root = run_folder(spark, "successive-runs")
    pages = spread(read_table(spark, data_dir, "listing_pages"))
    early = pages.where(F.col("query_day") < "2025-01-01")
    boards = spark.createDataFrame([(b,) for b in BOARD_SELECTORS], "source string")
    runs = []
    for run_no, (day, seen) in enumerate((("2025-01-01", early), ("2025-07-01", pages), ("2025-07-02", pages)), 1):
        out = run_store(spark, seen, root, day)
        out["digest"].write.parquet(os.path.join(root, "digests", day))
        new = out["new_rows"].groupBy("source").agg(
            F.count_distinct("crawl_id", "page_no").alias("new_pages"), F.count(F.lit(1)).alias("new_postings")
        )
        stored = read_jobs(spark, os.path.join(root, "jobs")).groupBy("source").agg(F.count(F.lit(1)).alias("jobs_total"))
        totals = sr.final_report_rows(spark, os.path.join(root, "report-topics"), ("source",))
        reported = totals.select(F.col("dim").alias("source"), F.col("total_jobs").alias("reported_total"))
        counts = ["new_pages", "new_postings", "jobs_total", "reported_total"]
        of_run = boards.join(new, "source", "left").join(stored, "source", "left").join(reported, "source", "left")
        runs.append(of_run.na.fill(0, counts).select(F.lit(run_no).alias("run_no"), "source", *counts).checkpoint())
    return runs[0].unionByName(runs[1]).unionByName(runs[2])
