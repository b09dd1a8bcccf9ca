"""Crawl sessions from a stream of page fetches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.streaming.postings import _trigger

#: A fetch this long after a board's previous one starts a new session.
PAUSE_SECONDS = 30 * 60
SESSIONS_SCHEMA = (
    "source string, started_at timestamp, ended_at timestamp, fetches bigint, pages bigint, longest_pause double"
)


def start_crawl_sessions(
    fetches: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Keep the sessions of each board's fetches up to date, however late one arrives.

    A late fetch counts in its session and may join two, so sessions stay open and
    every micro-batch writes all of them to its own folder.  A session's state holds the
    times and pages of one crawl.
    """
    # Windows that touch are joined; a pause of exactly the limit must part them.
    gap = F.session_window("fetched_at", f"{PAUSE_SECONDS * 1_000_000 - 1} microseconds")
    sessions = fetches.groupBy("source", gap.alias("session")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.collect_set("fetched_at").alias("times"),
        F.collect_set(F.struct("crawl_id", "page_no")).alias("pages"),
    )
    micros = F.array_sort(F.transform("times", lambda t: F.unix_micros(t)))
    pauses = F.transform(micros, lambda t, i: F.when(i > 0, t - F.get(micros, i - 1)).otherwise(0))
    found = sessions.select(
        "source",
        F.array_min("times").alias("started_at"),
        F.array_max("times").alias("ended_at"),
        "fetches",
        F.size("pages").cast("bigint").alias("pages"),
        (F.array_max(pauses) / 1e6).alias("longest_pause"),
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = found.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def latest_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The sessions as the last micro-batch left them."""
    stored = spark.read.schema(f"{SESSIONS_SCHEMA}, batch long").parquet(out_dir)
    last = stored.agg(F.max("batch")).first()[0]
    return stored.where(F.col("batch") == F.lit(last)).drop("batch")
