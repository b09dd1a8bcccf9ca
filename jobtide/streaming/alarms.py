"""An alarm for stored postings whose message did not reach the posting topic in time.

Jobs table and topic are written one after the other, so a posting can be in the one
and not in the other.  Both are read as streams and joined on the posting's content,
as messages carry no id of the table.  Watermarks tell when a posting's time is over:
then its row leaves the state, as an alarm if no message came.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.text import ascii_fold
from jobtide.streaming.postings import _trigger

ALARM_SCHEMA = "id bigint, source string, query_day date, position string, company string"


def posting_identity(experience: str) -> Column:
    """A posting's eight values, texts folded as in messages; null equals null."""
    texts = [ascii_fold(F.col(c)).alias(c) for c in ("position", "company", "address")]
    others = ["source", F.col("query_day").cast("string").alias("query_day"), "min_salary", "max_salary", F.col(experience).alias("experience")]
    return F.to_json(F.struct(*texts, *others), {"ignoreNullFields": "false"})


def start_lost_posting_alarm(
    stored: DataFrame,
    messages: DataFrame,
    out_dir: str,
    checkpoint: str,
    hours: int = 24,
    lateness: str = "0 seconds",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Report each stored posting without a message ``hours`` after its day began (UTC).

    ``stored`` streams rows of the jobs table, ``messages`` decoded postings with
    ``sent_at``.  Rows without a day are left out.  Rows may arrive in any order within
    ``lateness`` of event time.  Alarms are written by micro-batch, so each is raised once
    across restarts.
    """
    day_start = F.timestamp_seconds(F.unix_date("query_day").cast("bigint") * 86400)
    rows = (
        stored.where("query_day is not null")
        .select("id", "source", "query_day", "position", "company", posting_identity("experience").alias("posting"), day_start.alias("stored_at"))
        .withWatermark("stored_at", lateness)
    )
    sent = messages.select(posting_identity("experience").alias("sent_posting"), "sent_at").withWatermark("sent_at", lateness)
    in_time = F.expr(f"posting = sent_posting AND sent_at >= stored_at AND sent_at < stored_at + INTERVAL {hours} HOURS")
    lost = rows.join(sent, in_time, "left_outer").where("sent_posting is null").select("id", "source", "query_day", "position", "company")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = lost.writeStream.outputMode("append").foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


def read_alarms(spark: SparkSession, out_dir: str) -> DataFrame:
    """All alarms raised so far."""
    return spark.read.schema(f"{ALARM_SCHEMA}, batch long").parquet(out_dir).drop("batch")
