"""Streaming jobs over the posting topic besides the salary reports.

* ``daily_board_counts``: postings per collection day and board, in update
  mode with all-time state, so a posting arriving weeks late still updates
  its own day.  No watermark: nothing is dropped for lateness.
* ``dedup_postings``: producer resends removed.  A streaming aggregation per
  (key, value) remembers each message; a message is passed on, as its
  earliest copy in the batch that first holds it, exactly once, restarts
  included.
* ``postings_to_history``: decoded postings appended to a stored table, and
  undecodable messages to a quarantine table, exactly once: each micro-batch
  overwrites its own ``batch=<id>`` folder, so a replayed batch replaces
  rather than duplicates, and the checkpoint guarantees no batch is skipped.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions import messages as msg
from jobtide.operators import messages as mops


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer


def _batch_writer(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            os.path.join(root, f"batch={batch_id}")
        )

    return write


def start_daily_board_counts(
    messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Running postings and stated-pay counts per (query_day, source)."""
    decoded = mops.decode_postings(messages)
    counts = decoded.groupBy("query_day", "source").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.coalesce(F.col("max_salary") > 0, F.lit(False))).alias("stated"),
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_batch_writer(out_dir))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def latest_rows(spark: SparkSession, out_dir: str, keys: list[str], schema: str) -> DataFrame:
    """The last emitted row per key of a changelog written by ``_batch_writer``."""
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(out_dir)
    value_cols = [c.split()[0] for c in schema.split(",") if c.split()[0] not in keys]
    return (
        log.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
        .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    )


DAILY_COUNTS_SCHEMA = "query_day date, source string, postings bigint, stated bigint"
DEDUP_SCHEMA = "key binary, value binary, partition int, offset bigint, timestamp timestamp"


def start_dedup_postings(
    messages: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Pass on each distinct (key, value) message once, with its earliest copy.

    A streaming aggregation per (key, value) keeps the earliest copy and the
    first and last micro-batch times the message was seen.  Partial
    aggregation collapses a message resent very many times before the
    shuffle.  In each micro-batch, a message whose first and last batch times
    are both this batch's time is new and is written out; one seen before is
    not written again, across restarts too, since the state is checkpointed.
    Batch times are the trigger times Spark records per micro-batch, so a
    replayed batch sees the same time again.
    """
    seen = messages.withColumn("_seen_at", F.current_timestamp())
    firsts = seen.groupBy("key", "value").agg(
        F.min(F.struct("timestamp", "partition", "offset")).alias("_first"),
        F.min("_seen_at").alias("_first_seen"),
        F.max("_seen_at").alias("_last_seen"),
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("_first_seen") == F.col("_last_seen")).select(
            "key",
            "value",
            F.col("_first.partition").alias("partition"),
            F.col("_first.offset").alias("offset"),
            F.col("_first.timestamp").alias("timestamp"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        )
        new.write.mode("overwrite").parquet(os.path.join(out_dir, f"batch={batch_id}"))

    writer = firsts.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


HISTORY_COLUMNS = (
    "partition", "offset", "position", "company", "address", "source", "query_day",
    "min_salary", "max_salary", "experience",
)


def start_postings_to_history(
    messages: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Append decodable postings to ``table_dir``; quarantine the rest."""

    def store(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("_ok", msg.is_object(msg.parse_value(F.col("value")))).persist()
        try:
            good = mops.decode_postings(tagged.where("_ok")).withColumnRenamed("final_exp", "experience")
            good.select(*HISTORY_COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode(
                "overwrite"
            ).parquet(os.path.join(table_dir, f"batch={batch_id}"))
            bad = tagged.where(~F.col("_ok")).select(
                "key", "value", "topic", "partition", "offset", "timestamp", F.lit("not_json").alias("reason")
            )
            bad.write.mode("overwrite").parquet(os.path.join(quarantine_dir, f"batch={batch_id}"))
        finally:
            tagged.unpersist()

    writer = messages.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, processing_time).start()


HISTORY_SCHEMA = (
    "partition int, offset bigint, position string, company string, address string, source string, "
    "query_day date, min_salary double, max_salary double, experience int"
)


def read_history(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_dir).select(*HISTORY_COLUMNS)


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(DEDUP_SCHEMA).parquet(out_dir).select("key", "value", "partition", "offset", "timestamp")

