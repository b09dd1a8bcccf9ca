"""Running salary reports over the posting topic with Structured Streaming.

Three streaming aggregations -- by location, board and experience -- read
the same topic, each with its own checkpoint, in ``update`` mode: state
holds the all-time totals and every micro-batch emits only the keys it
touched.  ``foreachBatch`` publishes those rows as JSON report messages to
the report topics.  A micro-batch that is replayed after a failure rewrites
its own output folder, so publishing is idempotent and a restart resumes
from the checkpoint without recounting.

Offline, a report topic is a folder of Parquet files with the Kafka source's
columns; message ``offset`` is the micro-batch id, and the message key is
the dimension, so all updates of one key land in one partition in order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

from jobtide.functions import messages as msg
from jobtide.operators import messages as mops
from jobtide.operators import reports as rops
from jobtide.operators import snapshots as sops
from jobtide.sinks.topics import write_topic
from jobtide.sources.topics import read_topic

REPORTS = ("address", "source", "exp")
TOPIC_PARTITIONS = 2


def exploded_stream(messages: DataFrame) -> DataFrame:
    """Decoded, location-exploded postings of a (streaming) message DataFrame."""
    return mops.explode_locations(mops.decode_postings(messages))


def _publisher(report: str, topic_root: str, sink_format: str = "parquet", sink_options: dict | None = None):
    topic, _ = msg.REPORT_TOPICS[report]

    def publish(batch: DataFrame, batch_id: int) -> None:
        key_col = rops.REPORT_KEYS[report]
        rows = batch.select(
            msg.utf8(F.col(key_col).cast("string")).alias("key"),
            msg.utf8(
                msg.report_to_json(
                    msg.REPORT_TOPICS[report][1],
                    F.col(key_col),
                    {m: F.col(m) for m in rops.MEASURES},
                )
            ).alias("value"),
            F.lit(topic).alias("topic"),
            F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(TOPIC_PARTITIONS)).cast("int").alias("partition"),
            F.lit(batch_id).cast("bigint").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        if sink_format == "kafka":
            # A broker write is at-least-once on a replayed batch; readers keep the latest per key.
            write_topic(rows.select("key", "value", "topic"), topic_root, fmt="kafka", options=sink_options)
            return
        rows.write.mode("overwrite").parquet(os.path.join(topic_root, topic, f"batch={batch_id}"))

    return publish


def start_report_queries(
    messages: DataFrame,
    topic_root: str,
    checkpoint_root: str,
    reports: tuple[str, ...] = REPORTS,
    available_now: bool = True,
    processing_time: str | None = None,
    sink_format: str = "parquet",
    sink_options: dict | None = None,
) -> list[StreamingQuery]:
    """Start one update-mode query per report over the streaming ``messages``.

    ``available_now`` drains what the source holds and stops (a bounded run);
    otherwise the queries run on ``processing_time`` triggers until stopped.
    Changed rows go to topic folders under ``topic_root``, or to Kafka with
    ``sink_format="kafka"`` and the producer settings in ``sink_options``.
    """
    exploded = exploded_stream(messages)
    queries = []
    for report in reports:
        agg = rops.salary_report(exploded, report)
        writer = (
            agg.writeStream.outputMode("update")
            .foreachBatch(_publisher(report, topic_root, sink_format, sink_options))
            .option("checkpointLocation", os.path.join(checkpoint_root, report))
            .queryName(f"{report}_report_{os.path.basename(os.path.dirname(checkpoint_root.rstrip('/')))}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        queries.append(writer.start())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def published_reports(spark: SparkSession, topic_root: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """Everything published so far to the report topics, as one message table."""
    paths = [os.path.join(topic_root, msg.REPORT_TOPICS[r][0]) for r in reports]
    frames = [read_topic(spark, p) for p in paths if _has_data(spark, p)]
    if not frames:
        return spark.createDataFrame([], "key binary, value binary, topic string, partition int, offset bigint, "
                                     "timestamp timestamp, timestampType int")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _has_data(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def final_report_rows(spark: SparkSession, topic_root: str, reports: tuple[str, ...] = REPORTS) -> DataFrame:
    """The last published row of every report and dimension value.

    Columns ``report, dim, min_salary, max_salary, avg_salary, total_jobs``;
    the dimension is text (experience as decimal text).
    """
    latest = sops.latest_report_rows(sops.decode_reports(published_reports(spark, topic_root, reports)))
    return latest.select(F.col("target").alias("report"), "dim", *sops.MEASURES)
