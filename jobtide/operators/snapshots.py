"""The report changelog: decoding report messages, routing and reducing them.

Report messages carry running totals, so only each key's latest message
matters.  ``latest_report_rows`` reduces the changelog with one ``max_by``
aggregation, which is partial-aggregated before the shuffle: a location that
changed a million times contributes one row per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import messages as msg

MEASURES = ("min_salary", "max_salary", "avg_salary", "total_jobs")
# Snapshot table key column per target.
TARGET_KEYS = {"address": ("address", "string"), "source": ("source", "string"), "exp": ("exp", "int")}


def route(topic: Column) -> Column:
    """Target table of a report topic; any unknown topic goes to experience."""
    return (
        F.when(topic == "address_report", F.lit("address"))
        .when(topic == "source_report", F.lit("source"))
        .otherwise(F.lit("exp"))
    )


def route_reports(messages: DataFrame) -> DataFrame:
    return messages.select("topic", "partition", "offset", route(F.col("topic")).alias("target"))


def decode_reports(messages: DataFrame) -> DataFrame:
    """Report messages whose value is a JSON object, decoded; others are skipped."""
    decoded = msg.decode(
        messages, msg.REPORT_FIELDS, ("topic", "partition", "offset", "timestamp", "_is_object")
    )
    return decoded.where("_is_object").drop("_is_object")


def dimension(target: Column) -> Column:
    """The dimension of a decoded report row as text, chosen by its target."""
    return (
        F.when(target == "address", F.col("address_cleaned"))
        .when(target == "source", F.col("source"))
        .otherwise(F.col("final_exp").cast("string"))
    )


def latest_report_rows(decoded: DataFrame) -> DataFrame:
    """The latest measures per target and dimension value (NULL is a value).

    Latest means greatest (timestamp, partition, offset); measures absent from
    that message are NULL even if earlier messages had them.
    """
    order = F.struct("timestamp", "partition", "offset")
    return (
        decoded.withColumn("target", route(F.col("topic")))
        .withColumn("dim", dimension(F.col("target")))
        .groupBy("target", "dim")
        .agg(F.max_by(F.struct(*MEASURES), order).alias("_m"))
        .select("target", "dim", *[F.col(f"_m.{m}").alias(m) for m in MEASURES])
    )


def snapshot_day_over_day(snapshots: DataFrame, key: str = "address") -> DataFrame:
    """Change in posting count and average pay since the key's previous stored row.

    The window runs per key over stored daily rows; a snapshot table holds at
    most one row per key and day (plus rare repeats), so a partition is
    bounded by the number of days kept, not by the posting volume.
    """
    dated = snapshots.where(F.col("query_date").isNotNull())
    w = Window.partitionBy(key).orderBy("query_date", "id")
    with_prev = dated.select(
        "id",
        "query_date",
        key,
        F.lag("query_date").over(w).alias("prev_query_date"),
        (F.col("total_jobs") - F.lag("total_jobs").over(w)).alias("total_jobs_change"),
        (F.col("avg_salary") - F.lag("avg_salary").over(w)).alias("avg_salary_change"),
    )
    undated = snapshots.where(F.col("query_date").isNull()).select(
        "id",
        "query_date",
        key,
        F.lit(None).cast("date").alias("prev_query_date"),
        F.lit(None).cast("bigint").alias("total_jobs_change"),
        F.lit(None).cast("double").alias("avg_salary_change"),
    )
    return with_prev.unionByName(undated)
