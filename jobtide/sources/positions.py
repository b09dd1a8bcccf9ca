"""Reading a topic in successive runs, each from where the last one ended.

The position of every topic partition lasts in a small table (``sinks.commits``).  It
moves on only after a run's messages were handled, so a run that fails is repeated.
Messages that the topic deleted in between are skipped, and counted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.sinks.commits import commit, folders, read_folders, read_log, write_parts

POSITIONS_SCHEMA = "partition int, read_to bigint"
PART = "positions"


def read_positions(spark: SparkSession, path: str) -> DataFrame:
    """``(partition, read_to)``: the last offset handled of each partition."""
    return read_folders(spark, POSITIONS_SCHEMA, [folders(path, read_log(spark, path)).get(PART, [])])


def take_new_messages(
    spark: SparkSession, topic: DataFrame, path: str, handle: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Hand the messages after the stored positions to ``handle``, then move the positions on.

    ``topic`` has Kafka's columns.  One row for each partition that gave messages:
    ``messages``, ``first_offset``, ``last_offset`` and ``skipped_offsets``, the offsets
    since the last run that the topic no longer has.
    """
    before = read_positions(spark, path).checkpoint()
    lowest = before.agg(F.min("read_to"), F.count(F.lit(1))).first()
    # One row a partition of the topic.
    new = topic.join(F.broadcast(before), "partition", "left").where(F.col("read_to").isNull() | (F.col("offset") > F.col("read_to")))
    if lowest[1] and topic.select("partition").distinct().count() == lowest[1]:
        # Every partition has a position, so the scan can leave out what lies before all of them.
        new = new.where(F.col("offset") > lowest[0])
    taken = (
        new.groupBy("partition", "read_to")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
        .checkpoint()
    )
    if taken.isEmpty():
        return taken.select("partition", "messages", "first_offset", "last_offset", F.lit(0).cast("bigint").alias("skipped_offsets"))
    if handle:
        # Only what was counted: messages that arrive meanwhile are the next run's.
        ends = taken.select("partition", "last_offset")
        handle(new.drop("read_to").join(F.broadcast(ends), "partition").where("offset <= last_offset").drop("last_offset"))
    moved = before.join(taken.select("partition"), "partition", "left_anti").unionByName(
        taken.select("partition", F.col("last_offset").alias("read_to"))
    )
    commit(spark, path, write_parts(moved, path, F.lit(PART)), replaced=[PART])
    skipped = F.coalesce(F.col("first_offset") - F.col("read_to") - 1, F.lit(0)).cast("bigint")
    return taken.select("partition", "messages", "first_offset", "last_offset", skipped.alias("skipped_offsets"))
