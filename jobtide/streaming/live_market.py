"""Pay and openings of the jobs open now, kept up while sightings of jobs stream in.

Every micro-batch writes the latest sighting of each open job, from its own sightings and
those that the batch before has written, and the totals over them.  So a changed job counts
with its latest content only, and a job that closed is neither counted nor kept.  Each batch
writes to folders of its own.  A batch that is replayed after a failure replaces them, so
nothing counts twice.

Sightings may arrive in any order: one of a job that closed and is no longer kept either
opens it again or is as old as the job.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.text import ascii_fold
from jobtide.operators import messages as mops
from jobtide.operators import reports as rops
from jobtide.operators.history import OPEN_DAYS

SIGHTINGS_SCHEMA = (
    "sighting_id bigint, source string, query_day date, job_id string, address string, "
    "min_salary double, max_salary double, experience int"
)
CONTENT = ("address", "min_salary", "max_salary", "experience")
TOTALS_KEY = ("source", "last_day", "address_cleaned", "final_exp", "min_salary", "max_salary")
TOTALS_SCHEMA = (
    "source string, last_day date, address_cleaned string, final_exp int, min_salary double, max_salary double, n bigint"
)
#: Beside the totals; readers of the totals pass over names that begin so.
OPEN_JOBS = "_open_jobs"


def _latest_sightings(sightings: DataFrame) -> DataFrame:
    """Of each job its latest sighting; a board's rows without a job id count as one job.

    Of two that are equally late, the one that is ``known`` from an earlier batch stays.
    """
    last = F.max(F.struct("query_day", "sighting_id", "known", *CONTENT)).alias("last")
    return sightings.groupBy("source", "job_id").agg(last).select("source", "job_id", "last.*").drop("known")


def _totals(jobs: DataFrame) -> DataFrame:
    """Jobs by board, last day, place, experience and pay."""
    # A job without a place is in no report, and a row without a job id only tells a day.
    counts = F.col("job_id").isNotNull()
    places = F.when(counts, mops.location_fragments(ascii_fold(F.col("address"))))
    return (
        jobs.select(
            "source", F.col("query_day").alias("last_day"), F.explode_outer(places).alias("address_cleaned"),
            F.col("experience").alias("final_exp"), "min_salary", "max_salary",
            (counts & F.col("address").isNotNull()).cast("bigint").alias("n"),
        )
        .groupBy(*TOTALS_KEY)
        .agg(F.sum("n").alias("n"))
    )


def _totals_writer(root: str, days: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, os.path.join(root, OPEN_JOBS, f"batch={batch_id}")
        sightings = batch.withColumn("known", F.lit(False))
        if batch_id > 0:
            former = spark.read.schema(SIGHTINGS_SCHEMA).parquet(os.path.join(root, OPEN_JOBS, f"batch={batch_id - 1}"))
            sightings = sightings.unionByName(former.withColumn("known", F.lit(True)))
        jobs = _latest_sightings(sightings).persist()
        try:
            latest = jobs.groupBy("source").agg(F.max("query_day").alias("latest"))
            still_open = jobs.join(latest, "source").where(F.date_diff("latest", "query_day") <= days).drop("latest")
            still_open.write.mode("overwrite").parquet(folder)
        finally:
            jobs.unpersist()
        totals = _totals(spark.read.schema(SIGHTINGS_SCHEMA).parquet(folder))
        totals.write.mode("overwrite").parquet(os.path.join(root, f"batch={batch_id}"))

    return write


def start_live_market(sightings: DataFrame, totals: str, checkpoint: str, days: int = OPEN_DAYS) -> StreamingQuery:
    """Drain the stream of ``sightings`` into the totals of open jobs; started again, it goes on."""
    columns = ("sighting_id", "source", "query_day", "job_id", *CONTENT)
    writer = sightings.where("query_day is not null").select(*columns).writeStream.foreachBatch(_totals_writer(totals, days))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def live_reports(spark: SparkSession, totals: str) -> DataFrame:
    """The three salary reports over the open jobs, as of the last micro-batch."""
    try:
        batches = spark.read.schema("batch bigint").parquet(totals).agg(F.max("batch")).first()[0]
    except AnalysisException:
        batches = None
    rows = spark.createDataFrame([], TOTALS_SCHEMA)
    if batches is not None:
        rows = spark.read.schema(TOTALS_SCHEMA).parquet(os.path.join(totals, f"batch={batches}"))
    return rops.all_reports(rows.where("n > 0"), weight="n")
