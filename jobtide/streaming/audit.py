"""Auditing the running salary reports: their kept totals against a recount.

The totals that the report queries carry on live in their checkpoints.  Spark's state
reader gives them as rows, as of the last finished micro-batch, so a total that was
damaged or missed messages shows, whatever was published from it.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import reports as rops
from jobtide.streaming.reports import REPORTS, exploded_stream

#: The aggregation's buffers in the order of the report's measures.
_BUFFERS = "struct<min: double, max: double, sum: double, n_paid: bigint, total: bigint>"
_COMPARED = ("jobs", "min", "max")


def kept_totals(spark: SparkSession, checkpoint_root: str, report: str) -> DataFrame:
    """``(dim, kept_jobs, kept_min, kept_max)`` in a report query's stored state."""
    state = spark.read.format("statestore").load(os.path.join(checkpoint_root, report))
    totals = F.col("value").cast(_BUFFERS)
    return state.select(
        F.col(f"key.{rops.REPORT_KEYS[report]}").cast("string").alias("dim"),
        totals["total"].alias("kept_jobs"), totals["min"].alias("kept_min"), totals["max"].alias("kept_max"),
    )


def audit_report_state(
    spark: SparkSession, messages: DataFrame, checkpoint_root: str, reports: tuple[str, ...] = REPORTS
) -> DataFrame:
    """Every total in the checkpoints that a recount of ``messages`` does not confirm.

    ``messages`` is the whole topic as a batch.  One row for each report and dimension
    value whose posting count, lowest or highest pay differ; a side that lacks the value
    is NULL.  Healthy checkpoints give no rows.
    """
    # Decoded once for the three recounts.
    exploded = exploded_stream(messages).select(*rops.REPORT_KEYS.values(), "min_salary", "max_salary").checkpoint()

    def of(report: str) -> DataFrame:
        counted = rops.salary_report(exploded, report).select(
            F.col(rops.REPORT_KEYS[report]).cast("string").alias("dim"),
            F.col("total_jobs").alias("counted_jobs"), F.col("min_salary").alias("counted_min"), F.col("max_salary").alias("counted_max"),
        )
        kept = kept_totals(spark, checkpoint_root, report)
        both = kept.alias("k").join(counted.alias("c"), F.col("k.dim").eqNullSafe(F.col("c.dim")), "full")
        same = reduce(lambda a, b: a & b, [F.col(f"kept_{m}").eqNullSafe(F.col(f"counted_{m}")) for m in _COMPARED])
        # A value that one side lacks is listed even if all it had was NULL.
        missing = F.col("kept_jobs").isNull() | F.col("counted_jobs").isNull()
        return both.where(~same | missing).select(
            F.lit(report).alias("report"), F.coalesce("k.dim", "c.dim").alias("dim"),
            *[f"{side}_{m}" for m in _COMPARED for side in ("kept", "counted")],
        )

    return reduce(DataFrame.unionByName, [of(report) for report in reports])
