"""Market figures over a moving span of days, from one small summary per board and day.

A summary holds exact counts and two sketches that can be merged: one of the employers
(HyperLogLog) and one of the stated pay (KLL quantiles).  Figures for any span of days
come from the summaries alone, so postings are read once, when their day is added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "source string, query_day date, postings bigint, paid_postings bigint, companies binary, pay binary"
#: Standard error of distinct employers: 1.04 / sqrt(2^14), under 1 %.
COMPANIES_LOG_K = 14
#: Rank error of pay quantiles: under 0.5 % of the paid postings with 99 % confidence.
PAY_K = 1000
SPAN_DAYS = 30


def summarise_days(jobs: DataFrame) -> DataFrame:
    """``SUMMARY_SCHEMA``: one row per board and day; postings without a day are left out.

    Partial sketches are merged in the shuffle, so a board with most of the rows sends
    a few kilobytes from each task.  A missing board counts as a board of its own.
    """
    stated = F.when((F.col("max_salary") > 0) & (F.col("max_salary") < float("inf")), F.col("max_salary"))
    return jobs.where("query_day is not null").groupBy("source", "query_day").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count(stated).alias("paid_postings"),
        F.hll_sketch_agg("company", COMPANIES_LOG_K).alias("companies"),
        F.kll_sketch_agg_double(stated, PAY_K).alias("pay"),
    )


def rolling_stats(summaries: DataFrame, days: int = SPAN_DAYS) -> DataFrame:
    """Per board and day with postings: figures of the ``days`` calendar days that end with it.

    A window holds one summary per day of a board, however many postings the days have.
    """
    span = Window.partitionBy("source").orderBy(F.unix_date("query_day")).rangeBetween(1 - days, 0)
    merged = summaries.select(
        "source", "query_day",
        F.sum("postings").over(span).alias("postings"),
        F.sum("paid_postings").over(span).alias("paid_postings"),
        F.hll_union_agg("companies").over(span).alias("companies"),
        F.kll_merge_agg_double("pay").over(span).alias("pay"),
    )

    def quantile(q: float) -> Column:
        return F.when(F.col("paid_postings") > 0, F.kll_sketch_get_quantile_double("pay", F.lit(q)))

    return merged.select(
        "source", "query_day", "postings", "paid_postings", F.hll_sketch_estimate("companies").alias("companies"),
        quantile(0.5).alias("median_pay"), quantile(0.9).alias("p90_pay"),
    )
