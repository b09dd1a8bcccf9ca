"""Salary reports over location-exploded postings.

The three reports share four measures and differ only in the grouping column.
Each is one ``groupBy`` with partial aggregation, so a city holding a third of
all postings is reduced map-side before the shuffle; the same expressions
drive the streaming reports in update mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import messages as msg
from jobtide.functions.salary import BOARDS, midpoint

# Report name -> grouping column; the count runs over the grouping column, so a
# NULL board or experience forms a group whose total_jobs is 0.
REPORT_KEYS = {"address": "address_cleaned", "source": "source", "exp": "final_exp"}
MEASURES = ("min_salary", "max_salary", "avg_salary", "total_jobs")
PERCENTILES = (0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: rank error at most n / 10000.
PERCENTILE_ACCURACY = 10000


def _filled(value: Column, weight: str | None) -> Column:
    """Rows whose value is not NULL; with ``weight``, a row stands for that many."""
    return F.count(value) if weight is None else F.coalesce(F.sum(F.when(value.isNotNull(), F.col(weight))), F.lit(0))


def salary_measures(count_col: str, weight: str | None = None) -> list[Column]:
    """min of stated minimums, max of maximums, mean midpoint, non-NULL count."""
    mid = midpoint(F.col("min_salary"), F.col("max_salary"))
    mean = F.avg(mid) if weight is None else F.try_divide(F.sum(mid * F.col(weight)), _filled(mid, weight))
    return [
        F.min(F.when(F.col("min_salary") > 0, F.col("min_salary"))).cast("double").alias("min_salary"),
        F.max("max_salary").cast("double").alias("max_salary"),
        mean.cast("double").alias("avg_salary"),
        _filled(F.col(count_col), weight).cast("bigint").alias("total_jobs"),
    ]


def salary_report(exploded: DataFrame, report: str) -> DataFrame:
    """Four salary measures per value of the report's grouping column."""
    key = REPORT_KEYS[report]
    return exploded.groupBy(key).agg(*salary_measures(key))


def address_report(exploded: DataFrame) -> DataFrame:
    return salary_report(exploded, "address")


def source_report(exploded: DataFrame) -> DataFrame:
    return salary_report(exploded, "source")


def exp_report(exploded: DataFrame) -> DataFrame:
    return salary_report(exploded, "exp")


def grouped_reports(exploded: DataFrame, weight: str | None = None) -> DataFrame:
    """All three reports from one pass: ``report``, the three keys and the measures.

    Grouping sets read (and decode) the postings once.  Only the report's own
    key is set; the count runs over that key.  ``weight`` names a column with the
    number of equal rows that each row stands for.
    """
    keys = list(REPORT_KEYS.values())
    counts = [_filled(F.col(k), weight).cast("bigint").alias(f"_n_{k}") for k in keys]
    grouped = exploded.groupingSets([[k] for k in keys], *keys).agg(
        *salary_measures(keys[0], weight)[:-1], *counts, *[F.grouping(k).alias(f"_g_{k}") for k in keys]
    )

    def of_report(value) -> Column:
        """The value that ``value`` gives for the row's own report."""
        return F.coalesce(*[F.when(F.col(f"_g_{k}") == 0, value(r, k)) for r, k in REPORT_KEYS.items()])

    return grouped.select(
        of_report(lambda r, _: F.lit(r)).alias("report"),
        *keys,
        *MEASURES[:-1],
        of_report(lambda _, k: F.col(f"_n_{k}")).alias("total_jobs"),
    )


def all_reports(exploded: DataFrame, weight: str | None = None) -> DataFrame:
    """The three reports stacked: report, dim, min/max/avg salary, total_jobs."""
    dim = F.coalesce(*[F.col(k).cast("string") for k in REPORT_KEYS.values()])
    return grouped_reports(exploded, weight).select("report", dim.alias("dim"), *MEASURES)


def report_messages(exploded: DataFrame) -> DataFrame:
    """All report rows as report-topic messages: topic and JSON value, NULLs omitted."""
    measures = {m: F.col(m) for m in MEASURES}
    topic = value = None
    for report, key in REPORT_KEYS.items():
        name, dim = msg.REPORT_TOPICS[report]
        own, text = F.col("report") == report, msg.utf8(msg.report_to_json(dim, F.col(key), measures))
        topic = F.when(own, name) if topic is None else topic.when(own, name)
        value = F.when(own, text) if value is None else value.when(own, text)
    return grouped_reports(exploded).select(topic.alias("topic"), value.alias("value"))


def city_board_pivot(exploded: DataFrame) -> DataFrame:
    """Posting rows per location fragment, one count column per board.

    Conditional counts in a single aggregation rather than ``pivot``, so the
    board list is fixed and no extra pass discovers the pivot values.
    """
    src = F.col("source")
    known = src.isin(*BOARDS)
    counts = [F.count_if(F.coalesce(src == b, F.lit(False))).alias(b) for b in BOARDS]
    return exploded.groupBy("address_cleaned").agg(
        *counts,
        F.count_if(~F.coalesce(known, F.lit(False))).alias("other"),
        F.count(F.lit(1)).alias("total"),
    )


def salary_percentiles_by_city(exploded: DataFrame) -> DataFrame:
    """Approximate midpoint percentiles per location for postings with stated pay."""
    mid = midpoint(F.col("min_salary"), F.col("max_salary"))
    pct = F.percentile_approx(mid, list(PERCENTILES), PERCENTILE_ACCURACY)
    return (
        exploded.where(F.col("max_salary") > 0)
        .groupBy("address_cleaned")
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
        .select(
            "address_cleaned",
            "n",
            *[F.col("_p")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
        )
    )


def weekly_city_salary_trend(exploded: DataFrame) -> DataFrame:
    """Weekly mean midpoint per location with a four-week moving average.

    The window runs over the weekly aggregate, so its partitions hold at most
    one row per week of a location, however many postings it has.
    """
    mid = midpoint(F.col("min_salary"), F.col("max_salary"))
    weekly = (
        exploded.where(F.col("query_day").isNotNull() & (F.col("max_salary") > 0))
        .withColumn("week_start", F.date_trunc("week", F.col("query_day")).cast("date"))
        .groupBy("address_cleaned", "week_start")
        .agg(F.count(F.lit(1)).alias("postings"), F.avg(mid).alias("avg_midpoint"))
    )
    w = (
        Window.partitionBy("address_cleaned")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly.withColumn("moving_avg_4w", F.avg("avg_midpoint").over(w))


def reconcile(published: DataFrame, recount: DataFrame) -> DataFrame:
    """Published report totals against a recount, per report and dimension value.

    ``published`` has ``target, dim`` and the measures (the latest report
    rows); ``recount`` has ``report, dim`` and the measures (``all_reports``).
    Dimensions match null-safely; a key present on one side only gets NULLs on
    the other.  ``total_jobs_diff`` is published minus recounted.
    """
    p = published.select(
        F.col("target").alias("p_report"), F.col("dim").alias("p_dim"),
        F.col("total_jobs").alias("published_total_jobs"), F.col("avg_salary").alias("published_avg_salary"),
    )
    r = recount.select(
        F.col("report").alias("r_report"), F.col("dim").alias("r_dim"),
        F.col("total_jobs").alias("recount_total_jobs"), F.col("avg_salary").alias("recount_avg_salary"),
    )
    joined = p.join(
        r, (F.col("p_report") == F.col("r_report")) & F.col("p_dim").eqNullSafe(F.col("r_dim")), "full_outer"
    )
    return joined.select(
        F.coalesce("p_report", "r_report").alias("report"),
        F.when(F.col("p_report").isNotNull(), F.col("p_dim")).otherwise(F.col("r_dim")).alias("dim"),
        "published_total_jobs",
        "recount_total_jobs",
        (F.col("published_total_jobs") - F.col("recount_total_jobs")).alias("total_jobs_diff"),
        "published_avg_salary",
        "recount_avg_salary",
    )
