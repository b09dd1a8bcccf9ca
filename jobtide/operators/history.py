"""Operators over the stored posting history (the jobs table).

Per-day rankings use a window partitioned by day and limited to ten rows,
which Spark plans as a per-partition group limit before the shuffle, so a day
holding a third of all postings sends only ten rows per map task.  Counting
jobs aggregate partially before their shuffle for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import NOT_AVAILABLE

TOP_N = 10
POSTING_KEY = ("source", "position", "company", "address")
HISTORY_FIELDS = ("position", "company", "address", "source", "query_day", "min_salary", "max_salary", "experience")
TOP_JOB_FIELDS = ("source", "position", "company", "address", "max_salary", "experience")
BAND_WIDTH = 5.0
# Relative standard deviation for the distinct-employer estimate.
DISTINCT_RSD = 0.01


def postings_for_day(jobs: DataFrame, day: str) -> DataFrame:
    """Stored postings collected on ``day``; the filter reaches the scan."""
    return jobs.where(F.col("query_day") == F.lit(day).cast("date"))


def daily_job_count(jobs: DataFrame) -> DataFrame:
    """Rows per calendar day from the first to the last day, 0 for empty days."""
    dated = jobs.where(F.col("query_day").isNotNull())
    counts = dated.groupBy("query_day").agg(F.count(F.lit(1)).alias("total_jobs"))
    calendar = counts.agg(F.min("query_day").alias("_lo"), F.max("query_day").alias("_hi")).select(
        F.explode(F.sequence("_lo", "_hi")).alias("query_day")
    )
    return calendar.join(counts, "query_day", "left").select(
        "query_day", F.coalesce("total_jobs", F.lit(0)).cast("bigint").alias("total_jobs")
    )


def _top_paid_order() -> list[Column]:
    return [
        F.col("max_salary").desc_nulls_last(),
        *[F.col(c).asc_nulls_last() for c in ("source", "position", "company", "address", "experience")],
        F.col("id").asc(),
    ]


def top_paid_jobs(jobs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per day, the ``n`` rows with the highest maximum pay, ranked 1..n."""
    w = Window.partitionBy("query_day").orderBy(*_top_paid_order())
    return (
        jobs.where(F.col("query_day").isNotNull())
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("query_day", "rank", *TOP_JOB_FIELDS)
    )


def html_escape(c: Column) -> Column:
    """Escape text for HTML: &, <, >, double and single quotes."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(c.cast("string")), F.lit("")), F.lit("</td>"))


def digest_html(day: Column, total: Column, top_jobs: Column) -> Column:
    """One HTML body: dated heading, total postings and a table of the top jobs."""
    header = "".join(
        f"<th>{h}</th>" for h in ("Source", "Position", "Company", "Address", "Max salary", "Experience")
    )
    rows = F.array_join(
        F.transform(
            top_jobs,
            lambda j: F.concat(F.lit("<tr>"), *[_cell(j[f]) for f in TOP_JOB_FIELDS], F.lit("</tr>")),
        ),
        "",
    )
    day_text = F.date_format(day, "yyyy-MM-dd")
    return F.concat(
        F.lit("<html><body><h2>IT job report for "),
        day_text,
        F.lit("</h2><p>Total jobs collected: "),
        total.cast("string"),
        F.lit(f"</p><table border=\"1\"><tr>{header}</tr>"),
        rows,
        F.lit("</table></body></html>"),
    )


def daily_digest(jobs: DataFrame) -> DataFrame:
    """Per day: stored postings, the ten best-paid as ranked structs, an HTML body."""
    dated = jobs.where(F.col("query_day").isNotNull())
    totals = dated.groupBy("query_day").agg(F.count(F.lit(1)).alias("total_jobs"))
    top = (
        top_paid_jobs(dated)
        .groupBy("query_day")
        .agg(F.sort_array(F.collect_list(F.struct("rank", *TOP_JOB_FIELDS))).alias("top_jobs"))
    )
    return (
        totals.join(top, "query_day", "left")
        .select(
            "query_day",
            "total_jobs",
            F.coalesce("top_jobs", F.array().cast(top.schema["top_jobs"].dataType)).alias("top_jobs"),
        )
        .withColumn("html", digest_html(F.col("query_day"), F.col("total_jobs"), F.col("top_jobs")))
    )


def dedupe_job_history(jobs: DataFrame) -> DataFrame:
    """Keep the first stored copy (smallest id) of rows equal in every field.

    Grouping treats NULLs as equal, and the grouped fields are the row.  Partial
    aggregation collapses a posting copied very many times before the shuffle.
    """
    return jobs.groupBy(*HISTORY_FIELDS).agg(F.min("id").alias("id")).select("id", *HISTORY_FIELDS)


def posting_lifetimes(jobs: DataFrame) -> DataFrame:
    """First and last day, days seen and stored copies per posting.

    Two aggregations: per posting and day first, so counting distinct days is
    a plain count afterwards and no distinct-aggregate expansion is needed.
    """
    per_day = jobs.groupBy(*POSTING_KEY, "query_day").agg(F.count(F.lit(1)).alias("_n"))
    return per_day.groupBy(*POSTING_KEY).agg(
        F.min("query_day").alias("first_day"),
        F.max("query_day").alias("last_day"),
        F.count("query_day").alias("days_seen"),
        F.sum("_n").cast("bigint").alias("copies"),
    )


def new_postings_per_day(jobs: DataFrame) -> DataFrame:
    """Per day: stored rows, distinct postings, and postings seen for the first time."""
    per_day = (
        jobs.where(F.col("query_day").isNotNull())
        .groupBy(*POSTING_KEY, "query_day")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    first = per_day.withColumn(
        "_first", F.min("query_day").over(Window.partitionBy(*POSTING_KEY))
    )
    return (
        first.groupBy("query_day")
        .agg(
            F.sum("_n").cast("bigint").alias("stored"),
            F.count(F.lit(1)).alias("distinct_postings"),
            F.count_if(F.col("query_day") == F.col("_first")).alias("new_postings"),
        )
        .withColumn("reposted", F.col("distinct_postings") - F.col("new_postings"))
    )


def top_companies_daily(jobs: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per day, the ``n`` employers with most stored postings, and their share."""
    dated = jobs.where(F.col("query_day").isNotNull())
    day_rows = dated.groupBy("query_day").agg(F.count(F.lit(1)).alias("_day_rows"))
    per_company = (
        dated.where(F.col("company").isNotNull() & (F.col("company") != NOT_AVAILABLE))
        .groupBy("query_day", "company")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    w = Window.partitionBy("query_day").orderBy(F.col("postings").desc(), F.col("company").asc())
    ranked = per_company.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.join(day_rows, "query_day").select(
        "query_day", "rank", "company", "postings", (F.col("postings") / F.col("_day_rows")).alias("share")
    )


def salary_band_histogram(jobs: DataFrame, width: float = BAND_WIDTH) -> DataFrame:
    """Postings per board in bands of ``width`` million VND of stated maximum pay."""
    bands = (
        jobs.where(F.col("max_salary") > 0)
        .withColumn("band_low", (F.floor(F.col("max_salary") / width) * width).cast("double"))
        .groupBy("source", "band_low")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    per_source = Window.partitionBy("source")
    return bands.withColumn("share", F.col("postings") / F.sum("postings").over(per_source))


def distinct_companies_by_board(jobs: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct employers per board and month (HyperLogLog++)."""
    return (
        jobs.where(F.col("query_day").isNotNull() & F.col("company").isNotNull())
        .withColumn("month", F.trunc("query_day", "month"))
        .groupBy("source", "month")
        .agg(
            F.approx_count_distinct("company", rsd).alias("companies"),
            F.count(F.lit(1)).alias("postings"),
        )
    )


AD_CONTENT = ("position", "company", "address", "min_salary", "max_salary", "experience")


def job_ad_versions(sightings: DataFrame) -> DataFrame:
    """Each advertised job's versions in time, by its board's job id.

    A day shows the job as its last stored row of that day does.  A version ends
    when the content differs from the previous day the job was seen on; days it
    was not seen on end nothing.
    """
    job = ["source", "job_id"]
    content = F.struct(*AD_CONTENT)
    days = (
        sightings.where("job_id is not null")
        .groupBy(*job, "query_day")
        .agg(F.max_by(content, "sighting_id").alias("_content"))
    )
    in_time = Window.partitionBy(*job).orderBy("query_day")
    starts = ~F.col("_content").eqNullSafe(F.lag("_content").over(in_time))
    versions = (
        days.withColumn("_starts", starts.cast("int"))
        .withColumn("version", F.sum("_starts").over(in_time).cast("int"))
        .groupBy(*job, "version")
        .agg(
            F.first("_content").alias("_content"),
            F.min("query_day").alias("first_day"),
            F.max("query_day").alias("last_day"),
            F.count(F.lit(1)).alias("days_seen"),
        )
    )
    latest = F.col("version") == F.max("version").over(Window.partitionBy(*job))
    return versions.select(
        *job, "version", *[F.col(f"_content.{c}").alias(c) for c in AD_CONTENT], "first_day", "last_day", "days_seen",
        latest.alias("is_latest"),
    )


OPEN_DAYS = 7


def open_jobs(sightings: DataFrame, days: int = OPEN_DAYS) -> DataFrame:
    """The jobs open now, each with its latest content.

    A job is open if it was last seen at most ``days`` days before its board's latest day;
    rows without a job id count for that day too.
    """
    latest = sightings.groupBy("source").agg(F.max("query_day").alias("_latest"))
    jobs = (
        sightings.where("job_id is not null")
        .groupBy("source", "job_id")
        .agg(F.max_by(F.struct("query_day", *AD_CONTENT), F.struct("query_day", "sighting_id")).alias("_last"))
        .select("source", "job_id", "_last.*")
    )
    return jobs.join(latest, "source").where(F.date_diff("_latest", "query_day") <= days).drop("_latest")


def open_jobs_by_day(sightings: DataFrame) -> DataFrame:
    """Per board and calendar day: jobs open, new and ending, and the pay in force.

    A job is open from the first to the last day it was seen; between two sightings its
    latest version stays in force.  Versions are not spread over their days: each adds
    its jobs and pay where it starts and takes them away after it ends, and the days are
    running totals of few changes.  Pay is summed to nine decimals, so totals return to
    exactly 0; amounts from 10^28 on count as unpaid.
    """
    job = Window.partitionBy("source", "job_id").orderBy("version")
    pay = F.col("max_salary")
    amount = F.when((pay > 0) & (pay < float("inf")), pay.try_cast("decimal(38, 9)"))
    versions = job_ad_versions(sightings).select(
        "source", "first_day", "last_day", "is_latest", (F.col("version") == 1).cast("int").alias("first"), amount.alias("pay"),
        F.when(F.col("is_latest"), F.col("last_day")).otherwise(F.date_sub(F.lead("first_day").over(job), 1)).alias("until"),
    )
    last, paid = F.col("is_latest").cast("int"), F.col("pay").isNotNull().cast("int")
    names = ["day", "open_jobs", "new_jobs", "ending_jobs", "paid_jobs", "pay"]

    def change(*values) -> Column:
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).alias(n) for n, v in zip(names, values)])

    changes = versions.select(
        "source",
        F.inline(
            F.array(
                change(F.col("first_day"), F.col("first"), F.col("first"), 0, paid, F.col("pay")),
                change(F.date_add("until", 1), -last, 0, 0, -paid, -F.col("pay")),
                change(F.col("last_day"), 0, 0, last, 0, F.lit(None).cast("decimal(38, 9)")),
            )
        ),
    )
    bounds = versions.groupBy("source").agg(F.min("first_day").alias("lo"), F.max("last_day").alias("hi"))
    days = bounds.select("source", F.explode(F.sequence("lo", "hi")).alias("day"))
    by_day = changes.groupBy("source", "day").agg(*[F.sum(n).alias(n) for n in names[1:]])
    so_far = Window.partitionBy("source").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = days.join(by_day, ["source", "day"], "left").select(
        "source", "day", *["new_jobs", "ending_jobs"], *[F.sum(n).over(so_far).alias(n) for n in ("open_jobs", "paid_jobs", "pay")]
    )
    counts = ["open_jobs", "new_jobs", "ending_jobs", "paid_jobs"]
    return running.na.fill(0, counts).select(
        "source", "day", *[F.col(c).cast("bigint").alias(c) for c in counts],
        F.when(F.col("paid_jobs") > 0, F.col("pay").cast("double") / F.col("paid_jobs")).alias("avg_max_salary"),
    )
