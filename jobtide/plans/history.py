"""Jobs over the stored posting history (``job_history``).

Each public function takes ``(spark, data_dir)``; ``*_SQL`` constants state
the same results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import history as hops
from jobtide.operators import imputation, matching
from jobtide.operators import pay_factors as factors
from jobtide.operators.rolling import rolling_stats
from jobtide.session import run_folder
from jobtide.sinks.summaries import add_days, read_summaries
from jobtide.sources.tables import read_table

DEFAULT_DAY = "2025-01-15"


def _jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_history")


def postings_for_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """All stored postings collected on ``day``."""
    return hops.postings_for_day(_jobs(spark, data_dir), day)


POSTINGS_FOR_DAY_SQL = f"SELECT * FROM job_history WHERE query_day = DATE '{DEFAULT_DAY}'"


def job_ad_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change history of every advertised job, by its board's job id."""
    return hops.job_ad_versions(read_table(spark, data_dir, "job_sightings"))


JOB_AD_VERSIONS_SQL = """
WITH d AS (
  SELECT * FROM job_sightings WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, job_id, query_day ORDER BY sighting_id DESC) = 1),
c AS (SELECT *, {'a': position, 'b': company, 'c': address, 'd': min_salary, 'e': max_salary, 'f': experience} AS content FROM d),
s AS (SELECT *, CASE WHEN content IS DISTINCT FROM lag(content) OVER w OR row_number() OVER w = 1 THEN 1 ELSE 0 END AS starts
      FROM c WINDOW w AS (PARTITION BY source, job_id ORDER BY query_day)),
v AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY source, job_id ORDER BY query_day) AS INTEGER) AS version FROM s)
SELECT source, job_id, version, any_value(position) AS position, any_value(company) AS company, any_value(address) AS address,
  any_value(min_salary) AS min_salary, any_value(max_salary) AS max_salary, any_value(experience) AS experience,
  min(query_day) AS first_day, max(query_day) AS last_day, count(*) AS days_seen,
  version = max(version) OVER (PARTITION BY source, job_id) AS is_latest
FROM v GROUP BY source, job_id, version
"""


def open_jobs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The market day by day: jobs open, new and ending per board, and their pay."""
    return hops.open_jobs_by_day(read_table(spark, data_dir, "job_sightings"))


OPEN_JOBS_BY_DAY_SQL = f"""
WITH v AS ({JOB_AD_VERSIONS_SQL}),
f AS (SELECT *, CASE WHEN is_latest THEN last_day
        ELSE lead(first_day) OVER (PARTITION BY source, job_id ORDER BY version) - 1 END AS until FROM v),
b AS (SELECT source, min(first_day) AS lo, max(last_day) AS hi FROM v GROUP BY source),
d AS (SELECT source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM b)
SELECT d.source, d.day, count(f.job_id) AS open_jobs,
  count(*) FILTER (f.version = 1 AND f.first_day = d.day) AS new_jobs,
  count(*) FILTER (f.is_latest AND f.last_day = d.day) AS ending_jobs,
  count(*) FILTER (f.max_salary > 0 AND isfinite(f.max_salary)) AS paid_jobs,
  avg(f.max_salary) FILTER (f.max_salary > 0 AND isfinite(f.max_salary)) AS avg_max_salary
FROM d LEFT JOIN f ON f.source = d.source AND d.day BETWEEN f.first_day AND f.until
GROUP BY d.source, d.day
"""


def daily_job_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored postings per calendar day, 0 for days without any."""
    return hops.daily_job_count(_jobs(spark, data_dir))


DAILY_JOB_COUNT_SQL = """
WITH b AS (SELECT min(query_day) AS lo, max(query_day) AS hi FROM job_history),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS query_day FROM b)
SELECT d.query_day, count(j.query_day) AS total_jobs
FROM d LEFT JOIN job_history j ON j.query_day = d.query_day GROUP BY d.query_day
"""


def top_paid_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the ten stored postings with the highest maximum pay."""
    return hops.top_paid_jobs(_jobs(spark, data_dir))


TOP_PAID_JOBS_SQL = """
SELECT query_day, rank, source, position, company, address, max_salary, experience FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY query_day ORDER BY max_salary DESC NULLS LAST,
      source ASC NULLS LAST, position ASC NULLS LAST, company ASC NULLS LAST,
      address ASC NULLS LAST, experience ASC NULLS LAST, id ASC) AS INTEGER) AS rank
  FROM job_history WHERE query_day IS NOT NULL)
WHERE rank <= 10
"""


def daily_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: stored postings, the ten best-paid postings and an HTML body."""
    return hops.daily_digest(_jobs(spark, data_dir))


def dedupe_job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history with exact repeats removed, keeping each first stored copy."""
    return hops.dedupe_job_history(_jobs(spark, data_dir))


DEDUPE_JOB_HISTORY_SQL = """
SELECT id, position, company, address, source, query_day, min_salary, max_salary, experience
FROM job_history
QUALIFY row_number() OVER (PARTITION BY position, company, address, source, query_day,
                                        min_salary, max_salary, experience ORDER BY id) = 1
"""


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day, days seen and stored copies of each posting."""
    return hops.posting_lifetimes(_jobs(spark, data_dir))


POSTING_LIFETIMES_SQL = """
SELECT source, position, company, address, min(query_day) AS first_day, max(query_day) AS last_day,
       count(DISTINCT query_day) AS days_seen, count(*) AS copies
FROM job_history GROUP BY source, position, company, address
"""


def new_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows stored, distinct postings and postings new that day."""
    return hops.new_postings_per_day(_jobs(spark, data_dir))


NEW_POSTINGS_PER_DAY_SQL = """
WITH f AS (SELECT source, position, company, address, min(query_day) AS first_day
           FROM job_history WHERE query_day IS NOT NULL GROUP BY ALL),
d AS (SELECT source, position, company, address, query_day, count(*) AS n
      FROM job_history WHERE query_day IS NOT NULL GROUP BY ALL)
SELECT d.query_day, sum(n)::BIGINT AS stored, count(*) AS distinct_postings,
       count(*) FILTER (WHERE d.query_day = f.first_day) AS new_postings,
       count(*) - count(*) FILTER (WHERE d.query_day = f.first_day) AS reposted
FROM d JOIN f ON d.source IS NOT DISTINCT FROM f.source AND d.position IS NOT DISTINCT FROM f.position
  AND d.company IS NOT DISTINCT FROM f.company AND d.address IS NOT DISTINCT FROM f.address
GROUP BY d.query_day
"""


def top_companies_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the ten employers with the most stored postings."""
    return hops.top_companies_daily(_jobs(spark, data_dir))


TOP_COMPANIES_DAILY_SQL = """
WITH t AS (SELECT query_day, count(*) AS day_rows FROM job_history WHERE query_day IS NOT NULL GROUP BY 1),
c AS (SELECT query_day, company, count(*) AS postings FROM job_history
      WHERE query_day IS NOT NULL AND company IS NOT NULL AND company <> 'Not Available' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY query_day ORDER BY postings DESC, company) AS INTEGER) AS rank FROM c)
SELECT r.query_day, rank, company, postings, postings / day_rows AS share
FROM r JOIN t USING (query_day) WHERE rank <= 10
"""


def salary_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated maximum pay per board in bands of five million VND."""
    return hops.salary_band_histogram(_jobs(spark, data_dir))


SALARY_BAND_HISTOGRAM_SQL = """
WITH b AS (SELECT source, 5 * floor(max_salary / 5) AS band_low, count(*) AS postings
           FROM job_history WHERE max_salary > 0 GROUP BY 1, 2)
SELECT source, band_low, postings, postings / sum(postings) OVER (PARTITION BY source) AS share FROM b
"""


def distinct_companies_by_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct employers per board and month."""
    return hops.distinct_companies_by_board(_jobs(spark, data_dir))


def cross_board_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same job on two or more boards on one day, matched after folding."""
    return matching.cross_board_postings(_jobs(spark, data_dir))


def company_alias_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employer names grouped by posting identical jobs on different boards."""
    return matching.company_alias_components(spark, _jobs(spark, data_dir))


def near_duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings repeating an earlier one despite small differences in text."""
    return matching.near_duplicate_postings(_jobs(spark, data_dir))


def impute_unstated_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted maximum pay for held-out rows and rows with unstated pay."""
    return imputation.impute_max_salary(_jobs(spark, data_dir))


def salary_by_title_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stated maximum pay per seniority word learned from titles, board and month."""
    return imputation.salary_by_title_level(_jobs(spark, data_dir))


def pay_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each title word, place, board and year of experience raises or lowers pay."""
    return factors.pay_factors(_jobs(spark, data_dir))


def rolling_market_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and day, postings, employers and pay of the last 30 days.

    The history up to the day before the last is summarised once; the last day is then
    added as a daily run does, reading its own postings only.
    """
    jobs, path = _jobs(spark, data_dir), run_folder(spark, "day-summaries")
    newest = F.lit(jobs.agg(F.max("query_day")).first()[0]).cast("date")
    add_days(spark, path, jobs.where(F.col("query_day") < newest))
    add_days(spark, path, jobs.where(F.col("query_day") == newest))
    return rolling_stats(read_summaries(spark, path))
