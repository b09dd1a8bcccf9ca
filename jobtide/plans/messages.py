"""Jobs over the posting topic (``posting_messages``): decoding, reports, hygiene.

Each public function takes ``(spark, data_dir)``; the ``*_SQL`` constants are
DuckDB statements of the same results, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import messages as mops
from jobtide.operators import reports as rops
from jobtide.operators.parallel import spread
from jobtide.session import run_folder
from jobtide.sources.tables import read_table


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "posting_messages"))


def _exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    return mops.explode_locations(mops.decode_postings(_messages(spark, data_dir)))


# DuckDB: the posting topic decoded with the same typing rules.
_DECODED_SQL = """
WITH m AS (
  SELECT "partition", "offset", "timestamp", decode(value) AS v FROM posting_messages),
j AS (
  SELECT *, CASE WHEN json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS o FROM m)
SELECT "partition", "offset", "timestamp",
  CASE WHEN json_type(o, '$.position') = 'VARCHAR' THEN o->>'$.position' END AS position,
  CASE WHEN json_type(o, '$.company') = 'VARCHAR' THEN o->>'$.company' END AS company,
  CASE WHEN json_type(o, '$.address') = 'VARCHAR' THEN o->>'$.address' END AS address,
  CASE WHEN json_type(o, '$.source') = 'VARCHAR' THEN o->>'$.source' END AS source,
  CASE WHEN json_type(o, '$.query_day') = 'VARCHAR'
        AND regexp_matches(o->>'$.query_day', '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN TRY_CAST(o->>'$.query_day' AS DATE) END AS query_day,
  CASE WHEN json_type(o, '$.min_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(o->>'$.min_salary' AS DOUBLE) END AS min_salary,
  CASE WHEN json_type(o, '$.max_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN CAST(o->>'$.max_salary' AS DOUBLE) END AS max_salary,
  CASE WHEN json_type(o, '$.final_exp') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(o->>'$.final_exp' AS INTEGER) END AS final_exp
FROM j
"""

_EXPLODED_SQL = f"""
WITH d AS ({_DECODED_SQL}),
s AS (SELECT *, string_split(regexp_replace(address, '[\\n\\r&,\\-]+', '|', 'g'), '|') AS parts
      FROM d WHERE address IS NOT NULL)
SELECT s.*, CAST(u.i - 1 AS INTEGER) AS fragment_no, trim(s.parts[u.i], ' ') AS address_cleaned
FROM s, LATERAL (SELECT unnest(range(1, len(s.parts) + 1)) AS i) u
"""

_MID = "CASE WHEN min_salary > 0 THEN (min_salary + max_salary) / 2 ELSE max_salary / 2 END"
_MEASURES = f"""
  min(CASE WHEN min_salary > 0 THEN min_salary END) AS min_salary,
  max(max_salary) AS max_salary,
  avg({_MID}) AS avg_salary"""


def postings_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting message decoded into the eight typed posting fields."""
    return mops.decode_postings(_messages(spark, data_dir))


POSTINGS_STREAM_SCAN_SQL = f"""
SELECT "partition", "offset", position, company, address, source, query_day,
       min_salary, max_salary, final_exp
FROM ({_DECODED_SQL})
"""


def explode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location fragment of every decoded posting."""
    return _exploded(spark, data_dir).select("partition", "offset", "fragment_no", "address_cleaned")


EXPLODE_LOCATIONS_SQL = f"""
SELECT "partition", "offset", fragment_no, address_cleaned FROM ({_EXPLODED_SQL})
"""


def address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics and posting counts per location fragment."""
    return rops.address_report(_exploded(spark, data_dir))


ADDRESS_REPORT_SQL = f"""
SELECT address_cleaned, {_MEASURES}, count(address_cleaned) AS total_jobs
FROM ({_EXPLODED_SQL}) GROUP BY address_cleaned
"""


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per board, counting a posting once per location."""
    return rops.source_report(_exploded(spark, data_dir))


SOURCE_REPORT_SQL = f"""
SELECT source, {_MEASURES}, count(source) AS total_jobs
FROM ({_EXPLODED_SQL}) GROUP BY source
"""


def exp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per required years of experience, location-exploded."""
    return rops.exp_report(_exploded(spark, data_dir))


EXP_REPORT_SQL = f"""
SELECT final_exp, {_MEASURES}, count(final_exp) AS total_jobs
FROM ({_EXPLODED_SQL}) GROUP BY final_exp
"""


ALL_REPORTS_SQL = f"""
SELECT 'address' AS report, address_cleaned AS dim, min_salary, max_salary, avg_salary, total_jobs
FROM ({ADDRESS_REPORT_SQL})
UNION ALL
SELECT 'source', source, min_salary, max_salary, avg_salary, total_jobs FROM ({SOURCE_REPORT_SQL})
UNION ALL
SELECT 'exp', CAST(final_exp AS VARCHAR), min_salary, max_salary, avg_salary, total_jobs FROM ({EXP_REPORT_SQL})
"""


def report_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three reports encoded as report-topic messages (topic, JSON value)."""
    return rops.report_messages(_exploded(spark, data_dir))


def city_board_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting counts per location fragment, one column per board."""
    return rops.city_board_pivot(_exploded(spark, data_dir))


CITY_BOARD_PIVOT_SQL = f"""
SELECT address_cleaned,
  count(*) FILTER (WHERE source = 'topcv') AS topcv,
  count(*) FILTER (WHERE source = 'careerlink') AS careerlink,
  count(*) FILTER (WHERE source = 'careerviet') AS careerviet,
  count(*) FILTER (WHERE source = 'itviec') AS itviec,
  count(*) FILTER (WHERE source = 'vietnamworks') AS vietnamworks,
  count(*) FILTER (WHERE source IS NULL
    OR source NOT IN ('topcv', 'careerlink', 'careerviet', 'itviec', 'vietnamworks')) AS other,
  count(*) AS total
FROM ({_EXPLODED_SQL}) GROUP BY address_cleaned
"""


def salary_percentiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate midpoint percentiles per location, postings with stated pay."""
    return rops.salary_percentiles_by_city(_exploded(spark, data_dir))


def weekly_city_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean midpoint per location with its four-week moving average."""
    return rops.weekly_city_salary_trend(_exploded(spark, data_dir))


WEEKLY_CITY_SALARY_TREND_SQL = f"""
WITH w AS (
  SELECT address_cleaned, date_trunc('week', query_day)::DATE AS week_start,
         count(*) AS postings, avg({_MID}) AS avg_midpoint
  FROM ({_EXPLODED_SQL})
  WHERE query_day IS NOT NULL AND max_salary > 0
  GROUP BY 1, 2)
SELECT address_cleaned, week_start, postings, avg_midpoint,
  avg(avg_midpoint) OVER (PARTITION BY address_cleaned ORDER BY week_start
    RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW) AS moving_avg_4w
FROM w
"""


def bad_posting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unusable posting messages, value included, to a side table.

    Returns the quarantined messages' partition, offset and reason.
    """
    quarantine = run_folder(spark, "posting-quarantine")
    bad = mops.bad_posting_messages(_messages(spark, data_dir))
    bad.write.mode("append").parquet(quarantine)
    return spark.read.parquet(quarantine).select("partition", "offset", "reason")


BAD_POSTING_MESSAGES_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS v FROM posting_messages),
j AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS obj FROM m),
o AS (SELECT "partition", "offset", CASE WHEN obj THEN v ELSE '{}' END AS v, obj FROM j),
f AS (
  SELECT *,
    list_value(json_type(v, '$.position'), json_type(v, '$.company'), json_type(v, '$.address'),
               json_type(v, '$.source')) AS text_types,
    json_type(v, '$.query_day') AS day_type, v->>'$.query_day' AS day_text,
    list_value(json_type(v, '$.min_salary'), json_type(v, '$.max_salary')) AS num_types,
    json_type(v, '$.final_exp') AS exp_type
  FROM o WHERE obj),
c AS (
  SELECT "partition", "offset",
    list_bool_or(list_transform(text_types, lambda t: t IS NOT NULL AND t NOT IN ('VARCHAR', 'NULL')))
    OR (day_type IS NOT NULL AND day_type <> 'NULL' AND NOT (day_type = 'VARCHAR'
        AND regexp_matches(day_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
        AND TRY_CAST(day_text AS DATE) IS NOT NULL))
    OR list_bool_or(list_transform(num_types, lambda t: t IS NOT NULL AND t NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')))
    OR (exp_type IS NOT NULL AND exp_type <> 'NULL' AND NOT (exp_type IN ('BIGINT', 'UBIGINT')
        AND TRY_CAST(v->>'$.final_exp' AS INTEGER) IS NOT NULL)) AS bad,
    list_bool_or(list_transform(text_types || num_types || list_value(day_type, exp_type), lambda t: t IS NULL)) AS missing
  FROM f)
SELECT "partition", "offset", 'not_json' AS reason FROM j WHERE NOT obj
UNION ALL
SELECT "partition", "offset", CASE WHEN bad THEN 'bad_field' ELSE 'missing_field' END
FROM c WHERE bad OR missing
"""


def duplicate_posting_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages delivered more than once, with copy counts and delivery times."""
    return mops.duplicate_posting_messages(_messages(spark, data_dir))


DUPLICATE_POSTING_MESSAGES_SQL = """
SELECT key, value, count(*) AS copies, min("timestamp") AS first_timestamp,
       max("timestamp") AS last_timestamp,
       arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
FROM posting_messages GROUP BY key, value HAVING count(*) >= 2
"""


def late_posting_messages(spark: SparkSession, data_dir: str, max_lag_days: int = 1) -> DataFrame:
    """Postings published more than ``max_lag_days`` after their collection day."""
    return mops.late_posting_messages(_messages(spark, data_dir), max_lag_days)


LATE_POSTING_MESSAGES_SQL = f"""
WITH d AS ({_DECODED_SQL}),
x AS (SELECT "partition", "offset", query_day,
        CAST(timezone('Etc/GMT-7', "timestamp") AS DATE) AS message_day FROM d)
SELECT "partition", "offset", query_day, message_day,
       CAST(date_diff('day', query_day, message_day) AS INTEGER) AS lag_days
FROM x WHERE query_day IS NOT NULL AND date_diff('day', query_day, message_day) > 1
"""

