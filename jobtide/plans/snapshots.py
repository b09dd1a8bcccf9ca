"""Jobs over the report topics and the daily snapshot tables.

``store_report_snapshots`` is the whole snapshot job: decode the report
changelog, keep each key's latest totals and upsert them into the three
snapshot tables for one processing date.  Tables are written under the
shared working folder, seeded from the stored snapshot tables on first use.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import messages as mops
from jobtide.operators import reports as rops
from jobtide.operators import snapshots as sops
from jobtide.operators.parallel import spread
from jobtide.plans.messages import ALL_REPORTS_SQL
from jobtide.session import run_folder
from jobtide.sinks.jobs_table import table_exists
from jobtide.sinks.snapshots import SNAPSHOT_TABLES, ensure_table, read_snapshots, upsert_snapshots
from jobtide.sources.tables import read_table
from jobtide.sources.topics import read_topic

DEFAULT_RUN_DATE = "2025-07-01"


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "report_messages"))


_REPORTS_DECODED_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp", decode(value) AS v FROM report_messages),
j AS (SELECT *, CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END AS obj FROM m),
o AS (SELECT topic, "partition", "offset", "timestamp", CASE WHEN obj THEN v ELSE '{}' END AS v FROM j WHERE obj)
SELECT topic, "partition", "offset", "timestamp",
  CASE WHEN json_type(v, '$.address_cleaned') = 'VARCHAR' THEN v->>'$.address_cleaned' END AS address_cleaned,
  CASE WHEN json_type(v, '$.source') = 'VARCHAR' THEN v->>'$.source' END AS source,
  CASE WHEN json_type(v, '$.final_exp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.final_exp' AS INTEGER) END AS final_exp,
  CASE WHEN json_type(v, '$.min_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v->>'$.min_salary' AS DOUBLE) END AS min_salary,
  CASE WHEN json_type(v, '$.max_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v->>'$.max_salary' AS DOUBLE) END AS max_salary,
  CASE WHEN json_type(v, '$.avg_salary') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v->>'$.avg_salary' AS DOUBLE) END AS avg_salary,
  CASE WHEN json_type(v, '$.total_jobs') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v->>'$.total_jobs' AS BIGINT) END AS total_jobs
FROM o
"""

_TARGET_SQL = (
    "CASE WHEN topic = 'address_report' THEN 'address' WHEN topic = 'source_report' THEN 'source' ELSE 'exp' END"
)

_LATEST_SQL = f"""
WITH d AS (SELECT *, {_TARGET_SQL} AS target FROM ({_REPORTS_DECODED_SQL})),
k AS (SELECT *, CASE WHEN target = 'address' THEN address_cleaned WHEN target = 'source' THEN source
                     ELSE CAST(final_exp AS VARCHAR) END AS dim FROM d)
SELECT target, dim, min_salary, max_salary, avg_salary, total_jobs FROM k
QUALIFY row_number() OVER (PARTITION BY target, dim ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""


def report_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages that are JSON objects, decoded into dimension and measures."""
    return sops.decode_reports(_reports(spark, data_dir))


REPORT_STREAM_SCAN_SQL = _REPORTS_DECODED_SQL


def route_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target table of every report message, by topic name."""
    return sops.route_reports(_reports(spark, data_dir))


ROUTE_REPORTS_SQL = f'SELECT topic, "partition", "offset", {_TARGET_SQL} AS target FROM report_messages'


def latest_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest measures per target and dimension value."""
    return sops.latest_report_rows(sops.decode_reports(_reports(spark, data_dir)))


LATEST_REPORT_ROWS_SQL = _LATEST_SQL


def upsert_target(
    spark: SparkSession,
    latest: DataFrame,
    target: str,
    table_path: str,
    run_date: str,
    seed: DataFrame | None = None,
) -> DataFrame:
    """Upsert one target's latest rows into its snapshot table; return the table."""
    ensure_table(spark, table_path, target, seed)
    rows = latest.where(F.col("target") == target)
    upsert_snapshots(spark, table_path, target, rows, run_date)
    return read_snapshots(spark, table_path, target)


def _upsert_job(spark: SparkSession, data_dir: str, target: str, run_date: str) -> DataFrame:
    table_name = SNAPSHOT_TABLES[target]
    path = os.path.join(run_folder(spark, "snapshots"), table_name)
    # Kept, as the upsert reads the rows several times.
    latest = sops.latest_report_rows(sops.decode_reports(_reports(spark, data_dir))).checkpoint()
    return upsert_target(spark, latest, target, path, run_date, seed=read_table(spark, data_dir, table_name))


def address_report_upsert(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The address snapshot table after upserting the latest address rows."""
    return _upsert_job(spark, data_dir, "address", run_date)


def source_report_upsert(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The source snapshot table after upserting the latest per-board rows."""
    return _upsert_job(spark, data_dir, "source", run_date)


def exp_report_upsert(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The experience snapshot table after upserting the latest experience rows."""
    return _upsert_job(spark, data_dir, "exp", run_date)


def _upsert_sql(target: str, table: str, key: str, cast: str) -> str:
    return f"""
WITH l AS (SELECT CAST(dim AS {cast}) AS k, min_salary, max_salary, avg_salary, total_jobs
           FROM ({_LATEST_SQL}) WHERE target = '{target}'),
t AS (SELECT * FROM {table}),
m AS (SELECT l.k, min(t.id) AS old_id FROM l JOIN t
        ON t.query_date = DATE '{DEFAULT_RUN_DATE}' AND t.{key} IS NOT DISTINCT FROM l.k GROUP BY l.k),
n AS (SELECT l.*, m.old_id FROM l LEFT JOIN m ON l.k IS NOT DISTINCT FROM m.k),
i AS (SELECT n.*, CASE WHEN old_id IS NOT NULL THEN old_id
        ELSE (SELECT coalesce(max(id), 0) FROM t)
             + row_number() OVER (PARTITION BY old_id IS NULL ORDER BY k ASC NULLS FIRST) END AS id FROM n)
SELECT id, query_date, {key}, min_salary, max_salary, avg_salary, total_jobs FROM t
WHERE NOT (query_date IS NOT DISTINCT FROM DATE '{DEFAULT_RUN_DATE}'
           AND EXISTS (SELECT 1 FROM l WHERE l.k IS NOT DISTINCT FROM t.{key}))
UNION ALL
SELECT CAST(id AS BIGINT), DATE '{DEFAULT_RUN_DATE}', k, min_salary, max_salary, avg_salary, total_jobs FROM i
"""


ADDRESS_REPORT_UPSERT_SQL = _upsert_sql("address", "address_snapshots", "address", "VARCHAR")
SOURCE_REPORT_UPSERT_SQL = _upsert_sql("source", "source_snapshots", "source", "VARCHAR")
EXP_REPORT_UPSERT_SQL = _upsert_sql("exp", "exp_snapshots", "exp", "INTEGER")


def store_snapshots(
    spark: SparkSession,
    decoded_reports: DataFrame,
    tables: dict[str, str],
    run_date: str,
    seeds: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Upsert all three targets and return the tables stacked (report, dim text).

    The latest rows are computed once and checkpointed; the three tables are
    independent, so their upserts are submitted concurrently and Spark runs
    their small jobs side by side.
    """
    latest = sops.latest_report_rows(decoded_reports).checkpoint(eager=True)

    def upsert(item: tuple[str, str]) -> DataFrame:
        target, path = item
        table = upsert_target(spark, latest, target, path, run_date, (seeds or {}).get(target))
        key = sops.TARGET_KEYS[target][0]
        return table.select(
            F.lit(target).alias("report"), "id", "query_date", F.col(key).cast("string").alias("dim"), *sops.MEASURES
        )

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        parts = list(pool.map(upsert, tables.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_all_snapshots(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """The three snapshot tables stacked (report, dim text)."""
    parts = [
        read_snapshots(spark, path, t).select(
            F.lit(t).alias("report"), "id", "query_date", F.col(sops.TARGET_KEYS[t][0]).cast("string").alias("dim"), *sops.MEASURES
        )
        for t, path in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def store_new_reports(
    spark: SparkSession, messages: DataFrame, root: str, run_date: str, seeds: dict[str, DataFrame] | None = None
) -> DataFrame:
    """Upsert what the streaming report ``messages`` brought since the last run.

    The reading position lasts in ``root``.  Messages are first kept in a folder
    of the run, each micro-batch in its own, so that the run's latest message of
    a key wins however the batches fell, and a repeated batch or run leaves the
    same tables.  Without new messages nothing changes.  Returns the tables.
    """
    tables = {t: os.path.join(root, name) for t, name in SNAPSHOT_TABLES.items()}
    taken = os.path.join(root, "taken-reports", run_date)

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(taken, f"batch={batch_id}"))

    query = (
        messages.writeStream.foreachBatch(keep)
        .option("checkpointLocation", os.path.join(root, "checkpoints", "snapshots"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    for t, path in tables.items():
        ensure_table(spark, path, t, (seeds or {}).get(t))
    if table_exists(spark, taken):
        store_snapshots(spark, sops.decode_reports(read_topic(spark, taken)), tables, run_date)
    return read_all_snapshots(spark, tables)


def store_report_snapshots(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Whole snapshot job: report topics -> latest totals -> three upserted tables."""
    root = run_folder(spark, "snapshots")
    tables = {t: os.path.join(root, name) for t, name in SNAPSHOT_TABLES.items()}
    seeds = {t: read_table(spark, data_dir, name) for t, name in SNAPSHOT_TABLES.items()}
    decoded = sops.decode_reports(_reports(spark, data_dir))
    return store_snapshots(spark, decoded, tables, run_date, seeds)


STORE_REPORT_SNAPSHOTS_SQL = f"""
SELECT 'address' AS report, id, query_date, address AS dim, min_salary, max_salary, avg_salary, total_jobs
FROM ({ADDRESS_REPORT_UPSERT_SQL})
UNION ALL
SELECT 'source', id, query_date, source, min_salary, max_salary, avg_salary, total_jobs
FROM ({SOURCE_REPORT_UPSERT_SQL})
UNION ALL
SELECT 'exp', id, query_date, CAST(exp AS VARCHAR), min_salary, max_salary, avg_salary, total_jobs
FROM ({EXP_REPORT_UPSERT_SQL})
"""


def snapshot_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in count and average pay since each address's previous stored row."""
    return sops.snapshot_day_over_day(read_table(spark, data_dir, "address_snapshots"))


SNAPSHOT_DAY_OVER_DAY_SQL = """
WITH d AS (
  SELECT id, query_date, address,
    lag(query_date) OVER w AS prev_query_date,
    total_jobs - lag(total_jobs) OVER w AS total_jobs_change,
    avg_salary - lag(avg_salary) OVER w AS avg_salary_change
  FROM address_snapshots WHERE query_date IS NOT NULL
  WINDOW w AS (PARTITION BY address ORDER BY query_date, id))
SELECT * FROM d
UNION ALL
SELECT id, query_date, address, NULL, NULL, NULL FROM address_snapshots WHERE query_date IS NULL
"""


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest published report totals against a recount of the posting topic."""
    published = sops.latest_report_rows(sops.decode_reports(_reports(spark, data_dir)))
    postings = spread(read_table(spark, data_dir, "posting_messages"))
    recount = rops.all_reports(mops.explode_locations(mops.decode_postings(postings)))
    return rops.reconcile(published, recount)


REPORT_RECONCILIATION_SQL = f"""
WITH p AS ({_LATEST_SQL}),
r AS (SELECT * FROM ({ALL_REPORTS_SQL}))
SELECT coalesce(p.target, r.report) AS report, CASE WHEN p.target IS NOT NULL THEN p.dim ELSE r.dim END AS dim,
       p.total_jobs AS published_total_jobs, r.total_jobs AS recount_total_jobs,
       p.total_jobs - r.total_jobs AS total_jobs_diff,
       p.avg_salary AS published_avg_salary, r.avg_salary AS recount_avg_salary
FROM p FULL OUTER JOIN r ON p.target = r.report AND p.dim IS NOT DISTINCT FROM r.dim
"""
