"""Upserting report rows into the daily snapshot tables.

A snapshot table is Parquet in parts by the month of ``query_date``.  An upsert for
one processing date touches only that month: it replaces the processing date's rows
whose key arrives again, adds new keys with fresh ids, and writes the month anew.
The new month takes the old one's place in one step (``sinks.commits``), so a run that
is killed leaves the table as it was.  Keys match null-safely.  Replaying the same
rows finds every key present and leaves the same rows, so the upsert is idempotent.
One writer per table at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.ids import assign_ids
from jobtide.operators.snapshots import MEASURES, TARGET_KEYS
from jobtide.sinks.commits import commit, folders, read_folders, read_log, write_parts

SNAPSHOT_TABLES = {"address": "address_snapshots", "source": "source_snapshots", "exp": "exp_snapshots"}


def snapshot_columns(target: str) -> list[str]:
    key = TARGET_KEYS[target][0]
    return ["id", "query_date", key, *MEASURES]


def snapshot_schema(target: str) -> str:
    key, kind = TARGET_KEYS[target]
    measures = ", ".join(f"{m} {'bigint' if m == 'total_jobs' else 'double'}" for m in MEASURES)
    return f"id bigint, query_date date, {key} {kind}, {measures}"


def _write(df: DataFrame, path: str, target: str) -> list[tuple[str, str]]:
    return write_parts(df.select(*snapshot_columns(target)), path, F.trunc("query_date", "month"), ("query_date", "id"))


def ensure_table(spark: SparkSession, path: str, target: str, seed: DataFrame | None = None) -> None:
    """Create the snapshot table at ``path`` if missing, from ``seed`` if given."""
    if seed is not None and not read_log(spark, path):
        commit(spark, path, _write(seed, path, target))


def read_snapshots(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The newest version of the table; without one, no rows."""
    return read_folders(spark, snapshot_schema(target), folders(path, read_log(spark, path)).values())


def upsert_snapshots(
    spark: SparkSession, path: str, target: str, latest: DataFrame, run_date: str
) -> None:
    """Upsert ``latest`` rows (``dim`` + measures) for ``run_date`` into the table.

    For each incoming key, ``(run_date, key)`` ends with exactly one row that
    carries the incoming measures (a NULL overwrites a stored value).  It keeps
    the smallest id of the rows it replaces, or gets a new id above every id
    in the table.
    """
    key, kind = TARGET_KEYS[target]
    day = F.lit(run_date).cast("date")
    incoming = latest.select(F.col("dim").cast(kind).alias(key), *MEASURES)
    parts, part = folders(path, read_log(spark, path)), f"{run_date[:7]}-01"
    month = read_folders(spark, snapshot_schema(target), [parts.get(part, [])]).checkpoint(eager=True)
    current = month.where(F.col("query_date") == day)
    other_days = month.where(~F.col("query_date").eqNullSafe(day))

    same_key = F.col(f"c.{key}").eqNullSafe(F.col(f"i.{key}"))
    matched_ids = (
        current.alias("c")
        .join(incoming.alias("i"), same_key)
        .groupBy(F.col(f"i.{key}").alias(key))
        .agg(F.min(F.col("c.id")).alias("id"))
    )
    kept = current.alias("c").join(incoming.alias("i"), same_key, "left_anti")
    with_old_ids = incoming.alias("i").join(
        matched_ids.alias("m"), F.col(f"i.{key}").eqNullSafe(F.col(f"m.{key}")), "left"
    ).select(F.col("m.id").alias("id"), F.col(f"i.{key}").alias(key), *[F.col(f"i.{m}") for m in MEASURES])

    max_id = read_folders(spark, snapshot_schema(target), parts.values()).agg(F.max("id")).first()[0] or 0
    fresh = assign_ids(
        with_old_ids.where(F.col("id").isNull()).drop("id"), int(max_id), order_by=[F.col(key).asc_nulls_first()]
    )
    replaced = with_old_ids.where(F.col("id").isNotNull())
    cols = snapshot_columns(target)
    new_month = (
        other_days.select(*cols)
        .unionByName(kept.select(*cols))
        .unionByName(replaced.withColumn("query_date", day).select(*cols))
        .unionByName(fresh.withColumn("query_date", day).select(*cols))
    )
    commit(spark, path, _write(new_month, path, target), replaced=[part])
