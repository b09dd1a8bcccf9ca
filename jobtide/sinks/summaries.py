"""The stored summaries of each board's days (``operators.rolling``), in parts by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.rolling import SUMMARY_SCHEMA, summarise_days
from jobtide.sinks.commits import commit, folders, read_folders, read_log, write_parts


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of the summaries; without one, no rows."""
    return read_folders(spark, SUMMARY_SCHEMA, folders(path, read_log(spark, path)).values())


def add_days(spark: SparkSession, path: str, postings: DataFrame) -> None:
    """Summarise ``postings`` and store that in the place of what was known of their days.

    Pass all postings of each day.  Of other days only the summaries in the same months are
    read.  Adding a day again, with the same or corrected postings, counts nothing twice.
    """
    new = summarise_days(postings).checkpoint()
    days = new.select("query_day").distinct()
    months = [str(r[0]) for r in days.select(F.trunc("query_day", "month")).distinct().collect()]
    if not months:
        return
    parts = folders(path, read_log(spark, path))
    stored = read_folders(spark, SUMMARY_SCHEMA, [parts.get(month, []) for month in months])
    rows = stored.join(days, "query_day", "left_anti").select(*new.columns).unionByName(new)
    month = F.trunc("query_day", "month")
    commit(spark, path, write_parts(rows.repartition(month), path, month, ("query_day",)), replaced=months)
