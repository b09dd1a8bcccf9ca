"""Reading the stored tables.

A data folder holds one Parquet table per name (``<name>.parquet``).  Reads
go through ``spark.read.parquet`` so filters and column selections reach the
scan as pushed filters and a pruned read schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "listing_pages",
    "job_cards",
    "posting_messages",
    "report_messages",
    "job_history",
    "address_snapshots",
    "source_snapshots",
    "exp_snapshots",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table of ``data_dir`` by name."""
    return spark.read.parquet(table_path(data_dir, name))
