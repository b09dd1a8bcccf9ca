"""Spreading CPU-heavy row work over the cluster's cores.

A scan yields one partition per file split; a table stored as a few large row
groups therefore arrives as a few partitions, and a regex- or JSON-heavy
projection over it would run on a few cores.  Set ``spark.jobtide.scanPartitions``
to deal such scans out round-robin to that many partitions.  Unset, as suits
large inputs, a scan is left as it is; the plan never depends on input size.

Rows that are large, such as whole pages, reach Python in batches made for ordinary
rows.  ``rows_at_once`` keeps those batches, and so each worker's memory, small.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SCAN_PARTITIONS = "spark.jobtide.scanPartitions"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def spread(df: DataFrame) -> DataFrame:
    """``df``, dealt out if the session asks for it; streams are left alone."""
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df if df.isStreaming or not partitions else df.repartition(int(partitions))


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs in here hands Python at most so many rows at a time.

    It holds for work done inside, such as a write or a checkpoint, not for a
    DataFrame that is only built here and runs later.
    """
    usual = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, usual)
