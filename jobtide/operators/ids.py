"""Distinct consecutive ids for new rows, assigned without a global sort.

Rows first get Spark's ``monotonically_increasing_id`` (partition index in
the upper bits, position in the partition in the lower 33 bits).  After the
rows are checkpointed, so that recomputation cannot move them, the number of
rows per partition is counted; those counts (one row per partition, a bound
independent of the data) become prefix offsets that are broadcast and added
back.  The result is ``start + 1, start + 2, ...`` with no window over the
whole table and no single-task step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33


def assign_ids(df: DataFrame, start: int, id_col: str = "id", order_by: list | None = None) -> DataFrame:
    """Add ``id_col`` = start + 1 .. start + n, distinct over all rows.

    With ``order_by`` the rows are range-partitioned and sorted first, so ids
    follow that order; without it the order of new ids is the scan order.
    """
    if order_by:
        df = df.orderBy(*order_by)
    marked = df.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", _POSITION_BITS)
    pos = F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1)
    sizes = marked.groupBy(part.alias("_part")).agg((F.max(pos) + 1).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    return (
        marked.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(id_col, (F.lit(start) + F.col("_offset") + pos + 1).cast("bigint"))
        .drop("_mid", "_part", "_offset")
    )
