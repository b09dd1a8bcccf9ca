"""Running totals over groups of any size."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_totals_before(
    rows: DataFrame,
    group: list[str],
    bucket: str,
    order: list,
    amounts: dict[str, Column],
    total: Callable[[Column], Column] = F.sum,
    plus: Callable[[Column, Column], Column] = operator.add,
) -> DataFrame:
    """Add each name's amount, summed over the rows that come earlier in the group.

    ``bucket`` cuts a group into successive parts of bounded size and is never null;
    inside a part rows follow ``order``.  Parts are summed first, so a group that
    holds most of the rows is the work of many tasks.  ``total`` and ``plus`` may
    name another operation than the sum, with 0 as its neutral element.
    """
    sums = rows.groupBy(*group, bucket).agg(*[total(a).alias(f"_{n}") for n, a in amounts.items()])
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = sums.select(*group, bucket, *[F.coalesce(total(F.col(f"_{n}")).over(earlier), F.lit(0)).alias(f"_{n}") for n in amounts])
    inside = Window.partitionBy(*group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = {n: plus(F.col(f"_{n}"), F.coalesce(total(a).over(inside), F.lit(0))) for n, a in amounts.items()}
    return rows.join(parts, [*group, bucket]).withColumns(totals).drop(*[f"_{n}" for n in amounts])
