"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sampled_ids(labelled: DataFrame, label: str, most: dict | int) -> list[int]:
    """The ids of at most ``most`` documents of each value of ``label``.

    ``most`` is one number, or one for each value.  The ids chosen are those
    with the smallest hashes of ``doc_id``, so they are spread over the table
    and the same in every run.  Rows without an id or a label are not chosen.
    """
    rows = labelled.select("doc_id", label).where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if isinstance(most, dict):
        limit = F.coalesce(*[F.when(F.col(label) == value, n) for value, n in most.items()], F.lit(0))
    else:
        limit = F.lit(most)
    # Only ids whose hash can be among the smallest go on to the ranking, so no
    # task ranks more than a few times the sample, whatever a label's share.
    sizes = rows.groupBy(label).agg(F.approx_count_distinct("doc_id").alias("n_ids"))
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    low = (
        rows.join(F.broadcast(sizes), label)
        .where(place * F.col("n_ids") < 2 * limit + 50)
        .select("doc_id", label)
        .distinct()
    )
    first = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = low.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= limit)
    return [r.doc_id for r in chosen.select("doc_id").distinct().collect()]
