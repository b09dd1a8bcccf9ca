"""Joins of bounded size: small tables, and members of hash buckets.

Near-duplicate searches deal rows into buckets and compare within them.  A
bucket may hold a large part of all rows, so it is never gathered whole: its
members are dealt into tiles of bounded size, and every pair of tiles is one
piece of work.  A small bucket is a single tile.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.parallel import rows_at_once

#: Tables of up to so many rows of a few numbers are sent to every executor.
BROADCAST_ROWS = 1_000_000


def tile_pairs(members: DataFrame, keys: list[str], member: str, payload: list[str], tile_rows: int) -> DataFrame:
    """Rows ``(keys, within, left, right)`` that cover all pairs of each bucket.

    ``left`` and ``right`` are arrays of structs of ``payload``, each of about
    ``tile_rows`` members.  ``within`` tells that ``left`` is to be compared with
    itself; else it is with ``right``.  Buckets of one member are left out.
    ``member`` decides the tile and must differ between a bucket's members.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    dealt = (
        members.join(sizes, keys)
        .withColumn("tiles", F.ceil(F.col("n") / tile_rows).cast("int"))
        .withColumn("tile", F.pmod(F.xxhash64(member), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("a", F.least("tile", "other"))
        .withColumn("b", F.greatest("tile", "other"))
    )
    row = F.struct(*payload)
    return (
        dealt.groupBy(*keys, "a", "b")
        .agg(
            F.collect_list(F.when(F.col("tile") == F.col("a"), row)).alias("left"),
            F.collect_list(F.when(F.col("tile") != F.col("a"), row)).alias("right"),
        )
        .withColumn("within", F.col("a") == F.col("b"))
        .drop("a", "b")
    )


def compare_tiles(tiles: DataFrame, compare: Callable, schema: str, tiles_at_once: int) -> DataFrame:
    """``tiles.mapInArrow(compare)``, stored, with few tiles in memory at once.

    A tile is large for a row, so the session's batch size, made for ordinary
    rows, is lowered while the comparison runs.
    """
    with rows_at_once(tiles.sparkSession, tiles_at_once):
        return tiles.mapInArrow(compare, schema).checkpoint()


def linked_to(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """For links between positions below ``n``: each position's smallest reachable one."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def small(table: DataFrame) -> DataFrame:
    """A stored table, marked for broadcast if it is small; else joined by shuffling."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table
