"""Mixing sources to target weights by a low-discrepancy schedule.

Each source gets a number of words by its weight.  Its documents are shuffled into
one stream for each pass, and the stream is cut into blocks of equal length.  The
blocks of all sources lie side by side, so a source owns a stretch as long as its
share.  The points of the golden-ratio sequence run through that range and name one
block after the other: any stretch of the schedule holds the sources in nearly
their target shares, which a random order does not give.

With F and G two successive Fibonacci numbers, the points i * G mod F, i = 0, 1, ...,
are that sequence on whole numbers, and they meet every block once.  As G is its own
inverse up to the sign, a block finds its slot by itself, without a search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.running_totals import with_totals_before
from jobtide.operators.ids import assign_ids

#: Rows that one part of a source's shuffled documents or slots has, on average.
PART_ROWS = 50_000
#: Multiplying whole numbers up to F needs more than 64 bits; so it is done in two steps.
_LOW = 1 << 20


def source_targets(sizes: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """``(source, source_no, source_size, n_docs, target)`` for every source of ``sizes(source, size)``.

    ``source_no`` counts the sources from 0 by code point, null last; ``weight`` is
    an expression of it and the other columns.  Targets are in proportion to the
    weights and sum up to ``share`` of all sizes; none exceeds ``most`` times its
    source's size, and what is cut off there goes to the others by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    numbered = assign_ids(sums, -1, "source_no", order_by=[F.col("source").asc_nulls_last()])
    sources = numbered.withColumn("weight", weight.cast("double")).checkpoint()
    cap = F.col("source_size") * most
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    level, n_capped = 0.0, -1
    while True:
        capped = F.col("weight") * level >= cap
        found = sources.agg(
            F.count_if(capped).alias("n"), F.sum(F.when(capped, cap)).alias("taken"), F.sum(F.when(~capped, F.col("weight"))).alias("free")
        ).first()
        if found.n == n_capped or not found.free:
            break
        n_capped, level = found.n, (total - (found.taken or 0)) / found.free
    target = F.when(F.lit(not found.free), cap).otherwise(F.least(cap, F.col("weight") * level))
    return sources.select("source", "source_no", "source_size", "n_docs", target.alias("target"))


def _fibonacci(n: int) -> tuple[int, int, int]:
    """Successive Fibonacci numbers G < F with F >= n, and the inverse of G modulo F."""
    g, f = 1, 2
    while f < n:
        g, f = f, g + f
    return g, f, pow(g, -1, f)


def _times(value: Column, factor: int, modulus: int) -> Column:
    """``value * factor % modulus`` for numbers below 2^42."""
    high = F.floor(value / _LOW).cast("long") * (factor * _LOW % modulus) % modulus
    return (high + value % _LOW * factor) % modulus


def slots(sources: DataFrame, block_words: int) -> DataFrame:
    """``(slot, source_no, block)``: the order in which the mix takes the sources' blocks."""
    shares = sources.select("source_no", F.ceil(F.round("target") / block_words).alias("blocks")).where("blocks > 0")
    laid = with_totals_before(
        shares.withColumn("part", F.floor(F.col("source_no") / PART_ROWS)).withColumn("all", F.lit(0)),
        ["all"], "part", ["source_no"], {"first": F.col("blocks")},
    ).checkpoint()
    n_blocks = laid.agg(F.sum("blocks")).first()[0] or 0
    _, f, inverse = _fibonacci(n_blocks)
    # A source of very many blocks is dealt out in stretches before they are listed.
    stretches = laid.select(
        "source_no", "first", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1, F.lit(PART_ROWS))).alias("from")
    ).repartition("source_no", "from")
    upto = F.least("blocks", F.col("from") + PART_ROWS) - 1
    points = stretches.select("source_no", F.explode(F.sequence(F.col("first") + F.col("from"), F.col("first") + upto)).alias("point"))
    timed = points.select("source_no", _times(F.col("point"), inverse, f).alias("slot"))
    # A source's slots are about evenly spread, so parts of equal time have bounded rows.
    timed = timed.withColumn("part", F.floor(F.col("slot") / PART_ROWS))
    return with_totals_before(timed, ["source_no"], "part", ["slot"], {"block": F.lit(1)}).select("slot", "source_no", "block")


def schedule(sized: DataFrame, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Which stretch of which row each slot of the mix takes.

    ``sized`` has ``row``, ``doc_id``, ``source`` and ``size``.  Returns ``slot``,
    ``offset`` (words of the slot before the piece), ``row``, ``start`` (words of the
    document before the piece) and ``length``.
    """
    size, at, block = F.col("size"), F.col("at"), F.col("block")
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    of_source = sized.where("size > 0").alias("d").join(sources.alias("s"), same).select(
        "row", "doc_id", "size", "source_no", "source_size", "target", "n_docs"
    )
    passes = of_source.withColumn(
        "pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0))))
    )
    place = F.xxhash64(F.lit(seed), "pass", "doc_id", "size")
    shuffled = passes.withColumn("place", place).withColumn(
        "part", F.floor((F.col("place") / 2.0**64 + 0.5) * F.ceil(F.col("n_docs") / PART_ROWS))
    )
    laid = with_totals_before(shuffled, ["source_no", "pass"], "part", ["place", "doc_id", "size", "row"], {"at": size})
    stream = laid.select(
        "row", "source_no", (at + F.col("pass") * F.col("source_size")).alias("at"), "size", F.round("target").cast("long").alias("end")
    ).where("at < end")
    upto = F.least(at + size, F.col("end"))
    pieces = (
        stream.withColumn("upto", upto)
        .withColumn("block", F.explode(F.sequence(F.floor(at / block_words), F.floor((F.col("upto") - 1) / block_words))))
        .withColumn("from", F.greatest(at, block * block_words))
    )
    return pieces.join(slots(sources, block_words), ["source_no", "block"]).select(
        "slot",
        (F.col("from") - block * block_words).alias("offset"),
        "row",
        (F.col("from") - at).alias("start"),
        (F.least("upto", (block + 1) * block_words) - F.col("from")).alias("length"),
    )


def mix_sources(
    docs: DataFrame, size: Column, weight: Column, share: float = 1.0, most: float = 1.0, block_words: int = 2048, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Mix documents so that their sources have shares by weight.

    ``docs`` needs ``doc_id`` and ``source``; ``size`` is an expression of its
    columns, ``weight`` one of ``source_no`` and ``source`` (see ``source_targets``).
    A source that is wanted more often than once passes by again in another order, at
    most ``most`` times, so no document is taken more often.

    Returns the schedule (see ``schedule``) and one row for each row of ``docs`` with
    ``row``, ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``, the words
    the mix takes of it, repeats counted.  Null sources form a source of their own;
    a null size is 0, and documents without words are never taken.  The same documents
    give the same mix; rows that repeat an id and size are interchangeable in it.
    """
    sized = (
        docs.select("doc_id", "source", F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    sources = source_targets(sized, weight, share, most).checkpoint()
    plan = schedule(sized, sources, block_words, seed).checkpoint()
    taken = plan.groupBy("row").agg(F.sum("length").alias("taken"))
    same = F.col("d.source").eqNullSafe(F.col("s.source"))
    found = sized.alias("d").join(sources.alias("s"), same).select("row", "doc_id", "size", "source_size", "target")
    return plan, found.join(taken, "row", "left").na.fill(0, ["taken"])
