"""Harmonic packing of documents into training sequences.

Token sequences have a fixed capacity C.  A piece of a document belongs to the
class j with C/(j+1) < length <= C/j, and a bin of that class takes exactly j
pieces, so bins need no search: a piece's place follows from its rank in its
class.  Ranks come from counts per task, which makes the tasks independent.

Documents may be cut, and cutting is what keeps padding low: a piece that
would fill its class's bins badly is cut at the next reciprocal of C instead.
What is left over in the last bin of each class, a bounded number of pieces,
fills further sequences by length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.llm.encoding import word_encoder

#: Share of a sequence that j whole pieces may leave empty before a cut pays.
SLACK = 0.02

_PIECES = (
    "part int, doc_id long, doc_no long, start long, length long, ids_crc32 long, doc_tokens long, class int, rank long"
)


def cut_lengths(n: int, capacity: int, slack: float = SLACK) -> list[int]:
    """Lengths of the pieces a document of ``n`` tokens is cut into."""
    lengths = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        fit = capacity // rest
        if fit * rest >= (1 - slack) * capacity:
            lengths.append(rest)
            break
        lengths.append(capacity // (fit + 1))
        rest -= lengths[-1]
    return lengths


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, slack: float = SLACK
) -> DataFrame:
    """The place of every document piece in sequences of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Each row
    is one document, so rows that repeat an id are packed once each.  A null or
    empty text is the end token alone.  ``ids_crc32`` covers the piece's ids as
    little-endian 32-bit integers; ``token_pieces`` returns the ids themselves.
    """
    cuts: dict[int, list[int]] = {}

    def pieces(batches):
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        ranks: dict[int, int] = {}
        doc_no = 0
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                start, doc_no = 0, doc_no + 1
                for length in cuts.setdefault(len(ids), cut_lengths(len(ids), capacity, slack)):
                    of = capacity // length
                    rank = ranks[of] = ranks.get(of, -1) + 1
                    crc = zlib.crc32(ids[start : start + length])
                    rows.append((part, doc_id, doc_no, start, length, crc, len(ids), of, rank))
                    start += length
            types = [pa.int32()] + [pa.int64()] * 6 + [pa.int32(), pa.int64()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], names=[x.split()[0] for x in _PIECES.split(", ")]
            )

    # Kept once: ranks depend on the order in which a task met its documents.
    placed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, _PIECES).checkpoint()

    counts = placed.groupBy("class", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "class",
        "part",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("class")).alias("total"),
    )
    # One row a class, of which the capacity allows about a hundred: where its
    # full bins start in the numbering of sequences, and how many bins are full.
    classes = counts.groupBy("class").agg(F.sum("n").alias("n")).withColumn("bins", F.floor(F.col("n") / F.col("class")))
    by_class = Window.orderBy("class").rowsBetween(Window.unboundedPreceding, -1)
    numbering = classes.select(
        "class",
        F.coalesce(F.sum("bins").over(by_class), F.lit(0)).alias("first_bin"),
        F.sum("bins").over(Window.partitionBy()).alias("all_bins"),
    )
    ranked = (
        placed.join(offsets, ["class", "part"])
        .join(F.broadcast(numbering), "class")
        .withColumn("rank", F.col("rank") + F.col("before"))
        .withColumn("full", F.col("rank") < F.floor(F.col("total") / F.col("class")) * F.col("class"))
    )
    out = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    in_bin = Window.partitionBy("sequence_id").orderBy("rank").rowsBetween(Window.unboundedPreceding, -1)
    full = (
        ranked.where("full")
        .withColumn("sequence_id", F.col("first_bin") + F.floor(F.col("rank") / F.col("class")))
        .withColumn("offset", F.coalesce(F.sum("length").over(in_bin), F.lit(0)))
    )
    return full.select(*out).unionByName(_fill_last(ranked.where("not full"), capacity).select(*out))


def _fill_last(pieces: DataFrame, capacity: int) -> DataFrame:
    """Sequences for the pieces that fill no bin of their class.

    A class leaves fewer pieces than its bins take, so their number is bounded
    by the capacity, whatever the corpus holds.  Pieces go from long to short
    into the first sequence with room.
    """

    def fill(table: pa.Table) -> pa.Table:
        order = [("length", "descending"), ("part", "ascending"), ("doc_no", "ascending"), ("start", "ascending")]
        rows = table.sort_by(order)
        base = rows["all_bins"][0].as_py()
        space: list[int] = []
        sequences, offsets, first_open = [], [], 0
        for length in rows["length"].to_pylist():
            at = next((i for i in range(first_open, len(space)) if space[i] >= length), len(space))
            if at == len(space):
                space.append(capacity)
            sequences.append(base + at)
            offsets.append(capacity - space[at])
            space[at] -= length
            while first_open < len(space) and not space[first_open]:
                first_open += 1
        return (
            rows.select(["doc_id", "start", "length", "ids_crc32", "doc_tokens"])
            .append_column("sequence_id", pa.array(sequences, pa.int64()))
            .append_column("offset", pa.array(offsets, pa.int64()))
        )

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return pieces.groupBy(F.lit(0).alias("all")).applyInArrow(fill, schema)


def token_pieces(docs: DataFrame, layout: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The layout with each piece's token ids, for writing the sequences out.

    Needs ids that name one document each.
    """

    def slices(batches):
        encoder = word_encoder(tokenizer)
        for batch in batches:
            found = []
            for cuts, ids in zip(batch.column(2).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.append(ids, np.uint32(end_id)).astype(np.int32)
                found.append([{**c, "ids": ids[c["start"] : c["start"] + c["length"]]} for c in cuts])
            kind = pa.list_(pa.struct([(k, pa.int64()) for k in places] + [("ids", pa.list_(pa.int32()))]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], names=["doc_id", "pieces"])

    places = ["start", "length", "sequence_id", "offset"]
    cuts = layout.groupBy("doc_id").agg(F.collect_list(F.struct(*places)).alias("cuts"))
    fields = ", ".join(f"{k}: long" for k in places)
    return (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(cuts, "doc_id")
        .mapInArrow(slices, f"doc_id long, pieces array<struct<{fields}, ids: array<int>>>")
        .select("doc_id", F.inline("pieces"))
    )
