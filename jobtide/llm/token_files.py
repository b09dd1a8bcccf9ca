"""A corpus as one long array of token ids, with document boundaries that
take about two bits a document.

A token table is a Parquet folder of blocks.  A block holds the ids of
consecutive documents as little-endian integers of two or four bytes, and
where each document ends as an Elias-Fano code: the low bits of every end are
packed side by side, the high bits are a bitmap with a one for each document,
and every 256th one's position is stored, so the n-th end is found by reading
a few bytes instead of a 64-bit table.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.llm.encoding import word_encoder

SAMPLE_EVERY = 256

_BLOCK = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("width", pa.int32()),
        ("ids", pa.binary()),
        ("low_bits", pa.int32()),
        ("low", pa.binary()),
        ("high", pa.binary()),
        ("samples", pa.binary()),
    ]
)
_BLOCK_DDL = (
    "part int, start long, doc_ids array<long>, n_ids long, width int, ids binary, "
    "low_bits int, low binary, high binary, samples binary"
)


class EliasFano:
    """A non-decreasing sequence of integers in near-minimal space."""

    def __init__(self, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.low_bits, self.low, self.high, self.samples = low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        ones = (values >> low_bits) + np.arange(n)
        bitmap = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        bitmap[ones] = 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        high = np.packbits(bitmap, bitorder="little")
        return cls(low_bits, low.tobytes(), high.tobytes(), ones[::SAMPLE_EVERY].astype("<u4").tobytes())

    def _low(self, i: np.ndarray) -> np.ndarray:
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        bits = np.frombuffer(self.low, np.uint8)[at >> 3] >> (at & 7) & 1
        return (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def select(self, i: int) -> int:
        """The i-th value, read from the nearest sampled position on."""
        at = int(np.frombuffer(self.samples, "<u4")[i // SAMPLE_EVERY])
        left = i % SAMPLE_EVERY
        high = np.frombuffer(self.high, np.uint8)
        byte, skip = at >> 3, at & 7
        span = 64
        while True:
            ones = np.flatnonzero(np.unpackbits(high[byte : byte + span], bitorder="little")[skip:])
            if len(ones) > left:
                break
            span *= 4
        position = (byte << 3) + skip + int(ones[left])
        return ((position - i) << self.low_bits) + int(self._low(np.array([i]))[0])

    def values(self, n: int) -> np.ndarray:
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[:n]
        return ((ones - np.arange(n)) << self.low_bits) + self._low(np.arange(n))


def _block(part: int, start: int, doc_ids: list, pieces: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(pieces)
    width = 2 if ids.max(initial=0) < 1 << 16 else 4
    ends = EliasFano.encode(np.cumsum([len(p) for p in pieces]))
    row = [
        part, start, doc_ids, len(ids), width, ids.astype(f"<u{width}").tobytes(),
        ends.low_bits, ends.low, ends.high, ends.samples,
    ]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _BLOCK)], schema=_BLOCK)


def write_token_table(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, block_ids: int = 1 << 20
) -> None:
    """Encode ``docs`` in ascending ``doc_id`` order into a token table.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Null ids come
    first; rows that repeat an id are all written, in order of their text.  A
    null or empty text is the end token alone.  A block is closed at
    ``block_ids`` ids; a longer document has a block of its own.
    """

    def blocks(batches):
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        start, size, doc_ids, pieces = 0, 0, [], []
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                if pieces and size + len(ids) >= block_ids:
                    yield _block(part, start, doc_ids, pieces)
                    start, size, doc_ids, pieces = start + size, 0, [], []
                doc_ids.append(doc_id)
                pieces.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
        if pieces:
            yield _block(part, start, doc_ids, pieces)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(blocks, _BLOCK_DDL).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks with ``start`` counted from the beginning of the corpus.

    The running total has one row for each writing task, few enough to send to
    every executor, so the blocks stay where they are read.
    """
    blocks = spark.read.parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        spark.read.parquet(path)
        .groupBy("part")
        .agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before")).drop("before")


def document_index(blocks: DataFrame) -> DataFrame:
    """Where each document's ids lie, read from the blocks' boundary codes."""

    def rows(batches):
        for batch in batches:
            for b in batch.to_pylist():
                n = len(b["doc_ids"])
                ends = EliasFano(b["low_bits"], b["low"], b["high"], b["samples"]).values(n)
                begins = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(b["ids"], f"<u{b['width']}").astype("<u4")
                crcs = [zlib.crc32(ids[x:y]) for x, y in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(b["doc_ids"], pa.int64()),
                        pa.array(b["start"] + begins, pa.int64()),
                        pa.array(ends - begins, pa.int64()),
                        pa.array(crcs, pa.int64()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    columns = ["doc_ids", "start", "width", "ids", "low_bits", "low", "high", "samples"]
    return blocks.select(*columns).mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")
