"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Documents whose fingerprints differ in at most r bits are
linked.  The covering family has 2^(r+1) - 1 bit masks: every bit position is
given a random vector of r+1 bits, and a mask keeps the positions whose vector
is odd against the mask's own.  At most r differing positions always leave some
mask that drops all of them, so every pair within the radius agrees under some
mask; nothing is missed by chance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.encoding import release_memory
from jobtide.operators.buckets import compare_tiles, linked_to, tile_pairs
from jobtide.operators.components import connected_components

SEED = 42
_BATCH = 1 << 18
_ROWS = 512


def covering_masks(radius: int, seed: int = 11) -> list[int]:
    """Masks of 64 bits, one of which drops any ``radius`` bit positions.

    Vectors are dealt evenly, so every mask keeps half of the bits.
    """
    size = 1 << (radius + 1)
    vectors = np.random.default_rng(seed).permutation(np.arange(64) % size)
    return [sum(1 << i for i, v in enumerate(vectors) if (int(v) & m).bit_count() % 2) for m in range(1, size)]


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text; 0 for a text without words."""
    votes, n = np.zeros(64, np.int64), 0
    words = (text or "").encode().lower().split()
    # Whole shingles of long texts are hashed in bounded batches.
    last = max(len(words) - shingle_words + 1, 1 if words else 0)
    for at in range(0, last, _BATCH):
        some = words[at : min(at + _BATCH, last) + shingle_words - 1]
        shifted = [some[k:] for k in range(shingle_words)]
        shingles = map(b" ".join, zip(*shifted)) if len(words) >= shingle_words else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(hashes)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row's whole text, the 64 bits as a long."""

    def rows(batches):
        release_memory()
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, fingerprint long")


def _links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between (node, bits) members that leave the components of all close
    pairs as they are, but are fewer than the members."""
    others = left if right is None else right
    i, j = [], []
    for at in range(0, len(left), _ROWS):
        close = np.bitwise_count(left["bits"][at : at + _ROWS, None] ^ others["bits"]) <= radius
        a, b = np.nonzero(close)
        i.append(a + at)
        j.append(b if right is None else b + len(left))
    nodes = left["node"] if right is None else np.concatenate([left["node"], right["node"]])
    label = linked_to(np.concatenate(i), np.concatenate(j), len(nodes))
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def link_fingerprints(prints: DataFrame, radius: int = 3, tile_rows: int = 2048) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for ``(doc_id, fingerprint)`` rows.

    ``component_id`` is the smallest ``doc_id`` that links lead to, itself
    included.  Documents with equal fingerprints are one node of the search,
    named by their smallest id.  Rows that repeat an id are kept; a row whose id
    is null keeps a null component unless its fingerprint has an id.
    """
    groups = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in covering_masks(radius)])
    members = groups.select("node", "fingerprint", F.posexplode(masks).alias("mask_no", "mask")).select(
        "node", "fingerprint", "mask_no", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("kept")
    )
    tiles = tile_pairs(members, ["mask_no", "kept"], "fingerprint", ["node", "fingerprint"], tile_rows)

    def tile(column: pa.Array) -> np.ndarray:
        flat = column.flatten()
        out = np.empty(len(flat), [("node", np.int64), ("bits", np.uint64)])
        out["node"] = flat.field("node").to_numpy()
        out["bits"] = flat.field("fingerprint").to_numpy().view(np.uint64)
        return out

    def links(batches):
        release_memory()
        for batch in batches:
            left, right = tile(batch.column(0)), tile(batch.column(1))
            a, b = (np.cumsum([0, *batch.column(k).value_lengths().to_pylist()]) for k in (0, 1))
            within = batch.column(2).to_pylist()
            src, dst = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for i in range(len(batch)):
                if within[i] or b[i + 1] > b[i]:
                    found = _links(left[a[i] : a[i + 1]], None if within[i] else right[b[i] : b[i + 1]], radius)
                    src.append(found[0])
                    dst.append(found[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (src, dst)], names=["src", "dst"])

    edges = compare_tiles(tiles.select("left", "right", "within"), links, "src long, dst long", tiles_at_once=512)
    components = connected_components(edges)
    named = groups.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Fingerprint and component of every document of ``docs(doc_id, text)``."""
    prints = fingerprints(docs, shingle_words).checkpoint()
    return link_fingerprints(prints, radius)


def hex_digits(bits: str = "fingerprint"):
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(F.col(bits)), 16, "0"))
