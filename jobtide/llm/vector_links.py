"""Near-duplicate vectors by a subspace pigeonhole join.

Two unit vectors with cosine c lie at squared distance 2 - 2c, and a rotation
keeps it.  Split the rotated coordinates into blocks: in at least one block the
squared distance is at most the block's proportional share.  So each block is a
range join in few dimensions, done on a grid: a vector belongs to its own cell
and, as a guest, to the next cells that its range reaches.  Pairs that meet in
a cell are verified exactly, on the full vectors in double precision.

A pair may meet in several blocks and cells.  It counts in the first block that
keeps its budget, and there in the one cell where the higher coordinate of the
two is at home in every dimension, so every link is counted once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.operators.buckets import compare_tiles, linked_to, tile_pairs
from jobtide.operators.components import connected_components

#: Dimensions of a block, and a grid cell's width in ranges of the join.
BLOCK = 4
CELL_RANGES = 2.0
_ROWS, _PAIRS = 512, 1 << 17


def rotation(size: int, seed: int = 5) -> np.ndarray:
    """A random rotation, which spreads every vector's length over all blocks."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


class Grid:
    """Blocks, ranges and cells for vectors of one length and one least cosine."""

    def __init__(self, size: int, cosine: float):
        self.turn = rotation(size)
        self.cuts = list(range(0, size, BLOCK))
        widths = np.diff([*self.cuts, size])
        # A little more than the share, so that rounding loses no pair.
        self.budget = (2 - 2 * cosine) * widths / size + 1e-9
        self.cell = CELL_RANGES * np.sqrt(self.budget)

    def block(self, turned: np.ndarray, b: int) -> np.ndarray:
        return turned[:, self.cuts[b] : self.cuts[b] + BLOCK]

    def cells(self, turned: np.ndarray, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cells for a block: at home, and as guest in higher cells."""
        x = self.block(turned, b) / self.cell[b]
        home = np.floor(x).astype(np.int64)
        guest = np.floor(x + (1 + 1e-9) / CELL_RANGES).astype(np.int64) > home
        rows, cells = np.arange(len(x)), home
        for k in range(x.shape[1]):
            more = guest[rows, k]
            up = cells[more].copy()
            up[:, k] += 1
            rows, cells = np.concatenate([rows, rows[more]]), np.concatenate([cells, up])
        return rows, cells

    def counts(self, b: int, cell: np.ndarray, left: np.ndarray, right: np.ndarray, i: np.ndarray, j: np.ndarray):
        """Which of the close pairs (i, j) count in this block and cell."""
        first = np.ones(len(i), bool)
        for earlier in range(b + 1):
            gap = ((self.block(left, earlier)[i] - self.block(right, earlier)[j]) ** 2).sum(1)
            first &= gap <= self.budget[earlier] if earlier == b else gap > self.budget[earlier]
        high = np.maximum(self.block(left, b)[i], self.block(right, b)[j])
        return first & (np.floor(high / self.cell[b]).astype(np.int64) == cell).all(1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _close(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs at ``cosine`` or more, exactly: single precision decides only what is far from it."""
    short, others = left.astype(np.float32), right.astype(np.float32).T
    i, j = [], []
    for at in range(0, len(left), _ROWS):
        found = short[at : at + _ROWS] @ others
        a, b = np.nonzero(found >= np.float32(cosine - 1e-4))
        near = np.flatnonzero(found[a, b] < np.float32(cosine + 1e-4))
        keep = np.ones(len(a), bool)
        a += at
        for some in np.array_split(near, len(near) // _PAIRS + 1):
            keep[some] = np.einsum("ij,ij->i", left[a[some]], right[b[some]]) >= cosine
        i.append(a[keep].astype(np.int32))
        j.append(b[keep].astype(np.int32))
    return np.concatenate(i), np.concatenate(j)


def _tile_links(grid: Grid, b: int, cell: np.ndarray, left: dict, right: dict | None, cosine: float) -> dict:
    """Per member of a tile pair: its links counted here, and a member it is linked to."""
    others = left if right is None else right
    i, j = _close(left["unit"], others["unit"], cosine)
    if right is None:
        i, j = i[i < j], j[i < j]
    steps = [slice(at, at + _PAIRS) for at in range(0, max(len(i), 1), _PAIRS)]
    own = np.concatenate([grid.counts(b, cell, left["turned"], others["turned"], i[s], j[s]) for s in steps])
    i, j = i[own], j[own]
    shift = 0 if right is None else len(left["node"])
    nodes = left["node"] if right is None else np.concatenate([left["node"], right["node"]])
    copies = left["copies"] if right is None else np.concatenate([left["copies"], right["copies"]])
    links = np.bincount(i, copies[j + shift], len(nodes)) + np.bincount(j + shift, copies[i], len(nodes))
    some = np.flatnonzero(links)
    return {"node": nodes[some], "links": links[some].astype(np.int64), "to": nodes[linked_to(i, j + shift, len(nodes))[some]]}


def _distinct(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows with what can be compared of their vector, and each such vector once."""
    numbers = F.col("embedding")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        numbers, lambda x: x != 0
    )
    # Adding zero makes equal numbers equal bits.
    rows = vectors.select("vec_id", F.when(sound, F.transform(numbers, lambda x: x + F.lit(0).cast("float"))).alias("vector"))
    once = rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    return rows, once.checkpoint()


def link_vectors(vectors: DataFrame, cosine: float = 0.95, tile_rows: int = 2048) -> DataFrame:
    """``(vec_id, n_links, component_id)`` for ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows at cosine ``cosine`` or more;
    ``component_id`` is the smallest ``vec_id`` that links lead to, itself
    included.  Vectors of different lengths are never linked, nor are vectors
    that are null, zero, or hold null or non-finite components.  Equal vectors
    are compared once for all their rows.  ``vec_id`` must not be null.
    """
    rows, distinct = _distinct(vectors)
    number = distinct.schema["vector"].dataType.simpleString()
    grids: dict[int, Grid] = {}

    def deal(batches):
        for batch in batches:
            lengths = batch.column(0).value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                some = batch.take(pa.array(np.flatnonzero(lengths == size)))
                grid = grids.setdefault(size, Grid(size, cosine))
                turned = _unit(some.column(0).flatten().to_numpy().astype(float).reshape(-1, size)) @ grid.turn
                for b in range(len(grid.cuts)):
                    own, cells = grid.cells(turned, b)
                    code = pa.array([c.tobytes() for c in cells.astype("<i4")], pa.binary())
                    fixed = [pa.array(np.full(len(own), v), pa.int32()) for v in (size, b)]
                    yield pa.RecordBatch.from_arrays([*fixed, code, *some.take(pa.array(own)).columns], names=names)

    names = ["size", "block", "cell", "vector", "node", "copies"]
    members = distinct.select("vector", "node", "copies").mapInArrow(
        deal, f"size int, block int, cell binary, vector {number}, node long, copies long"
    )
    tiles = tile_pairs(members, ["size", "block", "cell"], "node", ["vector", "node", "copies"], tile_rows)

    def side(members: pa.StructArray, grid: Grid, size: int) -> dict:
        unit = _unit(members.field("vector").flatten().to_numpy().astype(float).reshape(-1, size))
        columns = {k: members.field(k).to_numpy() for k in ("node", "copies")}
        return {"unit": unit, "turned": unit @ grid.turn, **columns}

    def compare(batches):
        for batch in batches:
            for k in range(len(batch)):
                size, b, code, within, left, right = (c[k] for c in batch.columns)
                if not len(left.values) or not (within.as_py() or len(right.values)):
                    continue
                grid = grids.setdefault(size.as_py(), Grid(size.as_py(), cosine))
                sides = [side(left.values, grid, size.as_py())]
                sides.append(None if within.as_py() else side(right.values, grid, size.as_py()))
                found = _tile_links(grid, b.as_py(), np.frombuffer(code.as_py(), "<i4"), *sides, cosine)
                yield pa.RecordBatch.from_pydict(found)

    tiles = tiles.select("size", "block", "cell", "within", "left", "right")
    found = compare_tiles(tiles, compare, "node long, links long, to long", tiles_at_once=32)
    components = connected_components(found.select(F.col("node").alias("src"), F.col("to").alias("dst")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = (
        distinct.join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    return rows.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    )
