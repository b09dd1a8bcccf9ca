"""The prefix trie of conversations, and what storing shared beginnings once saves.

Conversations that begin with the same turns share the nodes of these turns.  A
node's key is made of the hashes of its turns, each with its place, so nodes are
groups of rows and no task holds a conversation.

Totals of subtrees come from time-forward processing.  Nodes are sorted from the
deepest level up; a node takes its children's totals out of a priority queue and
puts its own in for its parent.  A queue that grows too long moves entries to sorted
runs on disk.  Subtrees of bounded size are passed up in parallel, many to a task;
what their roots send is summed for each parent, and the few nodes above them follow
in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.running_totals import with_totals_before

#: A subtree with at most so many turns below it is passed up in one task.
SUBTREE_TURNS = 100_000
#: Turn numbers that one part of a conversation spans.
PART_TURNS = 10_000
#: Entries that a queue keeps in memory.
QUEUE_ENTRIES = 500_000
#: Conversation ids that are joined to one text before they meet the others of their node.
IDS_AT_ONCE = 1_000

_KEY = ["depth", "k1", "k2"]
_TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """A priority queue of tuples, smallest first, with a bounded part in memory.

    What exceeds ``most`` entries is written, sorted, to an unnamed file of the
    running task.  Nothing but this queue reads it, and a task that is run again
    starts with a new one.
    """

    def __init__(self, most: int = QUEUE_ENTRIES):
        self._most, self._near, self._runs, self._files = most, [], [], []

    def push(self, entry: tuple) -> None:
        heapq.heappush(self._near, entry)
        if len(self._near) > self._most:
            file = tempfile.TemporaryFile()
            for one in sorted(self._near):
                pickle.dump(one, file)
            file.seek(0)
            self._near = []
            self._files.append(file)
            self._advance(len(self._files) - 1)

    def _advance(self, number: int) -> None:
        try:
            heapq.heappush(self._runs, (pickle.load(self._files[number]), number))
        except EOFError:
            self._files[number].close()

    def pop_at(self, key: tuple) -> list[tuple]:
        """Take out all entries that begin with ``key``, which no entry may precede."""
        found = []
        while self._near and self._near[0][: len(key)] == key:
            found.append(heapq.heappop(self._near))
        while self._runs and self._runs[0][0][: len(key)] == key:
            entry, number = heapq.heappop(self._runs)
            found.append(entry)
            self._advance(number)
        return found


def _pass_up(batches):
    """Totals of every node, for nodes that come from the deepest level up."""
    queue = SpillingQueue()
    for batch in batches:
        rows = []
        for depth, k1, k2, p1, p2, is_top, own, *totals in zip(*(c.to_pylist() for c in batch.columns)):
            for entry in queue.pop_at((-depth, k1, k2)):
                totals = [a + b for a, b in zip(totals, entry[3:])]
            totals = [totals[0], totals[1] or 1, totals[2] + own]
            rows.append((depth, k1, k2, *totals))
            if not is_top:
                queue.push((1 - depth, p1, p2, 1, *totals[1:]))
        columns = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=_KEY + _TOTALS)


def _pass_up_shards(nodes: DataFrame, shard: str) -> DataFrame:
    """``_KEY`` and ``_TOTALS`` of every node; each value of ``shard`` is closed under parents up to its tops."""
    order = [F.col("depth").desc(), "k1", "k2"]
    sorted_ = nodes.repartition(shard).sortWithinPartitions(*order)
    columns = [*_KEY, "p1", "p2", "is_top", "own", *_TOTALS]
    schema = ", ".join(f"{name} long" for name in _KEY + _TOTALS)
    return sorted_.select(*columns).mapInArrow(_pass_up, schema)


def _sent_to_parents(nodes: DataFrame) -> DataFrame:
    """What the given nodes add to each of their parents."""
    parent = [(F.col("depth") - 1).alias("depth"), F.col("p1").alias("k1"), F.col("p2").alias("k2")]
    sums = [F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")]
    return nodes.where("depth > 0").select(*parent, "n_leaves", "saved_tokens").groupBy(*_KEY).agg(*sums)


def _digest_of_ids(members: DataFrame) -> DataFrame:
    """``ends_sha256`` of each node's ``conv_id``s, ascending and comma-joined."""

    def join_ids(batches):
        key, ids = None, []
        for batch in batches:
            done = []
            for *new, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
                if new != key or len(ids) == IDS_AT_ONCE:
                    if ids:
                        done.append((*key, ids[0], ",".join(map(str, ids))))
                    key, ids = new, []
                ids.append(conv_id)
            yield packed(done, pa.string())
        yield packed([(*key, ids[0], ",".join(map(str, ids)))] if ids else [], pa.string())

    def packed(rows, kind):
        columns = list(zip(*rows)) if rows else [()] * 5
        types = [pa.int64()] * 4 + [kind]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*_KEY, "first", "ids"])

    def digest(batches):
        key, state = None, None
        for batch in batches:
            done = []
            for *new, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if new == key:
                    state.update(b",")
                else:
                    if key:
                        done.append((*key, 0, state.hexdigest()))
                    key, state = new, hashlib.sha256()
                state.update(ids.encode())
            yield packed(done, pa.string())
        yield packed([(*key, 0, state.hexdigest())] if key else [], pa.string())

    schema = "depth long, k1 long, k2 long, first long, ids string"
    columns = [*_KEY, "conv_id"]
    # Sorted over all tasks, so the ids of a node that ends most conversations are joined by many.
    texts = members.select(*columns).repartitionByRange(*columns).sortWithinPartitions(*columns).mapInArrow(join_ids, schema)
    by_node = texts.repartition(*_KEY).sortWithinPartitions(*_KEY, "first")
    return by_node.mapInArrow(digest, schema).select(*_KEY, F.col("ids").alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns``.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns follow ``turn``, null first; equal numbers follow the hash of role
    and text.  A null role or text is empty.  Rows without ``conv_id`` are left out.
    ``conv_ids`` may name further conversations, which have no turns.

    A node's ``conv_id`` is its smallest member, ``depth`` the number of its turns.
    ``n_convs`` counts members, ``n_children`` the nodes one turn longer, ``n_leaves``
    the childless nodes below it or itself, and ``saved_tokens`` what storing each turn
    below it once saves in code points.  ``ends_sha256`` is the digest of the members
    that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(-(2**62))).alias("part"),
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), text, role).alias("h2"),
        F.length(text).cast("long").alias("chars"),
    ).checkpoint()
    order = [F.col("turn").asc_nulls_first(), "h1", "h2"]
    placed = with_totals_before(hashed, ["conv_id"], "part", order, {"before": F.lit(1)}).withColumn("depth", F.col("before") + 1)
    own = {k: F.xxhash64("depth", h) for k, h in (("k1", "h1"), ("k2", "h2"))}
    keyed = with_totals_before(
        placed, ["conv_id"], "part", ["depth"], {"p1": own["k1"], "p2": own["k2"]}, F.bit_xor, lambda a, b: a.bitwiseXOR(b)
    ).withColumns({k: F.col(p).bitwiseXOR(own[k]) for k, p in (("k1", "p1"), ("k2", "p2"))})

    sizes = hashed.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"))
    if conv_ids is not None:
        others = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("n_turns"))
        sizes = sizes.unionByName(others).groupBy("conv_id").agg(F.max("n_turns").alias("n_turns"))
    sizes = sizes.checkpoint()
    zero = F.lit(0).cast("long")
    root = sizes.select("conv_id", *[zero.alias(c) for c in _KEY], *[zero.alias(c) for c in ("p1", "p2", "chars")], "n_turns")
    rows = keyed.join(sizes, "conv_id").select(*root.columns).unionByName(root).checkpoint()

    nodes = rows.groupBy(*_KEY).agg(
        F.min("conv_id").alias("conv_id"),
        F.count(F.lit(1)).alias("n_convs"),
        F.sum(F.col("n_turns") - F.col("depth") + 1).alias("below"),
        *[F.max(c).alias(c) for c in ("p1", "p2", "chars")],
    ).checkpoint()
    totals = _subtree_totals(rows, nodes, subtree_turns)

    ends = _digest_of_ids(rows.where("depth = n_turns"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, _KEY)
        .join(ends, _KEY, "left")
        .join(parents, ["depth", "p1", "p2"], "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", *_TOTALS,
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )


def _subtree_totals(rows: DataFrame, nodes: DataFrame, subtree_turns: int) -> DataFrame:
    """``_TOTALS`` of every node: below shared nodes by queues, else as they are known."""
    # What follows in a single conversation is a path: one leaf, and nothing saved.
    alone = nodes.where("n_convs = 1").select(*_KEY, "p1", "p2", F.least("below", F.lit(2)).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"))
    alone = alone.withColumn("n_children", F.col("n_children") - 1)
    shared = (
        nodes.where("n_convs > 1")
        .withColumn("own", (F.col("n_convs") - 1) * F.col("chars"))
        .join(_sent_to_parents(alone), _KEY, "left")
        .na.fill(0, _TOTALS)
        .checkpoint()
    )
    # Nodes above all bounded subtrees, and for each conversation the first node below them.
    above = shared.where(F.col("below") > subtree_turns)
    tops = (
        rows.join(above.select(*_KEY), _KEY, "left_anti")
        .groupBy("conv_id")
        .agg(F.min_by(F.struct(*_KEY), "depth").alias("top"))
    )
    bounded = (
        shared.where(F.col("below") <= subtree_turns)
        .join(tops, "conv_id")
        .withColumn("is_top", F.col("top") == F.struct(*_KEY))
        .checkpoint()
    )
    low = _pass_up_shards(bounded, "top").checkpoint()
    sent = _sent_to_parents(bounded.where("is_top").drop(*_TOTALS).join(low, _KEY)).select(*_KEY, *[F.col(c).alias(f"_{c}") for c in _TOTALS])
    rest = above.join(sent, _KEY, "left").na.fill(0, [f"_{c}" for c in _TOTALS])
    rest = rest.withColumns({c: F.col(c) + F.col(f"_{c}") for c in _TOTALS}).withColumn("is_top", F.col("depth") == 0)
    high = _pass_up_shards(rest.withColumn("all", F.lit(0)), "all")
    return alone.select(*_KEY, *_TOTALS).unionByName(low).unionByName(high)
