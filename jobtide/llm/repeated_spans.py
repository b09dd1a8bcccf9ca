"""Removing passages that an earlier document already has, byte by byte.

Every byte covered by a 50-byte string that also starts in a document with a
smaller id is removed.  Strings are compared by 64-bit hashes, and only where
they may repeat:

1. Texts are stored in packs of a few megabytes.  Each 50-byte window is named
   by its minimizer, the smallest hash among its 16-byte substrings, so equal
   windows have equal names wherever they stand.  Packs ask which of their
   minimizers occur elsewhere too.
2. Stretches of windows that share a repeated minimizer go, text and all, to the
   task in charge of that minimizer.  It finds for every window the smallest
   document that has it, and answers with a bit for each window.
3. Packs remove what the bits mark.

Questions and answers are arrays, one row for each pair of pack and task.  A
pack sends a stretch once, however many of its documents have it, so a passage
that a third of all documents share costs its task one stretch for each pack.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.session import run_folder

WINDOW = 50
_GRAM = 16
_SPREAD = WINDOW - _GRAM + 1
_NO_ID = np.iinfo(np.int64).max
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_REPLY = np.dtype([("start", "<i4"), ("bits", "<i8")])


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number; zeros follow the end."""
    x = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return x


def _mix(x: np.ndarray) -> np.ndarray:
    x ^= x >> np.uint64(32)
    x *= _ODD[3]
    x ^= x >> np.uint64(29)
    return x


def _gram_hashes(eights: np.ndarray) -> np.ndarray:
    """48-bit hashes of the 16-byte strings from each position on."""
    second = np.concatenate([eights[8:], np.zeros(min(8, len(eights)), np.uint64)])
    return _mix(eights * _ODD[0] + (second ^ (eights >> np.uint64(31))) * _ODD[1]) >> np.uint64(16)


def _window_hashes(eights: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the 50-byte strings at some positions."""
    found = np.zeros(len(at), np.uint64)
    for k in (0, 8, 16, 24, 32, 40, 42):
        found = (found ^ eights[at + k]) * _ODD[k % 3]
        found ^= found >> np.uint64(31)
    return _mix(found)


def _stretches(eights: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimizer: start, number of windows, minimizer."""
    n = len(eights)
    least = _gram_hashes(eights)
    for step in (1, 2, 4, 8, 16, _SPREAD - 32):
        least = np.minimum(least[: len(least) - step], least[step:]) if len(least) > step else least[:0]
    sound = np.zeros(n + 1, np.int8)
    lengths = np.diff(ends, prepend=0)
    long = lengths >= WINDOW
    sound[(ends - lengths)[long]] += 1
    sound[(ends - WINDOW + 1)[long]] -= 1
    sound = np.cumsum(sound)[: len(least)].astype(bool)
    if not len(least):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    turns = np.flatnonzero((least[1:] != least[:-1]) | (sound[1:] != sound[:-1])) + 1
    starts = np.concatenate([[0], turns])
    counts = np.diff(starts, append=len(least))
    starts, counts = starts[sound[starts]], counts[sound[starts]]
    # Periodic text keeps its minimizer for long; an answer has a bit a window.
    pieces = -(-counts // _SPREAD)
    part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(starts, pieces) + part * _SPREAD
    counts = np.minimum(np.repeat(counts, pieces) - part * _SPREAD, _SPREAD)
    return starts, counts, least[starts]


def _ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all ranges, one after another."""
    upto = np.cumsum(lengths)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + lengths, lengths)


class _Pack:
    """The texts of one stored row and their stretches."""

    def __init__(self, doc_ids: bytes, ends: bytes, data: bytes):
        self.doc_ids, self.ends = np.frombuffer(doc_ids, "<i8"), np.frombuffer(ends, "<i8")
        self.data = np.frombuffer(data, np.uint8)
        self.eights = _eights(self.data)
        self.starts, self.counts, self.names = _stretches(self.eights, self.ends)
        self.asked, self.which = np.unique(self.names, return_inverse=True)
        self.docs = self.doc_ids[np.searchsorted(self.ends, self.starts, "right")]

    def by_task(self, names: np.ndarray, tasks: int) -> list[tuple[int, np.ndarray]]:
        task = (names % np.uint64(tasks)).astype(np.int64)
        order = np.argsort(task, kind="stable")
        cuts = np.flatnonzero(np.diff(task[order])) + 1
        return [(int(task[x[0]]), x) for x in np.split(order, cuts) if len(x)]

    def repeated(self, answers: list[dict], tasks: int) -> np.ndarray:
        """Which stretches have a minimizer that several documents have."""
        known = {a["task"]: a["reply"] for a in answers}
        flags = np.zeros(len(self.asked), bool)
        for task, x in self.by_task(self.asked, tasks):
            flags[x] = np.unpackbits(np.frombuffer(known[task], np.uint8), count=len(x)).astype(bool)
        low, high = np.full(len(flags), _NO_ID), np.full(len(flags), np.iinfo(np.int64).min)
        np.minimum.at(low, self.which, self.docs)
        np.maximum.at(high, self.which, self.docs)
        return (flags | (low < high))[self.which]


def _rows(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _store_packs(docs: DataFrame, path: str, table: str, pack_bytes: int, buckets: int) -> None:
    def packs(batches):
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0

        def row():
            ends = np.cumsum([len(t) for t in texts]).astype("<i8")
            ids_ = np.array(ids, "<i8")
            return _rows({"pack": [number], "doc_ids": [ids_.tobytes()], "ends": [ends.tobytes()], "data": [b"".join(texts)]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                texts.append((text.as_py() or "").encode())
                ids.append(_NO_ID if doc_id is None else doc_id)
                size += len(texts[-1])
                if size >= pack_bytes:
                    yield row()
                    number, ids, texts, size = number + 1, [], [], 0
        if ids:
            yield row()

    stored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        packs, "pack long, doc_ids binary, ends binary, data binary"
    )
    # Buckets let answers come to the packs without moving the texts again.
    stored.write.bucketBy(buckets, "pack").option("path", path).saveAsTable(table)


def _ask_names(tasks: int):
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row["doc_ids"], row["ends"], row["data"])
                for task, x in pack.by_task(pack.asked, tasks):
                    yield _rows({"pack": [row["pack"]], "task": [task], "names": [pack.asked[x].astype("<u8").tobytes()]})

    return ask


def _answer_names(table: pa.Table) -> pa.Table:
    """A bit for each minimizer: whether another pack has it."""
    names = [np.frombuffer(x.as_py(), "<u8") for x in table["names"]]
    _, which, n = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
    flags = np.split(n[which] > 1, np.cumsum([len(x) for x in names])[:-1])
    replies = pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())
    return table.select(["pack", "task"]).append_column("reply", replies)


def _ask_stretches(tasks: int):
    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pack = _Pack(row["doc_ids"], row["ends"], row["data"])
                some = np.flatnonzero(pack.repeated(row["answers"] or [], tasks))
                starts, counts, docs = pack.starts[some], pack.counts[some], pack.docs[some]
                # First and last window overlap, so together they are the text.
                text = _window_hashes(pack.eights, starts) * _ODD[0] ^ _window_hashes(pack.eights, starts + counts - 1)
                order = np.lexsort((docs, text))
                first = np.concatenate([[True], np.diff(text[order]) != 0])[: len(order)]
                least = docs[order][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
                later = np.zeros(len(order), bool)
                later[order] = docs[order] > least
                done = np.zeros(int(later.sum()), _REPLY)
                done["start"], done["bits"] = starts[later], (1 << counts[later]) - 1
                yield _request(row["pack"], int(row["pack"] % tasks), done, starts[:0], counts[:0], docs[:0], b"")
                starts, counts, docs = starts[~later], counts[~later], docs[~later]
                for task, x in pack.by_task(pack.names[some][~later], tasks):
                    data = pack.data[_ragged(starts[x], counts[x] + WINDOW - 1)].tobytes()
                    yield _request(row["pack"], task, done[:0], starts[x], counts[x], docs[x], data)

    return ask


def _request(pack: int, task: int, done: np.ndarray, starts: np.ndarray, counts: np.ndarray, docs: np.ndarray, data: bytes):
    packed = {"done": done, "starts": starts.astype("<i4"), "counts": counts.astype("u1"), "docs": docs.astype("<i8")}
    return _rows({"pack": [pack], "task": [task], **{k: [v.tobytes()] for k, v in packed.items()}, "data": [data]})


def _answer_stretches(table: pa.Table) -> pa.Table:
    """A bit for each window: whether a smaller document has it."""
    starts, counts, docs = (
        np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]]).astype(np.int64)
        for name, kind in (("starts", "<i4"), ("counts", "u1"), ("docs", "<i8"))
    )
    eights = _eights(np.frombuffer(b"".join(x.as_py() for x in table["data"]), np.uint8))
    lengths = counts + WINDOW - 1
    at = np.cumsum(lengths) - lengths
    by_doc = np.argsort(docs, kind="stable")
    owner = np.repeat(by_doc, counts[by_doc])
    windows = _ragged(at[by_doc], counts[by_doc])
    hashes = _window_hashes(eights, windows)
    order = np.argsort(hashes, kind="stable")
    first = np.concatenate([[True], hashes[order][1:] != hashes[order][:-1]])[: len(order)]
    least = docs[owner[order]][np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))]
    hit = order[docs[owner[order]] > least]
    found = np.zeros(len(starts), _REPLY)
    found["start"] = starts
    np.bitwise_or.at(found["bits"], owner[hit], 1 << (windows[hit] - at[owner[hit]]))
    cuts = np.cumsum([len(x.as_py()) for x in table["counts"]])[:-1]
    replies = [d.as_py() + f[f["bits"] != 0].tobytes() for d, f in zip(table["done"], np.split(found, cuts))]
    return table.select(["pack", "task"]).append_column("reply", pa.array(replies, pa.binary()))


def _remove(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ends, data = np.frombuffer(row["ends"], "<i8"), np.frombuffer(row["data"], np.uint8)
            marks = np.frombuffer(b"".join(a["reply"] for a in row["answers"] or []), _REPLY)
            change = np.zeros(len(data) + 1, np.int32)
            for k in range(_SPREAD):
                hit = marks["start"][(marks["bits"] >> k) & 1 == 1] + k
                np.add.at(change, hit, 1)
                np.add.at(change, hit + WINDOW, -1)
            gone = np.cumsum(change[:-1]) > 0
            out = {k: [] for k in ("doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
            for doc_id, a, b in zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), [0, *ends[:-1].tolist()], ends.tolist()):
                part = gone[a:b]
                out["doc_id"].append(None if doc_id == _NO_ID else doc_id)
                out["n_bytes"].append(b - a)
                out["n_removed"].append(int(part.sum()))
                out["n_spans"].append(int((part[1:] & ~part[:-1]).sum() + part[:1].sum()))
                out["kept"].append(data[a:b][~part].tobytes())
            types = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(out.values(), types)], names=list(out))


def remove_repeated_spans(docs: DataFrame, pack_bytes: int = 3 << 20) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for ``docs(doc_id, text)``.

    ``kept`` holds the bytes that remain, ``n_spans`` counts the removed runs.
    Strings are judged on the input, not on what is left of it.  A null text is
    empty.  Rows that repeat an id do not remove each other's text; rows without
    an id count as later than all others.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = size // pack_bytes + 1
    table = f"packs_{uuid.uuid4().hex}"
    _store_packs(docs, run_folder(spark, "packs"), table, pack_bytes, min(tasks, 100_000))
    packs = spark.table(table)

    def answered(answers: DataFrame) -> DataFrame:
        return packs.join(answers.groupBy("pack").agg(F.collect_list(F.struct("task", "reply")).alias("answers")), "pack", "left")

    reply = "pack long, task long, reply binary"
    names = packs.mapInArrow(_ask_names(tasks), "pack long, task long, names binary")
    shared = answered(names.groupBy("task").applyInArrow(_answer_names, reply))
    asked = "pack long, task long, done binary, starts binary, counts binary, docs binary, data binary"
    stretches = shared.mapInArrow(_ask_stretches(tasks), asked)
    marked = answered(stretches.groupBy("task").applyInArrow(_answer_stretches, reply))
    return marked.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def sha256_of(kept: str = "kept"):
    """The checksum of the remaining bytes, in lower-case hexadecimal digits."""
    return F.sha2(F.col(kept), 256)
