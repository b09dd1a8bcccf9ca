"""How the tokens of two tokenizers correspond, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte,
a group ends, and all tokens of a group's two sides are linked.  How many
documents link a pair of ids tells which translation of an id is usual.

Counting works outside memory.  A slice of the corpus gives sorted records (pair,
document, links), cut by the leading bits of the first side's id into compressed
runs.  Counts of single runs are merged by a heap, so only their sums are
shuffled.  The sums of one range of ids, in order of the first side, then meet the
range's runs again: neighbours give each id's highest count, and every record adds
its share to its document.  A range is read run by run, wherever the runs lie, so
an id that every document has is no larger piece of work than others.
"""

from __future__ import annotations

import hashlib
import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm.encoding import release_memory
from jobtide.operators.buckets import compare_tiles

#: Ids of the first side that share all but their last bits share a run.
RANGE_BITS = 12
#: Runs that a task holds at once.
RUNS_AT_ONCE = 32

# Neither tokenizer joins characters across a single space between visible ones.
# Texts with other spaces are encoded in one piece.
_SPACE = r"[\s\v\p{Z}\x{85}\x{1c}-\x{1f}]"
_OTHER_SPACES = rf"^ | $| {_SPACE}|{_SPACE} $"

_DOC = "doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, groups_sha256: string"
_RUN = "ids: int, pairs: binary, n_docs: binary, docs: binary, links: binary"
_SLICES = f"slice long, docs array<struct<{_DOC}>>, runs array<struct<{_RUN}>>"


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write a byte as one letter: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _id_bits(path: str) -> int:
    """Bits that hold any id of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    return (SentencePieceProcessor(model_file=path).vocab_size() - 1).bit_length()


def _flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter((i for ids in lists for i in ids), np.int64, sum(map(len, lists)))


def _upto(counts: np.ndarray) -> np.ndarray:
    """The counts' running total, from 0."""
    return np.concatenate([[0], np.cumsum(counts)])


def _spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of many spans, one span after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - _upto(lengths)[:-1], lengths)


def _packed(values: np.ndarray, kind: str) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.astype(kind).tobytes())


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


class PairedEncoder:
    """Encodes texts with both tokenizers, through a table of the words met before."""

    def __init__(self, path_a: str, path_b: str, max_words: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a, self._b = Tokenizer.from_file(path_a), SentencePieceProcessor(model_file=path_b)
        self._a.encode_special_tokens = True
        letters, b = _byte_of_letter(), self._b
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        pieces = [b.id_to_piece(i) for i in range(b.vocab_size())]
        self._bytes_b = [
            bytes([int(p[1:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self._sizes_a, self._sizes_b = (np.array([len(x) for x in t]) for t in (self._bytes_a, self._bytes_b))
        self._digits = pa.array([str(i) for i in range(max(len(self._bytes_a), len(pieces)))])
        self.bits_b = (len(pieces) - 1).bit_length()
        self.max_words = max_words
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        # For each word: tokens of both sides, groups and links; the linked pairs; its groups as text.
        self._counts, self._pairs, self._groups = np.zeros((0, 4), np.int64), np.zeros(0, np.int64), pa.array([], pa.large_string())

    def _tokens(self, words: list[str]) -> tuple[list, list]:
        """Ids of both sides; none for a word whose bytes a side does not give back."""
        a = [e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        b = self._b.encode(words, num_threads=1)
        for i, word in enumerate(words):
            text = b" " + word.encode()
            if not word or b"".join([self._bytes_b[t] for t in b[i]]) != text or b"".join([self._bytes_a[t] for t in a[i]]) != text:
                a[i] = b[i] = []
        return a, b

    def _texts_of(self, ids: np.ndarray, n: np.ndarray) -> pa.Array:
        """Comma-separated ids of each group of ``n`` successive ones."""
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(_upto(n), pa.int32()), self._digits.take(pa.array(ids))), ",")

    def _learn(self, words: list[str]) -> None:
        lists_a, lists_b = self._tokens(words)
        a, b = _flat(lists_a), _flat(lists_b)
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        ends = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(ends, ends_a), np.searchsorted(ends, ends_b)
        n_a, n_b = np.bincount(group_a, minlength=len(ends)), np.bincount(group_b, minlength=len(ends))
        partners = n_b[group_a]
        pairs = (np.repeat(a, partners) << self.bits_b) | b[_spans(_upto(n_b)[group_a], partners)]

        of_a, of_b = (_upto([len(x) for x in lists]) for lists in (lists_a, lists_b))
        last = _upto(n_a)
        first_group = np.searchsorted(last, of_a)
        links = np.diff(_upto(n_a * n_b)[first_group])
        self._counts = np.concatenate([self._counts, np.column_stack([np.diff(of_a), np.diff(of_b), np.diff(first_group), links])])
        self._pairs = np.concatenate([self._pairs, pairs])
        both = pc.binary_join_element_wise(self._texts_of(a, n_a), self._texts_of(b, n_b), "|")
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(first_group, pa.int32()), both), ";")
        self._groups = pa.concat_arrays([self._groups, pc.binary_join_element_wise(texts, "", ";").cast(pa.large_string())])
        self._rows.update(zip(words, range(len(self._rows), len(self._rows) + len(words))))

    def align(self, texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Counts of each text, digests of its groups, and all its links as (text, pair)."""
        if len(self._rows) > self.max_words:
            self._forget()
        whole = pc.match_substring_regex(texts, _OTHER_SPACES)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        starts = cut.offsets.to_numpy().astype(np.int64)
        words = cut.flatten()
        if pc.any(whole).as_py():
            in_one = np.zeros(len(words), bool)
            in_one[starts[:-1][whole.to_numpy(zero_copy_only=False)]] = True
            words = pc.replace_with_mask(words, pa.array(in_one), texts.filter(whole))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self._rows]
        if new:
            self._learn(new)
        rows = np.fromiter(map(self._rows.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        text = np.repeat(np.arange(len(texts)), np.diff(starts))
        lost = np.bincount(text[self._counts[rows, 0] == 0], minlength=len(texts)) > 0
        kept = ~lost[text]
        rows, text = rows[kept], text[kept]

        bounds = _upto(np.bincount(text, minlength=len(texts)))
        totals = np.stack([np.diff(_upto(self._counts[rows, k])[bounds]) for k in range(4)], axis=1)
        # The words' groups lie one after the other, each word's with a semicolon at its end.
        _, places, letters = self._groups.take(pa.array(rows)).buffers()
        upto = np.frombuffer(places, np.int64)[bounds] if len(rows) else bounds
        letters = memoryview(letters or b"")
        digests = [hashlib.sha256(letters[i : j - 1]).hexdigest() if j > i else "" for i, j in zip(upto, upto[1:])]
        n_links = self._counts[rows, 3]
        pairs = self._pairs[_spans(_upto(self._counts[:, 3])[rows], n_links)]
        return totals, digests, np.repeat(text, n_links), pairs


@lru_cache(maxsize=1)
def _encoder(path_a: str, path_b: str) -> PairedEncoder:
    release_memory()
    return PairedEncoder(path_a, path_b)


def _runs(text: np.ndarray, pairs: np.ndarray, bits_b: int) -> list[dict]:
    """The links of a slice, sorted by pair and text, as one run for each range of ids."""
    bits = max(int(text[-1]).bit_length(), 1) if len(text) else 1
    keys = (pairs << bits) | text
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    links = np.diff(first, append=len(keys))
    pairs, docs = keys[first] >> bits, keys[first] & ((1 << bits) - 1)
    ids = pairs >> (bits_b + RANGE_BITS)
    cuts = np.append(np.flatnonzero(np.diff(ids, prepend=-1)), len(ids))
    runs = []
    for i, j in zip(cuts, cuts[1:]):
        heads = np.flatnonzero(np.diff(pairs[i:j], prepend=-1))
        runs.append(
            {
                "ids": int(ids[i]),
                "pairs": _packed(pairs[i:j][heads], "i8"),
                "n_docs": _packed(np.diff(heads, append=j - i), "i4"),
                "docs": _packed(docs[i:j], "i4"),
                "links": _packed(links[i:j], "i4"),
            }
        )
    return runs


def _store_slices(docs: DataFrame, folder: str, path_a: str, path_b: str, slice_bytes: int) -> DataFrame:
    """Encode all texts; keep their counts and the runs of their links."""

    def encode(batches):
        encoder, number = _encoder(path_a, path_b), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            sizes, at = _upto(pc.binary_length(texts).to_numpy(zero_copy_only=False)), 0
            while at < len(texts):
                to = max(at + 1, int(np.searchsorted(sizes, sizes[at] + slice_bytes, "right")) - 1)
                totals, digests, text, pairs = encoder.align(pa.concat_arrays([texts.slice(at, to - at)]).cast(pa.string()))
                names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
                found = pa.StructArray.from_arrays([batch.column(0).slice(at, to - at), *map(pa.array, totals.T), pa.array(digests)], names)
                runs = pa.array([_runs(text, pairs, encoder.bits_b)], pa.list_(_run_type()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(found)], pa.int32()), found), runs],
                    names=["slice", "docs", "runs"],
                )
                number, at = number + 1, to
            pa.default_memory_pool().release_unused()

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _SLICES).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _run_type() -> pa.DataType:
    return pa.struct([("ids", pa.int32()), *[(name, pa.binary()) for name in ("pairs", "n_docs", "docs", "links")]])


def _merge_counts(batches):
    """Documents of each pair in a task's runs, by a heap over the runs of each range."""
    ranges: dict[int, list] = {}
    for batch in batches:
        for ids, pairs, n_docs in zip(*(c.to_pylist() for c in batch.columns)):
            ranges.setdefault(ids, []).append((pairs, n_docs))
    for ids, runs in sorted(ranges.items()):
        heads = (zip(_unpacked(p, "i8").tolist(), _unpacked(n, "i4").tolist()) for p, n in runs)
        pairs, totals = [], []
        for pair, n in heapq.merge(*heads):
            if pairs and pairs[-1] == pair:
                totals[-1] += n
            else:
                pairs.append(pair)
                totals.append(n)
        yield pa.RecordBatch.from_arrays(
            [pa.array([ids] * len(pairs), pa.int32()), pa.array(pairs, pa.int64()), pa.array(totals, pa.int64())],
            names=["ids", "pair", "n"],
        )


def pair_counts(slices: DataFrame) -> DataFrame:
    """``(ids, pair, n)``: how many documents link each pair of ids."""
    runs = slices.select(F.explode("runs").alias("r")).select("r.ids", "r.pairs", "r.n_docs")
    merged = runs.mapInArrow(_merge_counts, "ids int, pair long, n long")
    return merged.groupBy("ids", "pair").agg(F.sum("n").alias("n"))


def _credit(bits_b: int):
    """For rows (slice, run, sorted counts): what the run's links add to each document."""

    def credit(batches):
        for batch in batches:
            counts = batch.column("counts")
            for k in range(batch.num_rows):
                number = batch.column("slice")[k].as_py()
                pairs, n_docs, docs, links = (
                    _unpacked(batch.column(name)[k].as_py(), kind)
                    for name, kind in (("pairs", "i8"), ("n_docs", "i4"), ("docs", "i4"), ("links", "i4"))
                )
                known, n = (counts[k].values.field(f).to_numpy() for f in (0, 1))
                first = np.flatnonzero(np.diff(known >> bits_b, prepend=-1))
                highest = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=len(n)))
                at = np.repeat(np.searchsorted(known, pairs), n_docs)
                sums, best = np.zeros((2, docs.max() + 1), np.int64)
                np.add.at(sums, docs, links * n[at])
                np.add.at(best, docs, links * (n[at] == highest[at]))
                place = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(place), number)), *map(pa.array, (place, best[place], sums[place]))],
                    names=["slice", "place", "n_best", "count_sum"],
                )

    return credit


def align_tokens(
    spark: SparkSession, docs: DataFrame, folder: str, byte_level: str, pieces: str, slice_bytes: int = 6 << 20
) -> DataFrame:
    """How each document's tokens of two tokenizers correspond.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``byte_level``
    is a byte-level vocabulary of the tokenizers library, given a space and the
    text; ``pieces`` is a sentencepiece model, which adds that space itself.
    ``folder`` is a new shared folder for the runs.

    One row for each row of ``docs``: tokens of both sides, groups, links, links to
    the id's most usual partners (``n_best``), the sum of the links' counts, and the
    SHA-256 digest of the groups.  A text that is null or empty, or that either side
    does not give back byte by byte, has no tokens: zeros and an empty digest.
    """
    slices = _store_slices(docs, folder, byte_level, pieces, slice_bytes)
    # At most one row for each pair of ids that the two vocabularies allow.
    counts = pair_counts(slices).groupBy("ids").agg(F.sort_array(F.collect_list(F.struct("pair", "n"))).alias("counts"))
    runs = slices.select("slice", F.explode("runs").alias("r")).select("slice", "r.*").join(counts.checkpoint(), "ids")
    shares = compare_tiles(runs, _credit(_id_bits(pieces)), "slice long, place long, n_best long, count_sum long", RUNS_AT_ONCE)
    totals = shares.groupBy("slice", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    found = slices.select("slice", F.posexplode("docs").alias("place", "d")).select("slice", F.col("place").cast("long"), "d.*")
    order = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return found.join(totals, ["slice", "place"], "left").na.fill(0, ["n_best", "count_sum"]).select(*order)
