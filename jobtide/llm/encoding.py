"""Token ids of whole Arrow columns of texts.

A corpus repeats its words far more often than it invents new ones, and the
byte-pair vocabularies used here never join characters across a space that a
visible character follows.  So a column is cut at such spaces, each distinct
word is encoded once per worker process, and the ids of the texts are gathered
from that word table.  The ids equal those of encoding each text whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Words never contain this control character on the joined path, so the id it
# encodes to marks where one word of a joined text ends.
_MARK = "\x01"
# A space next to another white-space character belongs to a run that must be
# encoded in one piece; texts with such runs are encoded whole.
_SPACE = r"[\s\v\p{Z}\x{85}\x{1c}-\x{1f}]"
_RUN = rf" {_SPACE}|{_SPACE} $"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes columns of texts through a table of known words.

    ``max_words`` bounds the table (about 200 bytes a word); a full table
    forgets the words that only one slice of text had.  ``slice_bytes`` bounds
    the text worked on at once.
    """

    def __init__(self, path: str, max_words: int = 600_000, slice_bytes: int = 6 << 20):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._mark = self._whole([" " + _MARK])[0]
        # In some vocabularies a word's first token shows the space before it.
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[n for token, n in vocabulary.items() if token.startswith("Ġ")]] = True
        # In others the last token of each run of letters shows that it ends there.
        self._closes = np.zeros(len(self._opens), bool)
        self._closes[[n for token, n in vocabulary.items() if token.endswith("</w>")]] = True
        self.max_words, self.slice_bytes = max_words, slice_bytes
        self._reset()

    def _reset(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, np.uint32)
        self._ends = np.zeros(1 << 14, np.int64)
        self._uses = np.zeros(1 << 14, np.int32)

    def _forget_rare(self) -> None:
        """Keep the words met in several slices, at most half of the table."""
        n = len(self._known)
        ends = self._ends[:n]
        begins = np.concatenate([[0], ends[:-1]])
        keep = self._uses[:n] > 1
        if keep.sum() > self.max_words // 2:
            keep &= self._uses[:n] > np.median(self._uses[:n][keep])
        words = list(compress(self._known, keep))
        self._ids = self._ids[: ends[-1]][np.repeat(keep, ends - begins)]
        lengths = (ends - begins)[keep]
        self._ends, self._uses = np.cumsum(lengths), self._uses[:n][keep]
        if not words:
            self._reset()
        self._known = dict(zip(words, range(len(words))))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words, encoded as one text, and where each word's end."""
        if self._opens[self._mark[0]]:
            ids = np.asarray(self._whole(["".join(words)])[0], np.uint32)
            ends = np.append(np.flatnonzero(self._opens[ids])[1:], len(ids))
        elif words[0][1:].isalpha() and self._closes.any():
            ids = np.asarray(self._whole(["".join(words)])[0], np.uint32)
            ends = np.flatnonzero(self._closes[ids]) + 1
            if len(ends) != len(words):
                # Lower-casing can split a letter; then each word is encoded alone.
                parts = self._whole(words)
                ids, ends = np.asarray([i for p in parts for i in p], np.uint32), np.cumsum([len(p) for p in parts])
        else:
            ids = np.asarray(self._whole([(" " + _MARK).join(words) + " " + _MARK])[0], np.uint32)
            after = np.flatnonzero(ids == self._mark[-1]) + 1
            skip = len(self._mark)
            keep = np.ones(len(ids), bool)
            for k in range(1, skip + 1):
                keep[after - k] = False
            ids, ends = ids[keep], after - skip * np.arange(1, len(after) + 1)
        if len(ends) != len(words):
            raise ValueError("this vocabulary joins characters across spaces")
        return ids, ends

    def _learn(self, words: list[str]) -> None:
        """Append words (with their leading space, if any) to the table."""
        letters = [w for w in words if w[:1] == " " and w[1:].isalpha()]
        others = [w for w in words if w[:1] == " " and not w[1:].isalpha() and _MARK not in w]
        odd = [w for w in words if w[:1] != " " or _MARK in w]
        parts = [np.asarray(ids, np.uint32) for ids in self._whole(odd)]
        lengths = [len(p) for p in parts]
        for plain in (letters, others):
            for i in range(0, len(plain), 2000):
                ids, ends = self._joined(plain[i : i + 2000])
                parts.append(ids)
                lengths.extend(np.diff(ends, prepend=0).tolist())
        old, used = len(self._known), int(self._ends[len(self._known) - 1]) if self._known else 0
        ends = used + np.cumsum(lengths)
        while len(self._ends) < old + len(words):
            self._ends = np.concatenate([self._ends, np.zeros_like(self._ends)])
        self._uses = np.concatenate([self._uses, np.zeros(len(self._ends) - len(self._uses), np.int32)])
        while len(self._ids) < ends[-1]:
            self._ids = np.concatenate([self._ids, np.zeros_like(self._ids)])
        self._ends[old : old + len(words)] = ends
        self._ids[used : ends[-1]] = np.concatenate(parts)
        self._known.update(zip(odd + letters + others, range(old, old + len(words))))

    def _rows(self, words: list[str]) -> np.ndarray:
        known = self._known
        new = [w for w in dict.fromkeys(words) if w not in known]
        if new:
            self._learn(new)
        rows = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        self._uses[rows] += 1
        return rows

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._known) > self.max_words:
            self._forget_rare()
        runs = pc.match_substring_regex(texts, _RUN)
        cut = pc.split_pattern(pc.if_else(runs, "", texts), " ")
        first = cut.offsets.to_numpy()[:-1] - cut.offsets[0].as_py()
        coded = cut.flatten().dictionary_encode()
        place = coded.indices.to_numpy()
        vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        heads = place[first]
        rows = self._rows([" " + w for w in vocabulary])[place]
        rows[first] = self._rows([vocabulary[i] for i in heads])
        ends = self._ends[rows]
        begins = np.where(rows > 0, self._ends[rows - 1], 0)
        lengths = ends - begins
        upto = np.cumsum(lengths)
        ids = self._ids[np.arange(upto[-1]) + np.repeat(begins - upto + lengths, lengths)]
        bounds = np.concatenate([upto[first] - lengths[first], upto[-1:]])
        whole = np.flatnonzero(runs.to_numpy(zero_copy_only=False))
        if len(whole):
            pieces = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
            for i, found in zip(whole, self._whole(texts.take(pa.array(whole)).to_pylist())):
                pieces[i] = np.asarray(found, np.uint32)
            ids = np.concatenate(pieces).astype(np.uint32)
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in pieces])])
        return ids, bounds

    def encode(self, texts: pa.Array):
        """Yield, in order, the id array of each text; null counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(texts):
            done = sizes[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(sizes, done + self.slice_bytes, "right")))
            some = texts.slice(at, to - at)
            ids, bounds = self._encode_slice(pa.concat_arrays([some]))
            for a, b in zip(bounds, bounds[1:]):
                yield ids[a:b]
            at = to
        pa.default_memory_pool().release_unused()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker process's encoder for a vocabulary file, kept between tasks."""
    return WordEncoder(path)


def release_memory() -> None:
    """Give back what earlier tasks of other operators left in this worker process."""
    word_encoder.cache_clear()
    pa.default_memory_pool().release_unused()
