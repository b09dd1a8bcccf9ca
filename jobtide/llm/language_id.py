"""Language identification from character n-grams.

A text's features are its hashed n-grams of one to four UTF-8 bytes, weighted
by inverse document frequency and scaled to sum to one.  A multinomial
logistic regression over them is trained online with follow-the-regularised-
leader, whose elastic-net penalty keeps only the n-grams that tell languages
apart.  A temperature fitted on rows kept from training turns its scores into
probabilities.

The document frequencies count every text.  The weights are fitted on a bounded
sample of labelled rows; prediction reads every text whole, as array operations
over a batch of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from jobtide.llm.encoding import release_memory
from jobtide.llm.sampling import sampled_ids

UNDETERMINED = "und"
BUCKET_BITS = 15
ORDERS = (1, 2, 3, 4)
_PAD = max(ORDERS) - 1
# Texts, and bytes of them, worked on at once.
_ROWS, _CHUNK = 500, 1 << 20
_LETTER = r"\p{L}"


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased UTF-8 bytes of all texts, and where each begins and ends.

    Every text stands between ``_PAD`` spaces, so its n-grams are the same
    whatever text comes before it.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    pad, nothing = (pa.scalar(x, pa.large_string()) for x in (" " * _PAD, ""))
    joined = pa.concat_arrays([pc.binary_join_element_wise(lowered, pad, nothing)])
    bounds = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset : joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    ends = bounds[1:] - bounds[0] + _PAD
    return np.concatenate([np.full(_PAD, 32, np.uint8), data]), np.concatenate([[_PAD], ends])[:-1], ends


def _buckets(data: np.ndarray, order: int) -> np.ndarray:
    """The hash bucket of the n-gram that ends at each byte."""
    code = data.astype(np.uint32)
    for k in range(1, order):
        code[k:] += data[:-k].astype(np.uint32) << np.uint32(8 * k)
    return ((code + np.uint32(order)) * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _parts(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The n-gram buckets of all texts, one order and a bounded part at a time.

    With them go the texts that the part covers and where each begins in it.
    """
    data, begins, ends = _bytes_of(texts)
    for at in range(_PAD, len(data), _CHUNK):
        part = data[at - _PAD : at + _CHUNK]
        i, j = np.searchsorted(ends, at, "right"), np.searchsorted(begins, at + _CHUNK)
        cuts = np.maximum(begins[i:j] - at, 0)
        for order in ORDERS:
            yield slice(i, j), cuts, _buckets(part, order)[_PAD:]


@dataclass
class LanguageModel:
    """Class weights for each n-gram bucket, the inverse document frequency included."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probabilities of the languages for each text, from all of its bytes."""
        return np.concatenate([self._scores(texts.slice(at, _ROWS)) for at in range(0, len(texts), _ROWS)])

    def _scores(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), self.weights.shape[1]))
        for covered, cuts, buckets in _parts(texts):
            sums[covered] += np.add.reduceat(self.weights[buckets], cuts, axis=0)
        logits = sums[:, :-1] / np.maximum(sums[:, -1:], 1e-12) + self.bias
        logits = (logits - logits.max(1, keepdims=True)) / self.temperature
        odds = np.exp(logits)
        return odds / odds.sum(1, keepdims=True)


def count_documents(texts: pa.Array) -> np.ndarray:
    """How many of the texts have an n-gram in each bucket."""
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    for at in range(0, len(texts), _ROWS):
        some = texts.slice(at, _ROWS)
        present = np.zeros((len(some), 1 << BUCKET_BITS), bool)
        for covered, cuts, buckets in _parts(some):
            rows = np.repeat(np.arange(covered.start, covered.stop), np.diff(cuts, append=len(buckets)))
            present[rows, buckets] = True
        total += present.sum(0)
    return total


def document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """The number of texts with letters, and ``count_documents`` over them all."""

    def counts(batches):
        release_memory()
        n, total = 0, np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            n += len(batch)
            total += count_documents(batch.column(0))
        # Bucket -1 stands for the texts themselves.
        buckets = np.arange(-1, len(total), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(buckets), pa.array(np.append(n, total))], names=["bucket", "n"])

    texts = docs.where(F.col("text").rlike(_LETTER)).select("text")
    found = np.zeros((1 << BUCKET_BITS) + 1, np.int64)
    for row in texts.mapInArrow(counts, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        found[row.bucket + 1] = row.n
    return int(found[0]), found[1:]


def _counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    data, _, _ = _bytes_of(pa.array([text]))
    return np.unique(np.concatenate([_buckets(data, n)[_PAD:] for n in ORDERS]), return_counts=True)


def fit_language_model(
    texts: list[str],
    languages: list[str],
    frequencies: tuple[int, np.ndarray] | None = None,
    alpha: float = 1.0,
    l1: float = 1e-3,
    l2: float = 1e-2,
    epochs: int = 4,
) -> LanguageModel:
    """Train on labelled texts; every fifth is kept for the temperature.

    ``frequencies`` are those of the corpus, by default of ``texts`` alone.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 1)), np.zeros(0), 1.0)
    k, size = len(names), 1 << BUCKET_BITS
    rows = [_counts(t) for t in texts]
    n_texts, frequency = frequencies or (len(texts), count_documents(pa.array(texts)))
    idf = np.log((1 + n_texts) / (1 + frequency)) + 0.05
    # Scaled so that weights of order one matter.
    features = [(b, 100 * (c * idf[b]) / (c * idf[b]).sum()) for b, c in rows]
    labels = np.array([names.index(x) for x in languages])

    z, n = np.zeros((size + 1, k)), np.zeros((size + 1, k))

    def weights(at: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(7)
    kept = np.arange(len(rows)) % 5 == 4
    train = np.flatnonzero(~kept)
    for _ in range(epochs):
        for i in order.permutation(train):
            at = np.append(features[i][0], size)
            x = np.append(features[i][1], 1.0)[:, None]
            w = weights(at)
            logits = (w * x).sum(0)
            p = np.exp(logits - logits.max())
            p /= p.sum()
            p[labels[i]] -= 1
            g = x * p
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha
            z[at] += g - step * w
            n[at] += g * g
    final = weights(np.arange(size + 1))
    held = np.flatnonzero(kept) if kept.any() else train
    logits = np.array([(final[features[i][0]] * features[i][1][:, None]).sum(0) + final[size] for i in held])

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        top = scaled.max(1)
        return float((np.log(np.exp(scaled - top[:, None]).sum(1)) + top - scaled[np.arange(len(held)), labels[held]]).mean())

    temperature = min(np.geomspace(1, 16, 41), key=loss)
    table = np.concatenate([100 * final[:size] * idf[:, None], idf[:, None]], axis=1)
    return LanguageModel(names, table.astype(np.float32), final[size], float(temperature))


def train_language_model(labelled: DataFrame, rows_per_language: int = 600) -> LanguageModel:
    """Fit on at most ``rows_per_language`` documents of each language in ``lang``.

    Document frequencies come from all texts of ``labelled``.
    """
    ids = sampled_ids(labelled, "lang", rows_per_language)
    rows = (
        labelled.where(F.col("doc_id").isin(ids) & F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
        .select("doc_id", "lang", "text")
        .distinct()
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.lang, r.text))
    return fit_language_model([r.text for r in rows], [r.lang for r in rows], document_frequencies(labelled))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole ``text``.

    A text that is null or has no letter gets ``und`` and score 0, as does
    every text when the model knows no language.  All columns and rows are
    kept; columns already named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        release_memory()
        known = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            letters = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False)
            if known.languages and len(texts):
                p = known.scores(texts)
                names = pa.array(known.languages).take(pa.array(p.argmax(1)))
                found = pc.if_else(letters, names, UNDETERMINED), pc.if_else(letters, pa.array(p.max(1)), 0.0)
            else:
                found = pa.array([UNDETERMINED] * len(texts), pa.string()), pa.array([0.0] * len(texts), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, "lang_pred", "score"])

    kept = docs.drop("lang_pred", "score")
    added = [StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    return kept.mapInArrow(rows, StructType([*kept.schema, *added]))
