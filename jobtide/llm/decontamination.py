"""Finding benchmark items inside documents, by MinHash containment search.

An item is short and a document may be very long, so their similarity says
nothing; what counts is the share of the item's word shingles that the document
contains.  Items are partitioned by size, and an item's sketch is the few
smallest of its shingle hashes: one more than the number of shingles that an
item of that size may miss.  A document that contains enough of the item must
hold at least one of them, so looking the sketches' hashes up among a document's
shingles finds every candidate.  Candidates are then verified shingle by
shingle.

Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.expressions import once
from jobtide.operators.buckets import small

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(text: str, make: Callable[[Column, Column], Column]) -> Column:
    """``make(words, i)`` for each shingle start i; a shorter text is one shingle."""

    def over(words: Column) -> Column:
        last = F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.least(F.size(words), F.lit(1)))
        starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: make(words, i))

    return once(_words(text), over)


def _hashed(text: str) -> Column:
    """Hashes of all shingles, from the hashes of their words."""

    def over(codes: Column) -> Column:
        last = F.greatest(F.size(codes) - (SHINGLE_WORDS - 1), F.least(F.size(codes), F.lit(1)))
        starts = F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(SHINGLE_WORDS)]))

    return once(F.transform(_words(text), lambda w: F.xxhash64(w)), over)


def contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``(doc_id, item_id, n_shingles, n_found, containment)`` of contaminated documents.

    ``docs(doc_id, text)``, ``items(item_id, text)``; other columns are ignored.
    A shingle is five words, lower-cased, without punctuation; repeats within an
    item count once.  An item of fewer words is one shingle and is found only in
    a document of exactly these words; an item without words is never found.
    Rows that repeat a ``doc_id`` count as one document, and rows without an id
    are not reported.
    """
    parts = (
        items.where("item_id is not null")
        .select("item_id", F.explode(_hashed("text")).alias("shingle"))
        .distinct()
    )
    sized = parts.groupBy("item_id").agg(F.array_sort(F.collect_set("shingle")).alias("shingles"))
    # Items of 2^k to 2^(k+1)-1 shingles form a partition with one sketch size.
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1
    sketch = F.floor(largest * (1 - containment) + 1e-9).cast("int") + 1
    sized = sized.withColumn("sketch", F.slice("shingles", 1, sketch)).checkpoint()
    lookup = sized.select("item_id", F.explode("sketch").alias("shingle")).checkpoint()

    known = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    candidates = (
        known.select("doc_id", F.explode(_hashed("text")).alias("shingle"))
        .join(small(lookup), "shingle")
        .select("doc_id", "item_id")
        .distinct()
        .checkpoint()
    )

    def words(all_words: Column, i: Column) -> Column:
        return F.array_join(F.slice(all_words, i + 1, SHINGLE_WORDS), " ")

    asked = candidates.select("doc_id").distinct().checkpoint()
    inside = known.join(small(asked), "doc_id", "left_semi").select("doc_id", F.explode(_shingles("text", words)).alias("words"))
    wanted = items.where("item_id is not null").select("item_id", F.explode(_shingles("text", words)).alias("words")).distinct().checkpoint()
    found = inside.join(small(wanted), "words").groupBy("doc_id", "item_id").agg(F.count_distinct("words").alias("n_found"))
    sizes = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_shingles"))
    return (
        found.join(candidates, ["doc_id", "item_id"], "left_semi")
        .join(sizes, "item_id")
        .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
        .where(F.col("containment") >= containment)
        .select("doc_id", "item_id", "n_shingles", "n_found", "containment")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain an item; rows without id stay."""
    found = contained_items(docs, items, containment).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
