"""Removing boilerplate lines by log-template parsing.

Lines that repeat with small changes, such as notices with a date or a name in
them, share a template.  A tree of fixed depth finds it: a line goes down by its
number of tokens, then by its leading tokens, numbers masked.  The lines of a
leaf are generalised: at every position the leaf's usual token stands for the
template, and lines that agree with it at most positions belong to it.  The others
form further templates by those of their tokens that recur at their places.  Very
short lines are too alike for that and must recur as they are.

A template is boilerplate when documents of different content carry it.  Copies
of one document repeat all of its lines too, but they look alike as a whole;
their lines are content, and finding copies is another operator's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.llm.expressions import once
from jobtide.operators.buckets import small

#: Leading tokens that choose a leaf.
DEPTH = 3
#: Shorter lines have no template but themselves.
MIN_TOKENS = 4
#: Documents of different content that make a recurring template boilerplate.
MIN_DOCS = 8
#: Their least share of all documents with the template.  Slightly changed
#: copies of one document look different now and then; this tells them apart.
VARIETY = 0.2
#: Or their least share of the different texts with it, where exact copies and
#: repeats within a text count once.  Changed copies are a larger part of these.
TEXT_VARIETY = 0.8
#: Share of positions at which a line agrees with its leaf's template.
SIMILARITY = 0.7

_KEY = ["doc_id", "text_hash"]


def _masked(line: Column) -> Column:
    return F.regexp_replace(F.trim(line), "[0-9]+", "0")


def _leaf(words: Column, line: Column) -> Column:
    exact = F.trim(line)
    return F.when(F.size(words) >= MIN_TOKENS, F.xxhash64(F.size(words), F.slice(words, 1, DEPTH))).when(exact != "", F.xxhash64(exact))


def _parsed(docs: DataFrame) -> DataFrame:
    """One row for each line that reaches a leaf; equal rows of ``docs`` once."""

    def parse(masked: Column, line: Column) -> Column:
        leaf = once(F.split(masked, " "), lambda words: _leaf(words, line))
        return F.struct(leaf.alias("leaf"), F.xxhash64(masked).alias("line"))

    lines = F.transform(F.split("text", "\n"), lambda line: once(_masked(line), lambda masked: parse(masked, line)))
    # How a document looks as a whole: two of its leaves, chosen by their hashes.
    leaves = F.col("lines.leaf")
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(F.array(lines)).alias("lines"))
        .select(*_KEY, F.xxhash64(F.array_min(leaves), F.array_max(leaves)).alias("look"), F.posexplode("lines"))
        .select(*_KEY, "look", F.col("pos").alias("line_no"), "col.leaf", "col.line")
        .where("leaf is not null")
    )


def _recurring(lines: DataFrame, template: str, variety: float) -> DataFrame:
    """Templates that documents of at least ``MIN_DOCS`` different looks carry."""
    by_text = lines.groupBy(template, "look", "text_hash").agg(F.count(F.lit(1)).alias("n"))
    by_look = by_text.groupBy(template, "look").agg(F.count(F.lit(1)).alias("texts"), F.sum("n").alias("n"))
    counts = by_look.groupBy(template).agg(F.count(F.lit(1)).alias("looks"), F.sum("texts").alias("texts"), F.sum("n").alias("n"))
    varied = (F.col("looks") >= variety * F.col("n")) | (F.col("looks") >= TEXT_VARIETY * F.col("texts"))
    return counts.where((F.col("looks") >= MIN_DOCS) & varied).select(template)


def _templates(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(leaf, line, template)`` for the distinct lines of some leaves."""
    texts = (
        docs.select(F.explode(F.split("text", "\n")).alias("raw"))
        .select("raw", _masked(F.col("raw")).alias("masked"))
        .select("masked", once(F.split("masked", " "), lambda words: _leaf(words, F.col("raw"))).alias("leaf"))
        .join(small(leaves), "leaf")
        .groupBy("leaf", "masked")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("leaf", "n", F.xxhash64("masked").alias("line"), F.posexplode(F.split("masked", " ")).alias("pos", "token"))
        .checkpoint()
    )
    tokens = texts.groupBy("leaf", "pos", "token").agg(F.sum("n").alias("n")).checkpoint()
    usual = tokens.groupBy("leaf", "pos").agg(F.max_by("token", F.struct("n", "token")).alias("usual"))
    known = tokens.join(usual, ["leaf", "pos"]).select(
        "leaf", "pos", "token", (F.col("token") == F.col("usual")).alias("is_usual"), (F.col("n") >= MIN_DOCS).alias("recurs")
    )
    # A further template: the recurring tokens with their places.
    mark = F.when(F.col("recurs"), F.xxhash64("pos", "token"))
    alike = texts.join(small(known.checkpoint()), ["leaf", "pos", "token"]).groupBy("leaf", "line").agg(
        F.avg(F.col("is_usual").cast("int")).alias("share"), F.bit_xor(mark).alias("marks")
    )
    template = F.when(F.col("share") >= SIMILARITY, F.col("leaf")).otherwise(F.xxhash64("leaf", "marks"))
    return alike.select("leaf", "line", template.alias("template"))


def drop_boilerplate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without boilerplate lines, and ``n_removed``, how many went.

    Needs ``doc_id`` and ``text``.  All rows stay, with all columns; a text may
    become empty.  A null text stays null.  A line that is kept keeps its exact
    characters.  Rows equal in id and text count as one document and are treated
    alike.  An existing ``n_removed`` column is replaced.
    """
    docs = docs.drop("n_removed")
    lines = _parsed(docs).distinct().checkpoint()
    templates = _templates(docs, _recurring(lines, "leaf", 0).checkpoint()).checkpoint()
    placed = lines.join(templates, ["leaf", "line"]).checkpoint()
    removed = (
        placed.join(_recurring(placed, "template", VARIETY), "template")
        .groupBy(*_KEY)
        .agg(F.collect_set("line_no").alias("lines"))
        .select(*(F.col(c).alias(f"__cut_{c}") for c in [*_KEY, "lines"]))
    )
    gone = F.col("__cut_lines")
    kept = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i))
    same = F.col("doc_id").eqNullSafe(F.col("__cut_doc_id")) & (F.xxhash64("text") == F.col("__cut_text_hash"))
    return (
        docs.join(removed, same, "left")
        .withColumn("text", F.when(gone.isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .withColumn("n_removed", F.when(gone.isNull(), 0).otherwise(F.size(gone)))
        .drop(*removed.columns)
    )
