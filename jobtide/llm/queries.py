"""The operators applied to the stored tables, each over its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.llm import (
    decontamination,
    language_id,
    line_templates,
    main_text,
    mixing,
    packing,
    repeated_spans,
    simhash,
    token_alignment,
    token_files,
    toxicity,
    vector_links,
)
from jobtide.llm.encoding import tokenizer_path
from jobtide.session import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def _fold(folds: int):
    """A row's fold, from the checksum of its id's digits."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of shingles found."""
    docs, items = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return decontamination.contained_items(docs, items)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled rows of four folds in five."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    learned = docs.join(_table(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id").where(_fold(5) != 0)
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(learned))
    return scored.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that earlier ones have."""
    found = repeated_spans.remove_repeated_spans(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", repeated_spans.sha256_of().alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4,096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's number of near-duplicates and the component they form."""
    found = vector_links.link_vectors(_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def token_table_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as one array of token ids and report each document's place as read back."""
    path = os.path.join(run_folder(spark, "token-table"), "blocks")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_table(docs, path, tokenizer_path("byte_bpe_50k.json"), end_id=0)
    return token_files.document_index(token_files.read_token_blocks(spark, path))


def lines_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the boilerplate lines it shares with others."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return line_templates.drop_boilerplate_lines(docs).select("doc_id", "n_removed", "text")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3, radius=3)
    return found.select("doc_id", simhash.hex_digits().alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two folds in three."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.train_language_model(docs.where(_fold(3) != 1))
    found = language_id.identify_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def tokenizer_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document's tokens of a byte-level and a sentencepiece vocabulary correspond."""
    folder = run_folder(spark, "token-alignment")
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return token_alignment.align_tokens(spark, _table(spark, data_dir, "documents"), folder, *files)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, by weights of 3, 1 and 2 in turn."""
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    weight = F.element_at(F.array(*map(F.lit, (3, 1, 2))), (F.col("source_no") % 3 + 1).cast("int"))
    _, found = mixing.mix_sources(_table(spark, data_dir, "documents"), n_words, weight, share=1.5, most=2.0)
    return found.drop("row")
