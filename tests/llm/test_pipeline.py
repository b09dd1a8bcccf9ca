"""The pipeline's stages on small made-up documents with odd rows."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def data(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    item = "the benchmark asks which river runs through the old town near the sea"
    texts = {i: f"document {i} tells about the subject number {i * 37} and little else of {i * i}" for i in range(30)}
    texts |= {40: texts[3], 41: texts[3], 50: f"before {item} after", 60: None, 61: "", 62: "123 456", 63: None}
    rows = [(i, t, "en", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_whole_run_keeps_clean_documents_once(spark, data):
    packed = corpus_pipeline.run(spark, data)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(range(30))


def test_documents_without_labels_stay(spark):
    # Documents made up for the test.
    rows = [(1, "a text in some language", None, None, 23), (2, "123 456", None, None, 7), (3, None, None, None, 0), (4, "Đà", None, None, 2)]
    found = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in found.collect()} == {1, 4}


def test_stages_keep_the_columns_and_take_empty_tables(spark, data):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, empty, data)
        assert found.columns == empty.columns
        assert found.count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, empty, data).count() == 0
