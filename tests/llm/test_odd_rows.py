"""Every operator on rows with nulls, empty and very long texts, repeats and foreign columns.

All texts and pages here are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from jobtide.llm import (
    decontamination,
    language_id,
    line_templates,
    main_text,
    packing,
    repeated_spans,
    simhash,
    token_files,
    toxicity,
    vector_links,
)
from jobtide.session import run_folder

# ``score``, ``text_hash``, ``node`` and others clash with names used inside.
SCHEMA = "doc_id long, text string, lang string, score string, node long, removed string, n_removed int, pack long"
LONG = " ".join(f"word{i % 977} and" for i in range(60_000))
ROWS = [
    (1, "a plain text with some words in it", "en", "x", 1, "r", 7, 3),
    (2, None, None, None, None, None, None, None),
    (3, "", "en", None, 1, None, None, None),
    (4, "   \n\t ", "de", None, None, None, None, None),
    (5, LONG, "en", None, 2, None, None, 1),
    (6, LONG, "en", None, 2, None, None, 1),
    (7, "12345 67 !!", None, None, None, None, None, None),
    (8, "ein einfacher Satz mit einigen Wörtern", "de", None, None, None, None, None),
    (8, "ein einfacher Satz mit einigen Wörtern", "de", None, None, None, None, None),
]
IDS = sorted(r[0] for r in ROWS)
LANGUAGES = language_id.fit_language_model(["the word and the text"] * 6 + ["der Satz und das Wort"] * 6, ["en"] * 6 + ["de"] * 6)
TOXICITY = toxicity.fit_toxicity_model(["you idiot go away"] * 3 + [f"idiot number {i}" for i in range(9)], [f"kind text {i}" for i in range(30)])


def _tokenizer(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def _token_index(docs):
    path = run_folder(docs.sparkSession, "token-test")
    token_files.write_token_table(docs, path, _tokenizer("byte_bpe_50k.json"), 0)
    return token_files.document_index(token_files.read_token_blocks(docs.sparkSession, path))


ONE_ROW_A_DOCUMENT = {
    "language": lambda d: language_id.identify_language(d, LANGUAGES),
    "toxicity": lambda d: toxicity.score_toxicity(d, TOXICITY),
    "lines": line_templates.drop_boilerplate_lines,
    "simhash": lambda d: simhash.near_duplicates(d),
    "spans": repeated_spans.remove_repeated_spans,
    "tokens": _token_index,
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.mark.parametrize("name", ONE_ROW_A_DOCUMENT)
def test_keeps_every_row(docs, name):
    found = ONE_ROW_A_DOCUMENT[name](docs)
    assert sorted(r.doc_id for r in found.select("doc_id").collect()) == IDS


@pytest.mark.parametrize("name", ONE_ROW_A_DOCUMENT)
def test_empty_table_gives_empty_result(docs, name):
    assert ONE_ROW_A_DOCUMENT[name](docs.where("doc_id < 0")).count() == 0


def test_packing_covers_every_document_once(docs):
    path = _tokenizer("word_bpe_49k.json")
    layout = packing.pack_documents(docs, path, end_id=2)
    sizes = {(r.doc_id, r.doc_tokens): r.n for r in layout.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()}
    assert sizes[2, 1] == sizes[3, 1] == 1
    assert all(n == tokens * (2 if doc_id == 8 else 1) for (doc_id, tokens), n in sizes.items())
    assert packing.pack_documents(docs.where("doc_id < 0"), path, end_id=2).count() == 0


def test_null_and_letterless_texts_have_no_language(docs):
    found = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify_language(docs, LANGUAGES).collect()}
    assert {i for i, (name, _) in found.items() if name == "und"} == {2, 3, 4, 7}
    assert found[2][1] == 0.0
    assert found[8][0] == "de"


def test_leaks_of_odd_items_and_documents(spark, docs):
    items = spark.createDataFrame(
        [(1, None), (2, ""), (3, "plain text with some words"), (None, "a plain text with some"), (4, "!!")], "item_id long, text string"
    )
    assert [(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, items).collect()] == [(1, 3)]
    assert decontamination.contained_items(docs, items.where("item_id < 0")).count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == len(ROWS) - 1
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns


def test_odd_pages(spark):
    pages = spark.createDataFrame(
        [(1, None, "a"), (2, "", "b"), (3, "<div>", None), (4, "no markup at all", "c"), (5, "<p>" + LONG, "d")],
        "page_id long, html string, text string",
    )
    found = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert found == {1: "", 2: "", 3: "", 4: "no markup at all", 5: LONG}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0, 0.0]), (2, None), (3, [0.0, 0.0, 0.0]), (4, [1.0, nan, 0.0]), (5, [2.0, 0.0, -0.0]),
        (6, [1.0, 0.0]), (7, [1.0, None, 0.0]), (8, [inf, 0.0, 0.0]), (9, [1.0, 0.0, 0.0]), (10, []), (11, [-1.0, 0.0, 0.0]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("label", F.lit(None).cast("int"))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(vectors).collect()}
    linked = {1: (2, 1), 5: (2, 1), 9: (2, 1)}
    assert found == {i: linked.get(i, (0, i)) for i, _ in rows}
    assert vector_links.link_vectors(vectors.where("vec_id < 0")).count() == 0


@pytest.mark.parametrize("clean", [[], ["a kind text", "another one"]])
def test_nothing_is_toxic_without_toxic_examples(docs, clean):
    model = toxicity.fit_toxicity_model([], clean)
    assert all(r.score < 0.1 for r in toxicity.score_toxicity(docs, model).collect())
