"""What the trained models learn from: bounded samples and counts over all texts."""

import numpy as np
import pyarrow as pa

from jobtide.llm import language_id
from jobtide.llm.sampling import sampled_ids

LONG = "lorem ipsum " * 120_000
TEXTS = ["", "a", "Ein Wort", "ein wort", "được", LONG, "z", LONG + "q", "end"]


def test_document_frequencies_equal_counting_text_by_text():
    expected = np.zeros(1 << language_id.BUCKET_BITS, np.int64)
    for text in TEXTS:
        expected[language_id._counts(text)[0]] += 1
    assert (language_id.count_documents(pa.array(TEXTS)) == expected).all()


def test_document_frequencies_cover_every_text_with_letters(spark):
    rows = [(i, t) for i, t in enumerate(TEXTS * 3)] + [(99, None), (100, "12 34")]
    n, found = language_id.document_frequencies(spark.createDataFrame(rows, "doc_id long, text string").repartition(5))
    lettered = [t for t in TEXTS * 3 if t]
    assert n == len(lettered)
    assert (found == language_id.count_documents(pa.array(lettered))).all()


def test_samples_are_bounded_per_label_and_take_all_of_a_rare_one(spark):
    rows = [(i, "common") for i in range(5000)] + [(7, "common")] * 3000 + [(i, "rare") for i in range(9000, 9008)]
    labelled = spark.createDataFrame(rows + [(None, "rare"), (1, None)], "doc_id long, kind string")
    ids = sampled_ids(labelled, "kind", 40)
    assert sum(i < 5000 for i in ids) == 40
    assert sorted(i for i in ids if i >= 9000) == list(range(9000, 9008))
    assert len(sampled_ids(labelled, "kind", {"common": 10, "rare": 3})) == 13
    assert sampled_ids(labelled.limit(0), "kind", 5) == []
