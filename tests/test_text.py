"""Laws of the text helpers, checked against Python's own string functions."""

import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold, fold_key, strip_whitespace, tokens

VIETNAMESE = "aăâbcdđeêghiklmnoôơpqrstuưvxyàáảãạằắẳẵặầấẩẫậèéẻẽẹềếểễệìíỉĩịòóỏõọồốổỗộờớởỡợùúủũụừứửữựỳýỷỹỵ"
ALPHABET = VIETNAMESE + VIETNAMESE.upper() + " \t\n\u00a0\u2013\u2014-,&|.0123456789"

texts = st.text(alphabet=ALPHABET, max_size=40)


def _eval(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.o for r in df.select("i", fn(F.col("v")).alias("o")).orderBy("i").collect()]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_strip_matches_python(spark, values):
    assert _eval(spark, values, strip_whitespace) == [v.strip() for v in values]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=30), min_size=1, max_size=20))
def test_tokens_match_python_split(spark, values):
    assert _eval(spark, values, tokens) == [v.split() for v in values]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=20))
def test_fold_laws(spark, values):
    once = _eval(spark, values, ascii_fold)
    twice = _eval(spark, once, ascii_fold)
    decomposed = _eval(spark, [unicodedata.normalize("NFD", v) for v in values], ascii_fold)
    assert once == twice
    assert once == decomposed
    assert all(o.isascii() for o in once)


def test_fold_examples(spark):
    values = ["Đà Nẵng – Hồ Chí Minh", "Hà Nội", unicodedata.normalize("NFD", "Hà Nội"), "Ưu tiên", "東京 Tokyo"]
    assert _eval(spark, values, ascii_fold) == [
        "Da Nang - Ho Chi Minh", "Ha Noi", "Ha Noi", "Uu tien", "東京 Tokyo",
    ]
    assert _eval(spark, ["  Kỹ  SƯ Dữ liệu "], fold_key) == ["ky su du lieu"]
