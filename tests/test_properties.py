"""Properties: parsing never fails a row, and posting JSON round-trips."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobtide.functions.salary import BOARDS, with_salary

SALARY_ALPHABET = "0123456789,.- :$₫/ TrtriệuUSDVNDLươngTrênLên đếnTớiTừ 　\t\n"

salary_text = st.one_of(st.none(), st.text(alphabet=SALARY_ALPHABET, max_size=30), st.text(max_size=15))
board = st.sampled_from(list(BOARDS) + ["other", None])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(board, salary_text), min_size=1, max_size=30))
def test_salary_parsing_never_fails_a_row(spark, rows):
    df = spark.createDataFrame([(i, b, s) for i, (b, s) in enumerate(rows)], "card_id long, source string, salary string")
    out = with_salary(df).select("card_id", "_pay.*").collect()
    assert len(out) == len(rows)
    for r in out:
        if r.parse_error:
            assert r.min_salary is None and r.max_salary is None
        else:
            assert r.min_salary is not None and r.max_salary is not None
            assert r.min_salary >= 0 and r.max_salary >= 0


text_field = st.one_of(st.none(), st.text(alphabet="abcxyz ÀÁÂÃÈÉÊÌÍÒÓÔÕÙÚĂĐĨŨƠƯàáâãèéêìíòóôõùúăđĩũơư\"\\/{}[]:,\n", max_size=20))
number = st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)))
