"""Report semantics on a hand-made posting set, and the digest ranking."""

import datetime as dt

import pytest

from jobtide.operators import history as hops
from jobtide.operators import messages as mops
from jobtide.operators import reports as rops

D16, D17 = dt.date(2025, 4, 16), dt.date(2025, 4, 17)

# Postings made up for the test, already folded; rows 7 and 8 stand for incomplete messages.
POSTINGS = [
    (1, "Backend", "A", "Ha Noi", "topcv", D16, 10.0, 20.0, 2),
    (2, "Data", "B", "Ha Noi, Ho Chi Minh", "topcv", D16, 0.0, 30.0, 2),
    (3, "Tester", "C", "Ho Chi Minh", "itviec", D16, 0.0, 0.0, 0),
    (4, "DevOps", "D", "Ba Ria - Vung Tau", "careerlink", D16, 25.0, 50.0, 0),
    (5, "Manager", "E", "Ha Noi\nDa Nang", "careerviet", D17, 20.0, 40.0, 0),
    (6, "Intern", "F", "Da Nang,", "topcv", D17, 0.0, 0.0, 1),
    (7, "Architect", "G", None, "topcv", D17, 90.0, 99.0, 5),
    (8, "Support", "H", "Not Available", None, D17, 0.0, 8.0, None),
]
SCHEMA = (
    "id long, position string, company string, address string, source string, query_day date, "
    "min_salary double, max_salary double, final_exp int"
)

EXPECTED = {
    ("address", "Ha Noi"): (10, 40, 20, 3),
    ("address", "Ho Chi Minh"): (None, 30, 7.5, 2),
    ("address", "Ba Ria"): (25, 50, 37.5, 1),
    ("address", "Vung Tau"): (25, 50, 37.5, 1),
    ("address", "Da Nang"): (20, 40, 15, 2),
    ("address", ""): (None, 0, 0, 1),
    ("address", "Not Available"): (None, 8, 4, 1),
    ("source", "topcv"): (10, 30, 9, 5),
    ("source", "itviec"): (None, 0, 0, 1),
    ("source", "careerlink"): (25, 50, 37.5, 2),
    ("source", "careerviet"): (20, 40, 30, 2),
    ("source", None): (None, 8, 4, 0),
    ("exp", "0"): (20, 50, 27, 5),
    ("exp", "1"): (None, 0, 0, 2),
    ("exp", "2"): (10, 30, 15, 3),
    ("exp", None): (None, 8, 4, 0),
}


@pytest.fixture(scope="module")
def postings(spark):
    return spark.createDataFrame(POSTINGS, SCHEMA)


def test_three_reports(postings):
    rows = rops.all_reports(mops.explode_locations(postings)).collect()
    got = {(r.report, r.dim): (r.min_salary, r.max_salary, r.avg_salary, r.total_jobs) for r in rows}
    assert got == EXPECTED


def test_pivot_counts_every_fragment(postings):
    rows = {r.address_cleaned: r for r in rops.city_board_pivot(mops.explode_locations(postings)).collect()}
    assert rows["Ha Noi"].topcv == 2 and rows["Ha Noi"].careerviet == 1 and rows["Ha Noi"].total == 3
    assert rows["Not Available"].other == 1


def test_digest_ranks_and_counts(postings):
    jobs = postings.withColumnRenamed("final_exp", "experience")
    digest = {r.query_day: r for r in hops.daily_digest(jobs).collect()}
    assert digest[D16].total_jobs == 4 and digest[D17].total_jobs == 4
    assert [j.position for j in digest[D16].top_jobs] == ["DevOps", "Data", "Backend", "Tester"]
    assert [j.position for j in digest[D17].top_jobs] == ["Architect", "Manager", "Support", "Intern"]
    assert [j.rank for j in digest[D17].top_jobs] == [1, 2, 3, 4]
    assert "2025-04-16" in digest[D16].html and "<td>DevOps</td>" in digest[D16].html


def test_digest_escapes_html(spark):
    rows = [(1, "C++ <Lead> & \"Ops\"", "A&B", "Ha Noi", "topcv", D16, 0.0, 10.0, 1)]
    jobs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("final_exp", "experience")
    html = hops.daily_digest(jobs).first().html
    assert "C++ &lt;Lead&gt; &amp; &quot;Ops&quot;" in html and "A&amp;B" in html


def test_top_paid_limits_each_day_to_ten(spark):
    rows = [(i, f"P{i}", "X", "Ha Noi", "topcv", D16, 0.0, float(i % 7), 0) for i in range(25)]
    jobs = spark.createDataFrame(rows, SCHEMA).withColumnRenamed("final_exp", "experience")
    top = hops.top_paid_jobs(jobs).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.max_salary for r in top][:4] == [6.0, 6.0, 6.0, 5.0]
    assert [r.position for r in top][:3] == ["P13", "P20", "P6"]


def test_explode_keeps_empty_and_repeated_fragments(spark):
    df = spark.createDataFrame([(1, " A | A ,, B-")], "id long, address string")
    parts = [r.address_cleaned for r in mops.explode_locations(df).orderBy("fragment_no").collect()]
    assert parts == ["A", "A", "B", ""]
