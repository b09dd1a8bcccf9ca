"""Golden cases for the five boards' salary grammars and the experience rule."""

import pytest
from pyspark.sql import functions as F

from jobtide.functions import salary as sal

NULL = None

# Salary texts made up for the test in each board's phrasing: (board, salary text, min, max);
# NULL bounds mean the text cannot be read.
CASES = [
    ("topcv", "Thoả thuận", 0, 0),
    ("topcv", None, 0, 0),
    ("topcv", "Tới 30 triệu", 0, 30),
    ("topcv", "Tới 150 triệu", 0, 150),
    ("topcv", "Tới 2,000 USD", 0, 50),
    ("topcv", "Tới 4,000 USD", 0, 100),
    ("topcv", "Tới 5,000 USD", 0, 10),
    ("topcv", "Tới 60,000 USD", 0, 125),
    ("topcv", "10 - 20 triệu", 10, 20),
    ("topcv", "7.5 - 10 triệu", 7.5, 10),
    ("topcv", "1,000 - 6,000 USD", 25, 150),
    ("topcv", "Từ 15 triệu", 0, 0),
    ("topcv", "10-15 triệu", NULL, NULL),
    ("topcv", "10 triệu - 15 triệu", NULL, NULL),
    ("topcv", "  Tới 30 triệu　", 0, 30),
    ("topcv", "\tTới 30 triệu\n", 0, 30),
    ("topcv", "", 0, 0),
    ("careerlink", "Thương lượng", 0, 0),
    ("careerlink", "15 triệu", 0, 15),
    ("careerlink", "Trên 20 triệu", 0, 20),
    ("careerlink", "Trên 1,000 USD", 0, 0),
    ("careerlink", "Lên đến 20 triệu", NULL, NULL),
    ("careerlink", "10 triệu - 15 triệu", 10, 15),
    ("careerlink", "800 USD - 1,200 USD", 20, 30),
    ("careerlink", "10-15 triệu", NULL, NULL),
    ("careerviet", "Lương: Cạnh tranh", 0, 0),
    ("careerviet", "Lương: Trên 25 Tr VND", 0, 25),
    ("careerviet", "Lương: Trên 6,000 USD", 0, 12),
    ("careerviet", "Lương: Lên đến 40 Tr VND", 0, 40),
    ("careerviet", "Lương: Lên đến 3,000 USD", 0, 75),
    ("careerviet", "Lương: 12 Tr - 18 Tr VND", 12, 18),
    ("careerviet", "Lương: 7,5 Tr - 10 Tr VND", 75, 10),
    ("careerviet", "Lương: 500 - 1,500 USD", 12.5, 37.5),
    ("careerviet", "Lương: 500 USD - 900 USD", NULL, NULL),
    ("careerviet", "Lương: 10 - 15 triệu", 0, 0),
    ("careerviet", None, 0, 0),
    ("careerviet", "Trên 25 Tr VND", NULL, NULL),
    ("itviec", "1,000 - 2,000 USD", 0, 0),
    ("itviec", "Sign in to view salary", 0, 0),
    ("itviec", None, 0, 0),
    ("vietnamworks", "Tới 35 triệu", 0, 35),
    ("vietnamworks", "600 - 1,000 USD", 15, 25),
    ("vietnamworks", "Từ $ 500 /tháng", 0, 0),
    ("vietnamworks", "Tới $ 2,000 /tháng", NULL, NULL),
    ("vietnamworks", "15tr-25tr ₫/tháng", NULL, NULL),
    ("vietnamworks", "$ 500-900 /tháng", NULL, NULL),
    ("elsewhere", "10 - 20 triệu", 0, 0),
]

PARSERS = {
    "topcv": sal.salary_topcv,
    "careerlink": sal.salary_careerlink,
    "careerviet": sal.salary_careerviet,
    "itviec": sal.salary_itviec,
    "vietnamworks": sal.salary_vietnamworks,
}


@pytest.fixture(scope="module")
def cards(spark):
    rows = [(i, b, s) for i, (b, s, _, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "card_id long, source string, salary string")


def _check(got):
    for i, (board, text, lo, hi) in enumerate(CASES):
        row = got[i]
        assert (row[0], row[1]) == (lo, hi), (board, text, row)
        assert row[2] == (lo is None), (board, text, row)


def test_board_parsers(cards):
    rows = {}
    for board, parser in PARSERS.items():
        part = cards.where(F.col("source") == board).select("card_id", parser(F.col("salary")).alias("p"))
        for r in part.collect():
            rows[r.card_id] = (r.p.min_salary, r.p.max_salary, r.p.parse_error)
    rows.update({i: (0.0, 0.0, False) for i, c in enumerate(CASES) if c[0] not in PARSERS})
    _check(rows)


def test_dispatch_in_one_pass(cards):
    staged = sal.with_salary(cards).select("card_id", "_pay.*").collect()
    _check({r.card_id: (r.min_salary, r.max_salary, r.parse_error) for r in staged})


EXPERIENCE = [
    ("Không yêu cầu", 0),
    (None, 0),
    ("2 năm", 2),
    ("Dưới 1 năm", 1),
    ("Trên 5 năm", 5),
    ("1 - 3 năm", 3),
    ("1.5 năm", NULL),
    ("năm", NULL),
    ("\n\t2 năm\n", 2),
    ("Not specified", 0),
]


def test_experience(spark):
    df = spark.createDataFrame(list(enumerate(e for e, _ in EXPERIENCE)), "i int, exp string")
    got = {r.i: (r.e.final_exp, r.e.parse_error) for r in df.select("i", sal.parse_experience(F.col("exp")).alias("e")).collect()}
    for i, (text, years) in enumerate(EXPERIENCE):
        assert got[i] == (years, years is None), (text, got[i])
