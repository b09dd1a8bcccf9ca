"""Distinct employers per board and month: estimate against the exact count."""

from jobtide.plans import history
from tests.compare import duck

EXACT_SQL = """
SELECT source, date_trunc('month', query_day)::DATE AS month, count(DISTINCT company) AS companies, count(*) AS postings
FROM job_history WHERE query_day IS NOT NULL AND company IS NOT NULL GROUP BY 1, 2
"""


def test_estimates_within_tolerance(spark, sf_mid, odd_dir):
    for folder in (sf_mid, odd_dir):
        exact = {(r[0], r[1]): (r[2], r[3]) for r in duck(folder).execute(EXACT_SQL).fetchall()}
        got = {(r.source, r.month): (r.companies, r.postings)
               for r in history.distinct_companies_by_board(spark, folder).collect()}
        assert set(got) == set(exact)
        for k, (companies, postings) in exact.items():
            est, rows = got[k]
            assert rows == postings
            assert abs(est - companies) <= max(0.05 * companies, 1 if companies < 20 else 0)
