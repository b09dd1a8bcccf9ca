"""Approximate percentiles per city against exact ranks computed from the same fragments."""

import math

from jobtide.plans import messages
from tests.compare import duck

MIDPOINTS_SQL = """
SELECT address_cleaned,
       list(CASE WHEN min_salary > 0 THEN (min_salary + max_salary) / 2 ELSE max_salary / 2 END
            ORDER BY CASE WHEN min_salary > 0 THEN (min_salary + max_salary) / 2 ELSE max_salary / 2 END) AS mids
FROM ({exploded}) WHERE max_salary > 0 GROUP BY 1
"""


def test_percentiles_within_one_percent_of_rank(spark, sf_mid):
    exploded = messages.EXPLODE_LOCATIONS_SQL.replace(
        'SELECT "partition", "offset", fragment_no, address_cleaned FROM', "SELECT * FROM"
    )
    exact = dict(duck(sf_mid).execute(MIDPOINTS_SQL.format(exploded=exploded)).fetchall())
    got = {r.address_cleaned: r for r in messages.salary_percentiles_by_city(spark, sf_mid).collect()}
    assert set(got) == set(exact)
    for city, mids in exact.items():
        n, row = len(mids), got[city]
        assert row.n == n
        tol = math.ceil(0.01 * n)
        values = (row.p25, row.p50, row.p75, row.p90)
        assert list(values) == sorted(values)
        for q, value in zip((0.25, 0.5, 0.75, 0.9), values):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, m in enumerate(mids) if m == value]
            assert ranks and min(abs(r - target) for r in ranks) <= tol, (city, q)
