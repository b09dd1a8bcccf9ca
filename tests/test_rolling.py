"""Rolling market figures against a plain recount of every span of days."""

import datetime as dt
import math
import os
from bisect import bisect_left, bisect_right

import pytest

from jobtide.operators.rolling import rolling_stats
from jobtide.plans.history import rolling_market_stats
from jobtide.sinks.summaries import add_days, read_summaries
from tests.compare import duck

JOBS = "source string, query_day date, company string, max_salary double"
DAY = dt.date(2024, 3, 1)


def _check(found, rows):
    """``found`` against ``rows`` of (source, query_day, company, max_salary), within the sketches' errors."""
    dated = [r for r in rows if r[1] is not None]
    assert sorted((str(r.source), r.query_day) for r in found) == sorted({(str(r[0]), r[1]) for r in dated})
    by_board = {}
    for row in dated:
        by_board.setdefault(row[0], []).append(row)
    for r in found:
        span = [x for x in by_board[r.source] if 0 <= (r.query_day - x[1]).days < 30]
        pay = sorted(x[3] for x in span if x[3] is not None and 0 < x[3] < math.inf)
        companies = len({x[2] for x in span if x[2] is not None})
        assert (r.postings, r.paid_postings) == (len(span), len(pay))
        assert abs(r.companies - companies) <= (1 if companies < 20 else 0.05 * companies)
        for q, value in ((0.5, r.median_pay), (0.9, r.p90_pay)):
            if not pay:
                assert value is None
                continue
            rank, slack = math.ceil(q * len(pay)), math.ceil(0.01 * len(pay))
            low, high = bisect_left(pay, value) + 1, bisect_right(pay, value)
            assert low <= high and low - slack <= rank <= high + slack


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_history(spark, folder, sf_small):
    data_dir = os.path.join(os.path.dirname(sf_small), folder)
    rows = duck(data_dir).execute("SELECT source, query_day, company, max_salary FROM job_history").fetchall()
    _check(rolling_market_stats(spark, data_dir).collect(), rows)


def test_days_are_added_one_by_one_and_again(spark, tmp_path):
    # Postings made up for the test: a missing board, unusable pay, and a gap of over 30 days.
    rows = [
        (board, DAY + dt.timedelta(days=day), f"c{i % 7}" if i % 5 else None, pay)
        for board in ("topcv", None) for day in (0, 1, 29, 30, 31, 75)
        for i, pay in enumerate([10.0, 20.0, 20.0, 0.0, -1.0, None, math.nan, math.inf, 35.5 + day])
    ]
    jobs, path = spark.createDataFrame(rows, JOBS), str(tmp_path / "summaries")
    assert read_summaries(spark, path).count() == 0
    for day in sorted({r[1] for r in rows}) + [DAY]:
        add_days(spark, path, jobs.where(jobs.query_day == day))
    add_days(spark, path, jobs.limit(0))
    _check(rolling_stats(read_summaries(spark, path)).collect(), rows)


def test_rank_error_of_many_values(spark, tmp_path):
    jobs = spark.range(300_000).selectExpr(
        "'topcv' as source", f"date_add(date'{DAY}', cast(id % 40 as int)) as query_day",
        "concat('c', id % 30011) as company", "cast(1 + pmod(hash(id), 1000003) as double) as max_salary",
    )
    add_days(spark, str(tmp_path / "summaries"), jobs)
    last = rolling_stats(read_summaries(spark, str(tmp_path / "summaries"))).where(f"query_day = date_add(date'{DAY}', 39)")
    newest = last.collect()[0]
    rows = jobs.where(f"query_day >= date_add(date'{DAY}', 10)")
    n, below, companies = rows.selectExpr(
        "count(*)", f"count_if(max_salary <= {newest.median_pay})", "count(distinct company)"
    ).first()
    assert newest.postings == n and abs(below - n / 2) <= 0.01 * n
    assert abs(newest.companies - companies) <= 0.05 * companies
