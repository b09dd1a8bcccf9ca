"""Plan checks: Python only where pages are read, filters at the scan, group limits."""

from jobtide.plans import cards, history, messages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_card_parsing_stays_in_the_jvm(spark, sf_small):
    plan = _plan(cards.cards_to_postings(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_message_reports_stay_in_the_jvm(spark, sf_small):
    plan = _plan(messages.address_report(spark, sf_small))
    assert "Python" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def test_board_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(cards.salary_careerviet(spark, sf_small))
    assert "PushedFilters: [IsNotNull(source), EqualTo(source,careerviet)]" in plan


def test_day_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(history.postings_for_day(spark, sf_small))
    assert "EqualTo(query_day,2025-01-15)" in plan


def test_top_ten_is_limited_before_the_shuffle(spark, sf_small):
    plan = _plan(history.top_paid_jobs(spark, sf_small))
    shuffle = plan.index("Exchange hashpartitioning(query_day")
    assert "WindowGroupLimit" in plan[shuffle:]


def test_reports_aggregate_before_the_shuffle(spark, sf_small):
    plan = _plan(messages.source_report(spark, sf_small))
    shuffle = plan.index("Exchange hashpartitioning(source")
    assert "HashAggregate" in plan[shuffle:]
