"""Each job with a DuckDB statement gives the same rows as the statement."""

import pytest

from jobtide.plans import cards, history, messages, snapshots, streams
from tests.compare import assert_same, duck

PAIRS = [
    (cards.fill_missing_fields, cards.FILL_MISSING_FIELDS_SQL),
    (cards.cards_to_postings, cards.CARDS_TO_POSTINGS_SQL),
    (cards.salary_parse_quality, cards.SALARY_PARSE_QUALITY_SQL),
    (cards.salary_topcv, cards.SALARY_TOPCV_SQL),
    (cards.salary_careerlink, cards.SALARY_CAREERLINK_SQL),
    (cards.salary_careerviet, cards.SALARY_CAREERVIET_SQL),
    (cards.salary_itviec, cards.SALARY_ITVIEC_SQL),
    (cards.salary_vietnamworks, cards.SALARY_VIETNAMWORKS_SQL),
    (cards.parse_experience, cards.PARSE_EXPERIENCE_SQL),
    (cards.usd_salary_share, cards.USD_SALARY_SHARE_SQL),
    (messages.postings_stream_scan, messages.POSTINGS_STREAM_SCAN_SQL),
    (messages.explode_locations, messages.EXPLODE_LOCATIONS_SQL),
    (messages.address_report, messages.ADDRESS_REPORT_SQL),
    (messages.source_report, messages.SOURCE_REPORT_SQL),
    (messages.exp_report, messages.EXP_REPORT_SQL),
    (messages.city_board_pivot, messages.CITY_BOARD_PIVOT_SQL),
    (messages.weekly_city_salary_trend, messages.WEEKLY_CITY_SALARY_TREND_SQL),
    (messages.bad_posting_messages, messages.BAD_POSTING_MESSAGES_SQL),
    (messages.duplicate_posting_messages, messages.DUPLICATE_POSTING_MESSAGES_SQL),
    (messages.late_posting_messages, messages.LATE_POSTING_MESSAGES_SQL),
    (history.postings_for_day, history.POSTINGS_FOR_DAY_SQL),
    (history.job_ad_versions, history.JOB_AD_VERSIONS_SQL),
    (history.open_jobs_by_day, history.OPEN_JOBS_BY_DAY_SQL),
    (history.daily_job_count, history.DAILY_JOB_COUNT_SQL),
    (history.top_paid_jobs, history.TOP_PAID_JOBS_SQL),
    (history.dedupe_job_history, history.DEDUPE_JOB_HISTORY_SQL),
    (history.posting_lifetimes, history.POSTING_LIFETIMES_SQL),
    (history.new_postings_per_day, history.NEW_POSTINGS_PER_DAY_SQL),
    (history.top_companies_daily, history.TOP_COMPANIES_DAILY_SQL),
    (history.salary_band_histogram, history.SALARY_BAND_HISTOGRAM_SQL),
    (snapshots.report_stream_scan, snapshots.REPORT_STREAM_SCAN_SQL),
    (snapshots.route_reports, snapshots.ROUTE_REPORTS_SQL),
    (snapshots.latest_report_rows, snapshots.LATEST_REPORT_ROWS_SQL),
    (snapshots.store_report_snapshots, snapshots.STORE_REPORT_SNAPSHOTS_SQL),
    (snapshots.snapshot_day_over_day, snapshots.SNAPSHOT_DAY_OVER_DAY_SQL),
    (snapshots.report_reconciliation, snapshots.REPORT_RECONCILIATION_SQL),
    (streams.stream_dedup_postings, streams.STREAM_DEDUP_POSTINGS_SQL),
    (streams.stream_daily_board_counts, streams.STREAM_DAILY_BOARD_COUNTS_SQL),
    (streams.stream_postings_to_history, streams.STREAM_POSTINGS_TO_HISTORY_SQL),
    (streams.stream_salary_reports, messages.ALL_REPORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_statement(job, sql, folder, spark, request):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
