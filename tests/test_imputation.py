"""Held-out accuracy of the pay imputation, against the median baseline."""

import statistics

from pyspark.sql import functions as F

from jobtide.operators.imputation import impute_max_salary


def test_beats_median_baseline(spark, sf_mid):
    jobs = spark.read.parquet(f"{sf_mid}/job_history.parquet")
    pred = impute_max_salary(jobs)
    truth = jobs.select("id", "max_salary")
    held = pred.where("held_out").join(truth, "id").collect()
    train = [r.max_salary for r in jobs.where((F.col("max_salary") > 0) & (F.col("id") % 5 != 0)).collect()]
    median = statistics.median(train)
    model = sum(abs(r.predicted_max_salary - r.max_salary) for r in held) / len(held)
    baseline = sum(abs(median - r.max_salary) for r in held) / len(held)
    assert model <= 0.9 * baseline
    targets = jobs.where(F.col("max_salary") == 0).count()
    assert pred.where(~F.col("held_out")).count() == targets
    assert pred.where(F.col("predicted_max_salary") <= 0).count() == 0


def test_levels_are_learned_from_titles(spark):
    import datetime as dt

    # Made-up postings: seniority words set the pay level, other words do not.
    rows = []
    for i in range(300):
        level, pay = [("Senior", 100.0), ("Junior", 20.0), ("", 50.0)][i % 3]
        title = f"{level} {'Java' if i % 2 else 'Python'} Developer".strip()
        rows.append((i + 1, title, "A", "Ha Noi", "topcv", dt.date(2025, 1, 1 + i % 28), 0.0, pay + (i % 5), 0))
    jobs = spark.createDataFrame(
        rows,
        "id long, position string, company string, address string, source string, query_day date, "
        "min_salary double, max_salary double, experience int",
    )
    from jobtide.operators.imputation import salary_by_title_level

    got = {r.level: r for r in salary_by_title_level(jobs).collect()}
    assert set(got) == {"senior", "junior", ""}
    assert got["senior"].p50 > 90 and got["junior"].p50 < 30
    assert sum(r.postings for r in got.values()) == 300
