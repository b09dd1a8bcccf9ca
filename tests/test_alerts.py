"""Open jobs matched with saved searches (all rows made up for the test)."""

from jobtide.operators.alerts import best_matches

JOBS = "source string, job_id string, position string, company string, address string, max_salary double, experience int"


def test_best_paid_matches(spark):
    rows = [("topcv", f"{i:02}", "Java Developer java", "A", "Hà Nội | Huế", float(i % 6), 1) for i in range(12)]
    rows += [("itviec", "x", "JAVA", "B", "Ha Noi", None, None), ("itviec", "y", None, "B", "Hà Nội", 99.0, 1), ("itviec", "z", "Java", "B", None, 99.0, 1)]
    searches = spark.createDataFrame(
        [(1, "java", "Ha Noi"), (2, "java", "Hue"), (3, "java", "Sapa"), (4, None, "Hue"), (5, "java", "Ha Noi")],
        "subscriber int, term string, place string",
    )
    found = best_matches(spark.createDataFrame(rows, JOBS), searches, n=13).collect()
    by_subscriber = {s: [(r.source, r.job_id) for r in sorted(found, key=lambda r: r.rank) if r.subscriber == s] for s in range(1, 6)}
    paid = [("topcv", f"{i:02}") for i in sorted(range(12), key=lambda i: (-(i % 6), i))]
    assert by_subscriber == {1: [*paid, ("itviec", "x")], 2: paid, 3: [], 4: [], 5: [*paid, ("itviec", "x")]}
    assert best_matches(spark.createDataFrame([], JOBS), searches).count() == 0
