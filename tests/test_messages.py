"""Decoding and encoding of posting and report messages, malformed values included."""

import json

from pyspark.sql import functions as F

from jobtide.operators import messages as mops
from jobtide.operators import snapshots as sops

GOOD = (
    '{"position":"Backend","company":"A","address":"Ha Noi","source":"topcv",'
    '"query_day":"2025-04-16","min_salary":10.0,"max_salary":20.0,"final_exp":2}'
)
# Message values made up for the test, including deliberately broken ones.
VALUES = [
    GOOD,
    GOOD[:40],
    "Message delivery failed",
    None,
    GOOD.replace('"final_exp":2', '"final_exp":2.0'),
    GOOD.replace('"min_salary":10.0', '"min_salary":"10.0"'),
    GOOD.replace('}', ',"extra":true}'),
    GOOD.replace(',"final_exp":2', ''),
    GOOD.replace('"company":"A"', '"company":null'),
    GOOD.replace('"Backend"', '"AI\\/ML"'),
    GOOD.replace('2025-04-16', '2025-4-16'),
    "[1, 2]",
]


def _messages(spark):
    rows = [(bytearray(b"k"), None if v is None else bytearray(v.encode()), "jobs-topic", 0, i)
            for i, v in enumerate(VALUES)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long")


def test_decode(spark):
    got = {r.offset: r for r in mops.decode_postings(_messages(spark)).collect()}
    assert got[0].position == "Backend" and got[0].final_exp == 2 and got[0].min_salary == 10.0
    for i in (1, 2, 3, 11):
        assert all(got[i][f] is None for f in ("position", "address", "query_day", "final_exp")), i
    assert got[4].final_exp is None and got[4].max_salary == 20.0
    assert got[5].min_salary is None and got[5].max_salary == 20.0
    assert got[6].position == "Backend"
    assert got[7].final_exp is None and got[7].address == "Ha Noi"
    assert got[8].company is None and got[8].position == "Backend"
    assert got[9].position == "AI/ML"
    assert got[10].query_day is None and got[10].source == "topcv"


def test_problem_reasons(spark):
    got = {r.offset: r.reason for r in mops.bad_posting_messages(_messages(spark)).collect()}
    assert got == {
        1: "not_json", 2: "not_json", 3: "not_json", 11: "not_json",
        4: "bad_field", 5: "bad_field", 10: "bad_field",
        7: "missing_field",
    }


def test_report_changelog_latest(spark):
    # Report messages made up for the test: running totals of one city, a cut-short value and an empty object.
    rows = [
        ("address_report", 0, 1, "2025-01-01 00:00:00", '{"address_cleaned":"Ha Noi","min_salary":5.0,"max_salary":9.0,"avg_salary":4.0,"total_jobs":1}'),
        ("address_report", 1, 1, "2025-01-02 00:00:00", '{"address_cleaned":"Ha Noi","max_salary":9.0,"avg_salary":4.5,"total_jobs":2}'),
        ("address_report", 0, 2, "2025-01-03 00:00:00", '{"address_cleaned":"Ha No'),
        ("exp_report", 0, 3, "2025-01-01 00:00:00", '{}'),
        ("odd_topic", 0, 4, "2025-01-04 00:00:00", '{"final_exp":3,"total_jobs":7}'),
    ]
    df = spark.createDataFrame(
        [(t, p, o, ts, bytearray(v.encode())) for t, p, o, ts, v in rows],
        "topic string, partition int, offset long, timestamp string, value binary",
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    got = {(r.target, r.dim): r for r in sops.latest_report_rows(sops.decode_reports(df)).collect()}
    assert set(got) == {("address", "Ha Noi"), ("exp", None), ("exp", "3")}
    assert got[("address", "Ha Noi")].min_salary is None and got[("address", "Ha Noi")].total_jobs == 2
    assert got[("exp", "3")].total_jobs == 7


def test_report_messages_round_trip(spark, sf_small):
    from jobtide.plans import messages as plans

    reports = {
        "address_report": ("address_cleaned", plans.address_report(spark, sf_small)),
        "source_report": ("source", plans.source_report(spark, sf_small)),
        "exp_report": ("final_exp", plans.exp_report(spark, sf_small)),
    }
    decoded = {}
    for r in plans.report_to_json(spark, sf_small).collect():
        obj = json.loads(bytes(r.value))
        dim = reports[r.topic][0]
        assert None not in obj.values()
        decoded[(r.topic, obj.get(dim))] = obj
    for topic, (dim, df) in reports.items():
        for row in df.collect():
            obj = decoded[(topic, row[dim])]
            for m in ("min_salary", "max_salary", "avg_salary", "total_jobs"):
                assert obj.get(m) == row[m] or abs(obj.get(m) - row[m]) <= 1e-9 * abs(row[m])
            if dim == "final_exp" and row[dim] is not None:
                assert isinstance(obj[dim], int)
    assert len(decoded) == sum(df.count() for _, df in reports.values())


def test_late_messages_use_the_local_day(spark):
    import datetime as dt

    from jobtide.operators.messages import late_posting_messages

    def value(day):
        return bytearray(GOOD.replace("2025-04-16", day).encode())

    rows = [
        (0, 1, value("2025-04-16"), dt.datetime(2025, 4, 17, 16, 59)),  # 23:59 local on the 17th: lag 1
        (0, 2, value("2025-04-16"), dt.datetime(2025, 4, 17, 17, 0)),   # 00:00 local on the 18th: lag 2
        (0, 3, value("2025-04-01"), dt.datetime(2025, 4, 30, 1, 0)),
        (0, 4, bytearray(b"not json"), dt.datetime(2025, 4, 30, 1, 0)),
    ]
    df = spark.createDataFrame(rows, "partition int, offset long, value binary, timestamp timestamp")
    got = {r.offset: r.lag_days for r in late_posting_messages(df).collect()}
    assert got == {2: 2, 3: 29}
    assert {r.offset for r in late_posting_messages(df, max_lag_days=5).collect()} == {3}
