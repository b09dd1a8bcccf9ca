"""The live market report against reports over the open jobs of all sightings at once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold
from jobtide.operators.history import open_jobs
from jobtide.operators.messages import explode_locations
from jobtide.operators.reports import all_reports
from jobtide.streaming.live_market import OPEN_JOBS, SIGHTINGS_SCHEMA, live_reports, start_live_market
from tests.compare import assert_same, duck, spark_rows

OPEN_JOBS_SQL = """
WITH latest AS (SELECT source, max(query_day) AS latest FROM job_sightings GROUP BY source),
last AS (SELECT * FROM job_sightings WHERE job_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY source, job_id ORDER BY query_day DESC, sighting_id DESC) = 1)
SELECT source, job_id, query_day, position, company, address, min_salary, max_salary, experience
FROM last JOIN latest USING (source) WHERE latest - query_day <= 7
"""


def _expected(sightings):
    titled = sightings.withColumns({"position": F.lit(None), "company": F.lit(None)})
    jobs = open_jobs(titled).withColumn("address", ascii_fold(F.col("address"))).withColumnRenamed("experience", "final_exp")
    return spark_rows(all_reports(explode_locations(jobs)))


def _run(spark, landing, root):
    stream = spark.readStream.schema(SIGHTINGS_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
    start_live_market(stream, os.path.join(root, "totals"), os.path.join(root, "checkpoint")).awaitTermination()
    return spark_rows(live_reports(spark, os.path.join(root, "totals")))


def test_open_jobs_of_stored_sightings(spark, sf_mid):
    assert_same(open_jobs(spark.read.parquet(os.path.join(sf_mid, "job_sightings.parquet"))), duck(sf_mid), OPEN_JOBS_SQL)


def test_sightings_in_any_order_with_restarts(spark, sf_small, tmp_path):
    landing = str(tmp_path / "landing")
    sightings = spark.read.parquet(os.path.join(sf_small, "job_sightings.parquet"))
    for part in range(3):
        sightings.where(F.pmod(F.hash("sighting_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(landing)
        found = _run(spark, landing, str(tmp_path))
        assert found == _expected(spark.read.parquet(landing))


def test_changed_and_closed_jobs_are_withdrawn(spark, tmp_path):
    # Sightings made up for the test.
    day, landing = dt.date(2024, 5, 1), str(tmp_path / "landing")
    batches = [
        [(1, "topcv", 0, "a", "Hà Nội | Đà Nẵng", 10.0, 20.0, 1), (2, "topcv", 0, "b", "Hà Nội", 0.0, 90.0, None),
         (3, "itviec", 0, "a", None, 5.0, 6.0, 2)],
        # The same job changes twice on one day; another board moves on by itself.
        [(5, "topcv", 3, "a", "Huế", 11.0, 21.0, 1), (4, "topcv", 3, "a", "Hà Nội", 1.0, 2.0, 1), (6, "itviec", 30, None, "Huế", 1.0, 1.0, 1)],
        # A row without a job id closes job b; an old sighting arrives late.
        [(8, "topcv", 8, None, None, None, None, None), (7, "topcv", 1, "a", "Sapa", None, None, None)],
        # Job b is seen again.
        [(9, "topcv", 9, "b", "Hà Nội", 0.0, float("nan"), None), (9, "topcv", 9, "b", "Hà Nội", 0.0, float("nan"), None)],
    ]
    seen = []
    for rows in batches:
        dated = [(i, source, day + dt.timedelta(days=d), *rest) for i, source, d, *rest in rows]
        spark.createDataFrame(dated, SIGHTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen.append(_run(spark, landing, str(tmp_path)))
        assert seen[-1] == _expected(spark.read.parquet(landing))
    places = [{r[1]: r[5] for r in rows if r[0] == "address"} for rows in seen]
    assert places == [{"Ha Noi": 2, "Da Nang": 1}, {"Ha Noi": 1, "Hue": 1}, {"Hue": 1}, {"Hue": 1, "Ha Noi": 1}]


def test_only_open_jobs_are_kept(spark, tmp_path):
    # Sightings made up for the test.  Job a closes; later one of its old sightings arrives, then a recent one.
    day, landing, root = dt.date(2024, 5, 1), str(tmp_path / "landing"), str(tmp_path)
    kept = []
    for i, (d, job) in enumerate([(0, "a"), (20, "b"), (3, "a"), (14, "a"), (14, None)]):
        row = (i, "topcv", day + dt.timedelta(days=d), job, "Hà Nội", 1.0, 2.0, 1)
        spark.createDataFrame([row], SIGHTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        assert _run(spark, landing, root) == _expected(spark.read.parquet(landing))
        jobs = spark.read.parquet(os.path.join(root, "totals", OPEN_JOBS, f"batch={i}"))
        kept.append({r.job_id for r in jobs.collect()})
    assert kept == [{"a"}, {"b"}, {"b"}, {"a", "b"}, {"a", "b", None}]


def test_an_equally_late_sighting_changes_nothing(spark, tmp_path):
    # Sightings made up for the test: the second repeats the id of the first with another place.
    landing = str(tmp_path / "landing")
    for place in ("Hà Nội", "Sapa"):
        row = (1, "topcv", dt.date(2024, 5, 1), "a", place, 1.0, 2.0, 1)
        spark.createDataFrame([row], SIGHTINGS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        found = _run(spark, landing, str(tmp_path))
        assert [r[1] for r in found if r[0] == "address"] == ["Ha Noi"]
