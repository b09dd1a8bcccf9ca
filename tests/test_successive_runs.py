"""Daily runs on one lasting store, and what identifies a job across days."""

import tempfile

from pyspark.sql import functions as F
from jobtide.operators.history import job_ad_versions
from jobtide.operators.messages import decode_postings

# Made-up listing pages in the boards' markup.
CARD = '<div class="job-item-search-result" data-job-id=" {n} "><h3 class="title"><a href="/job/{n}"><span>Title {n}</span></a></h3></div>'
PAGE = '<div class="job-list-search-result">{cards}</div><span id="job-listing-paginate-text">1 / {pages} trang</span>'


def _pages(spark, rows):
    rows = [(c, "topcv", p, PAGE.format(cards="".join(CARD.format(n=n) for n in jobs), pages=n)) for c, p, jobs, n in rows]
    pages = spark.createDataFrame(rows, "crawl_id long, source string, page_no int, html string")
    return pages.withColumn("query_day", F.lit("2025-01-02").cast("date")).withColumn("fetched_at", F.lit("2025-01-02").cast("timestamp"))


def test_text_after_a_json_object_is_no_posting(spark):
    values = ['{"position":"a"}', ' {"position":"a"} ', '{"position":"a"} trailing', '{"position":"a"}{"b":1}', '{"position":"a"},{"b":1}',
              '{"position":"a","position":"b"}', '"end of value"', '{"position":"a"}]']
    rows = spark.createDataFrame(list(enumerate(values)), "offset long, text string")
    messages = rows.select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"), F.lit("jobs-topic").alias("topic"),
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    assert [r.position for r in decode_postings(messages).orderBy("offset").collect()] == ["a", "a"] + [None] * 6


def test_ad_versions(spark):
    rows = [
        (1, 1, "x", 5.0), (2, 2, "x", 5.0), (3, 4, "y", 5.0), (4, 5, "old", 5.0), (5, 5, "x", 5.0), (6, 7, "x", None), (7, 8, "x", None),
    ]
    seen = spark.createDataFrame(rows, "sighting_id long, day int, position string, max_salary double").select(
        "sighting_id", F.lit("topcv").alias("source"), F.date_add(F.lit("2025-01-01").cast("date"), F.col("day") - 1).alias("query_day"),
        F.lit("J1").alias("job_id"), "position", F.lit("c").alias("company"), F.lit("a").alias("address"),
        F.lit(None).cast("double").alias("min_salary"), "max_salary", F.lit(0).alias("experience"),
    )
    found = job_ad_versions(seen.unionByName(seen.withColumn("job_id", F.lit(None).cast("string")))).orderBy("version").collect()
    assert [(r.version, r.position, r.max_salary, r.first_day.day, r.last_day.day, r.days_seen, r.is_latest) for r in found] == [
        (1, "x", 5.0, 1, 2, 2, False), (2, "y", 5.0, 4, 4, 1, False), (3, "x", 5.0, 5, 5, 1, False), (4, "x", None, 7, 8, 2, True),
    ]
