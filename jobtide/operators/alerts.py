"""Which open jobs to tell each subscriber about, by their saved search.

The best jobs are ranked once for each pair of title word and place, not for each
subscriber.  Spark limits every pair to its best jobs before the shuffle, so a word and
a place that a third of all jobs have send a few rows from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold
from jobtide.operators.cards import title_terms
from jobtide.operators.messages import location_fragments

ALERTED_JOBS = 10
JOB_FIELDS = ("source", "job_id", "position", "company", "address", "max_salary", "experience")


def with_terms_and_places(jobs: DataFrame) -> DataFrame:
    """Add ``terms`` and ``places``: the distinct words of the title and named places of the address, folded."""
    places = F.filter(location_fragments(ascii_fold(F.col("address"))), lambda place: place != "")
    return jobs.withColumns({"terms": F.array_distinct(title_terms(F.col("position"))), "places": F.array_distinct(places)})


def best_matches(jobs: DataFrame, searches: DataFrame, n: int = ALERTED_JOBS) -> DataFrame:
    """Each search's columns with ``rank`` and the fields of the ``n`` best-paid jobs that match.

    ``searches`` has ``term`` and ``place``, as ``with_terms_and_places`` gives them; a job
    matches if it has both.  Jobs without pay come last; ties go by board and job id.
    """
    best_first = [F.col("max_salary").desc_nulls_last(), F.col("source"), F.col("job_id")]
    ranked = (
        with_terms_and_places(jobs)
        .select(*JOB_FIELDS, "places", F.explode("terms").alias("term"))
        .select(*JOB_FIELDS, "term", F.explode("places").alias("place"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("term", "place").orderBy(*best_first)))
        .where(F.col("rank") <= n)
    )
    own = [c for c in searches.columns if c not in ("term", "place")]
    return searches.join(ranked, ["term", "place"]).select(*own, "rank", *JOB_FIELDS)
