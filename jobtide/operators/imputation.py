"""Predicting unstated maximum pay from the title.

Pay in the postings depends mostly on seniority, which titles spell out in a
word ("senior", "lead", "thực tập", ...).  The model learns that vocabulary
instead of listing it: among the words that at least ``min_support`` training
titles have, each title's *level word* is the
one whose median pay lies farthest from the overall median.  The prediction
for a row is the median pay of the training rows sharing its level word, or
the overall median when its title has none.

Everything is an aggregation or an equi-join on a word, and medians are
``percentile_approx`` with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold, strip_whitespace

# Training rows that a word needs for a steady median, whatever the table's size.
MIN_SUPPORT = 30
# A word marks a level only if its median pay differs from the overall median
# by at least this fraction of it.
MIN_PULL = 0.1
MEDIAN_ACCURACY = 10000
NO_LEVEL = ""


def title_words(c) -> F.Column:
    """Distinct lower-case ASCII words of a title after folding accents."""
    words = F.regexp_extract_all(F.lower(ascii_fold(strip_whitespace(c))), F.lit("[a-z0-9]+"), F.lit(0))
    return F.array_distinct(words)


def learn_level_words(
    train: DataFrame, min_support: int = MIN_SUPPORT, min_pull: float = MIN_PULL
) -> tuple[DataFrame, float]:
    """Words of training titles with their pull, and the overall median pay.

    ``train`` has ``_words`` and ``max_salary``.  A word qualifies when at
    least ``min_support`` training rows use it and its median pay lies
    at least ``min_pull`` (relative) from the overall median; its pull is that
    distance.  Returns ``(word, pull)`` rows and the overall median.
    """
    overall = train.agg(
        F.percentile_approx("max_salary", 0.5, MEDIAN_ACCURACY).alias("m"), F.count(F.lit(1)).alias("n")
    ).first()
    if overall is None or overall["n"] == 0:
        raise ValueError("no training rows with stated pay")
    global_median = float(overall["m"])
    words = (
        train.select(F.explode("_words").alias("word"), "max_salary")
        .groupBy("word")
        .agg(
            F.percentile_approx("max_salary", 0.5, MEDIAN_ACCURACY).alias("word_median"),
            F.count(F.lit(1)).alias("support"),
        )
        .where(F.col("support") >= min_support)
        .select("word", F.abs(F.col("word_median") - F.lit(global_median)).alias("pull"))
        .where(F.col("pull") >= min_pull * abs(global_median))
    )
    return words, global_median


def assign_levels(rows: DataFrame, words: DataFrame, key: str = "id") -> DataFrame:
    """``rows`` (with ``_words``) plus ``level``: its title word with the largest pull, or ''."""
    levels = (
        rows.select(key, F.explode("_words").alias("word"))
        .join(words, "word")
        .groupBy(key)
        .agg(F.max_by("word", F.struct("pull", "word")).alias("level"))
    )
    return rows.join(levels, key, "left").withColumn("level", F.coalesce("level", F.lit(NO_LEVEL)))


def impute_max_salary(jobs: DataFrame, holdout_mod: int = 5, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Predicted maximum pay for held-out rows and rows whose pay is unstated.

    Training rows state pay (``max_salary > 0``) and have ``id`` not divisible
    by ``holdout_mod``; held-out rows state pay and have ``id`` divisible by
    it; target rows have ``max_salary = 0``.  Held-out labels are never read
    by the model.  Returns ``id, held_out, predicted_max_salary``.
    """
    stated = F.col("max_salary") > 0
    held = (F.col("id") % holdout_mod) == 0
    rows = jobs.where(F.col("max_salary").isNotNull()).select(
        "id",
        "max_salary",
        (stated & ~held).alias("_train"),
        (stated & held).alias("_held_out"),
        title_words(F.col("position")).alias("_words"),
    )
    words, global_median = learn_level_words(rows.where("_train"), min_support)
    labelled = assign_levels(rows, words)
    level_medians = (
        labelled.where("_train")
        .groupBy("level")
        .agg(F.percentile_approx("max_salary", 0.5, MEDIAN_ACCURACY).alias("level_median"))
    )
    return (
        labelled.where(F.col("_held_out") | (F.col("max_salary") == 0))
        .join(level_medians, "level", "left")
        .select(
            "id",
            F.col("_held_out").alias("held_out"),
            F.coalesce("level_median", F.lit(global_median)).cast("double").alias("predicted_max_salary"),
        )
    )


def salary_by_title_level(jobs: DataFrame, min_support: int = MIN_SUPPORT) -> DataFrame:
    """Stated maximum pay per learned seniority word, board and month.

    Level words are learned from every row with stated pay, as in the
    imputation; each row is then grouped under its title's level word ('' for
    titles without one).  Quartiles are ``percentile_approx``.
    """
    stated = jobs.where((F.col("max_salary") > 0) & F.col("query_day").isNotNull()).select(
        "id", "source", "query_day", "max_salary", title_words(F.col("position")).alias("_words")
    )
    words, _ = learn_level_words(stated, min_support)
    labelled = assign_levels(stated, words)
    quartiles = F.percentile_approx("max_salary", [0.25, 0.5, 0.75], MEDIAN_ACCURACY)
    return (
        labelled.withColumn("month", F.trunc("query_day", "month"))
        .groupBy("level", "source", "month")
        .agg(F.count(F.lit(1)).alias("postings"), quartiles.alias("_q"))
        .select(
            "level", "source", "month", "postings",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
        )
    )
