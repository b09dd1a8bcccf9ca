"""Monitoring and vocabulary over cards: parse quality, dollar quotes, title terms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold, strip_whitespace

# A term is a maximal run of ASCII letters and digits in a folded, lower-cased title.
TERM_PATTERN = "[a-z0-9]+"


def salary_parse_quality(postings: DataFrame) -> DataFrame:
    """Per board and day: cards, stated pay, unstated pay and parse errors.

    ``postings`` is the output of ``cards_to_postings``.
    """
    err = F.col("parse_error")
    stated = ~err & ((F.col("min_salary") > 0) | (F.col("max_salary") > 0))
    unstated = ~err & (F.col("min_salary") == 0) & (F.col("max_salary") == 0)
    return (
        postings.groupBy("source", "query_day")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            F.count_if(stated).alias("stated"),
            F.count_if(unstated).alias("unstated"),
            F.count_if(err).alias("errors"),
        )
        .withColumn("error_share", F.col("errors") / F.col("cards"))
    )


def usd_salary_share(cards: DataFrame) -> DataFrame:
    """Per board, how many cards quote pay in US dollars ('USD' or '$')."""
    usd = F.coalesce(F.col("salary").contains("USD") | F.col("salary").contains("$"), F.lit(False))
    return (
        cards.groupBy("source")
        .agg(F.count(F.lit(1)).alias("cards"), F.count_if(usd).alias("usd_cards"))
        .withColumn("usd_share", F.col("usd_cards") / F.col("cards"))
    )


def title_terms(position: Column) -> Column:
    """The words of a job title, folded and in lower case, repeats included."""
    return F.regexp_extract_all(F.lower(ascii_fold(strip_whitespace(position))), F.lit(TERM_PATTERN), F.lit(0))


def title_term_counts(cards: DataFrame) -> DataFrame:
    """Cards containing each title term, and its total occurrences.

    Terms are counted per card first (one struct per distinct term of a
    title), so the single shuffle carries at most one row per card and term
    and partial aggregation absorbs very common terms.
    """
    per_card = F.transform(
        F.array_distinct(F.col("_terms")),
        lambda t: F.struct(t.alias("term"), F.size(F.filter(F.col("_terms"), lambda x: x == t)).alias("n")),
    )
    return (
        cards.where(F.col("position").isNotNull())
        .select(title_terms(F.col("position")).alias("_terms"))
        .select(F.explode(per_card).alias("_t"))
        .groupBy(F.col("_t.term").alias("term"))
        .agg(F.count(F.lit(1)).alias("cards"), F.sum("_t.n").cast("bigint").alias("occurrences"))
    )
