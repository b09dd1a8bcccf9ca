"""What drives pay: the effect of each title word, place, board and year of experience.

The logarithm of a posting's pay is modelled as a sum over its features, fitted by
least squares with a small penalty, so that effects are read with all else equal.

The features' co-occurrence counts are one aggregation; from then on the work depends
on their number, not on that of the postings.  Conjugate gradients solve the equations:
each step multiplies the counts with a vector that is a table like they are.  Most of
the effort would go to common features, which overlap much.  There are few: a posting
has a dozen features, so no more than a dozen / 0.5 % can be in 0.5 % of the postings.
Their own equations are solved directly and steer every step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import ascii_fold
from jobtide.operators.imputation import title_words
from jobtide.operators.messages import location_fragments

#: Weight of the squared coefficients.
PENALTY = 0.001
#: Share of the postings from which on a feature counts as common.
COMMON = 0.005
#: The solution is exact up to this relative size of the remaining error.
TOLERANCE = 1e-9
_INTERCEPT = "intercept"


def posting_features() -> Column:
    """A posting's distinct features, as structs of ``kind`` and ``value``."""

    def of(kind: str, values: Column) -> Column:
        return F.transform(F.coalesce(values, F.array().cast("array<string>")), lambda v: F.struct(F.lit(kind).alias("kind"), v.alias("value")))

    places = F.filter(location_fragments(ascii_fold(F.col("address"))), lambda p: p != "")
    single = [of(kind, F.array(F.col(c).cast("string"))) for kind, c in (("board", "source"), ("experience", "experience"))]
    found = F.concat(of("term", title_words(F.col("position"))), of("place", places), *single)
    return F.array_distinct(F.filter(found, lambda f: f["value"].isNotNull()))


def _equations(paid: DataFrame, penalty: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Feature names with their postings, the matrix ``(i, j, a)`` and the right side ``(i, b)``.

    A feature is named by the hash of its kind and value.
    """
    intercept = F.array(F.struct(F.lit(_INTERCEPT).alias("kind"), F.lit("").alias("value")))
    named = paid.select(F.concat(intercept, posting_features()).alias("f"), F.log("max_salary").alias("y"))
    ids = F.transform("f", lambda f: F.xxhash64(f["kind"], f["value"]))
    # Postings of equal features are one row from here on.
    alike = named.groupBy(F.sort_array("f").alias("f")).agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).withColumn("ids", ids).checkpoint()
    total = alike.agg(F.sum("n")).first()[0] or 1
    names = alike.select(F.explode("f").alias("f"), "n", "y").groupBy("f.kind", "f.value").agg(F.sum("n").alias("postings"), (F.sum("y") / total).alias("b"))
    names = names.withColumn("i", F.xxhash64("kind", "value")).checkpoint()
    pairs = alike.select(F.explode("ids").alias("i"), "ids", "n").select("i", F.explode("ids").alias("j"), "n")
    free = F.xxhash64(F.lit(_INTERCEPT), F.lit(""))
    ridge = F.when((F.col("i") == F.col("j")) & (F.col("i") != free), F.lit(penalty)).otherwise(F.lit(0.0))
    matrix = pairs.groupBy("i", "j").agg((F.sum("n") / total).alias("share")).select("i", "j", (F.col("share") + ridge).alias("a")).checkpoint()
    return names, matrix, names.select("i", "b", (F.col("postings") / total).alias("share"))


def _solve(matrix: DataFrame, right: DataFrame, tolerance: float) -> DataFrame:
    """``(i, x)`` with matrix * x = right side, by preconditioned conjugate gradients."""
    spark = matrix.sparkSession
    common = sorted(r.i for r in right.where(F.col("share") >= COMMON).select("i").collect())
    place = {i: k for k, i in enumerate(common)}
    listed = spark.createDataFrame([(i,) for i in common], "i long")
    block = np.zeros((len(common), len(common)))
    for i, j, a in matrix.join(F.broadcast(listed), "i", "left_semi").join(F.broadcast(listed.toDF("j")), "j", "left_semi").select("i", "j", "a").collect():
        block[place[i], place[j]] = a
    inverse = np.linalg.inv(block)
    diagonal = matrix.where("i = j").select("i", F.col("a").alias("d")).join(listed.withColumn("common", F.lit(True)), "i", "left")
    state = right.join(diagonal, "i").select("i", "d", "common", F.lit(0.0).alias("x"), F.col("b").alias("r"), F.lit(0.0).alias("p"))

    before = first = None
    while True:
        # The remaining error, and what the common features' own equations make of it.
        left = state.groupBy(F.when(F.col("common"), F.col("i")).alias("i")).agg(F.sum("r").alias("r"), F.sum(F.col("r") * F.col("r") / F.col("d")).alias("e")).collect()
        rest = np.zeros(len(common))
        for row in left:
            if row.i is not None:
                rest[place[row.i]] = row.r
        steered = inverse @ rest
        error = rest @ steered + sum(row.e for row in left if row.i is None)
        first = first or error
        if not error or error <= first * tolerance**2:
            return state.select("i", "x")
        sent = spark.createDataFrame([(i, float(z)) for i, z in zip(common, steered)], "i long, z double")
        direction = F.coalesce("z", F.col("r") / F.col("d")) + F.col("p") * (error / before if before else 0.0)
        moved = state.join(F.broadcast(sent), "i", "left").withColumn("p", direction).drop("z")
        product = matrix.join(moved.select(F.col("i").alias("j"), "p"), "j").groupBy("i").agg(F.sum(F.col("a") * F.col("p")).alias("q"))
        moved = moved.join(product, "i").checkpoint()
        size = error / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = moved.withColumns({"x": F.col("x") + size * F.col("p"), "r": F.col("r") - size * F.col("q")}).drop("q")
        before = error


def pay_factors(jobs: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """``(kind, value, postings, pay_factor)`` for every feature of a posting with stated pay.

    A factor of 1.2 means 20 % more pay than the same posting without the feature.
    """
    pay = F.col("max_salary")
    paid = jobs.where((pay > 0) & (pay < float("inf")))
    names, matrix, right = _equations(paid, penalty)
    if names.isEmpty():
        return names.select("kind", "value", "postings", F.lit(1.0).alias("pay_factor"))
    found = _solve(matrix, right, tolerance)
    return names.where(F.col("kind") != _INTERCEPT).join(found, "i").select("kind", "value", "postings", F.exp("x").alias("pay_factor"))
