"""Mixes of made-up documents against a plain computation of their targets."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobtide.llm import mixing


def _targets(sizes, weights, share, most):
    """Share out by weight, cut at the caps, share the excess again."""
    left, open_, found = share * sum(sizes.values()), set(sizes), {}
    while True:
        total = sum(weights[s] for s in open_)
        over = {s for s in open_ if left * weights[s] / total >= most * sizes[s]} if total else set()
        if not over:
            return found | {s: left * weights[s] / total for s in open_}
        for s in over:
            found[s] = most * sizes[s]
            left -= found[s]
        open_ -= over


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(3)
    sources = ["a", "b", "c", "d", None, ""]
    of = pick.choices(sources, [30, 1, 8, 3, 2, 0.2], k=900)
    return [(i, s, pick.choice([0, 1, 7, 80, 900]), "clash") for i, s in enumerate(of)] + [(7, "b", None, "x"), (7, "b", 5, "x"), (7, "b", 5, "x")]


def _weight():
    return F.when(F.col("source_no") == 1, 9).otherwise(F.col("source_no") + 1)


@pytest.fixture(scope="module")
def mix(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, part string").repartition(4)
    plan, found = mixing.mix_sources(docs, F.col("size"), _weight(), share=1.5, most=2.0, block_words=64)
    return plan.collect(), found.collect()


def test_takes_its_targets(rows, mix):
    sizes, names = defaultdict(int), ["", "a", "b", "c", "d", None]
    for _, source, size, _ in rows:
        sizes[source] += size or 0
    expected = _targets(sizes, {s: 9 if i == 1 else i + 1 for i, s in enumerate(names)}, 1.5, 2.0)
    _, found = mix
    assert len(found) == len(rows)
    taken = defaultdict(int)
    by_size = {sizes[s]: s for s in names}
    for r in found:
        source = by_size[r.source_size]
        taken[source] += r.taken
        assert r.target == pytest.approx(expected[source])
        assert 0 <= r.taken <= 2 * r.size
    assert taken == {s: round(n) for s, n in expected.items()}


def test_slots_are_full_and_well_spread(mix):
    plan, found = mix
    source_of, slots = {r.row: r.source_size for r in found}, defaultdict(list)
    for p in plan:
        slots[p.slot].append((p.offset, p.length, source_of[p.row]))
    for pieces in slots.values():
        at = 0
        for offset, length, source in sorted(pieces):
            assert offset == at and length > 0 and source == pieces[0][2]
            at += length
    assert sum(sum(x[1] for x in pieces) != 64 for pieces in slots.values()) <= 6
    # Each source's share of any stretch from the start is near its share of the whole.
    order = [slots[k][0][2] for k in sorted(slots)]
    for source in set(order):
        share = order.count(source) / len(order)
        worst = max(abs(order[:n].count(source) - n * share) for n in range(1, len(order)))
        assert worst < 4


def test_same_documents_give_the_same_mix(spark, rows, mix):
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, part string").orderBy(F.rand(5)).repartition(7)
    _, again = mixing.mix_sources(docs, F.col("size"), _weight(), share=1.5, most=2.0, block_words=64)
    assert sorted((r.doc_id, r.size, r.taken) for r in again.collect()) == sorted((r.doc_id, r.size, r.taken) for r in mix[1])


def test_many_blocks_meet_every_slot_once(spark):
    sources = spark.createDataFrame([(0, 400_000.0), (1, 7.0), (2, 0.0), (3, 90_000.0)], "source_no long, target double")
    found = mixing.slots(sources, 1).toPandas()
    assert found.slot.is_unique
    assert found.groupby("source_no").block.apply(lambda b: sorted(b) == list(range(len(b)))).all()
    assert found.groupby("source_no").size().to_dict() == {0: 400_000, 1: 7, 3: 90_000}
    hot = found[found.source_no == 0].sort_values("slot").block
    assert hot.is_monotonic_increasing


def test_empty_texts_and_tables(spark):
    docs = spark.createDataFrame([(1, "a", 0), (2, None, None)], "doc_id long, source string, size long")
    for some, n in ((docs, 2), (docs.where("doc_id = 3"), 0)):
        plan, found = mixing.mix_sources(some, F.col("size"), F.lit(1))
        assert plan.count() == 0
        assert [(r.target, r.taken) for r in found.collect()] == [(0.0, 0)] * n
