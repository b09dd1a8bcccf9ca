"""Reading listing pages after a board has renamed its page classes.

The selectors name classes, so a redesign that renames them hides every card.  What a
class marks mostly stays: which tags stand around and below it, its attributes, the
words in it and how often a page has it.  Each class is described by these traits, as
counts per page, on pages from before and after the redesign.  A class that a selector
names is taken to be the later class whose traits agree most, and the selectors are read
with the new names.  Pages need no pairing: any fetches from before and after will do.

Pages are parsed where they are stored and reduced to counts; only these are
exchanged.  The result has one row per class in the selectors, whatever the data's size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import listing_html as lh
from jobtide.operators import pages as pops

#: Traits in common, as a share of all traits of both, from which two names are one class.
LEAST_AGREEMENT = 0.2
#: A task hands its counts on when it has so many.
COUNTS_AT_ONCE = 50_000
TRAITS_SCHEMA = "source string, name string, trait string, n bigint"
ANY_ELEMENT = [(None, None, frozenset())]


def _selector_classes() -> set[str]:
    """Every class that some board's selectors name."""
    chains = []
    for board in lh.BOARD_SELECTORS:
        found = lh.board_selectors(board)
        chains += [part for part in (*found.values(), *found["pager"]) if isinstance(part, list)]
    return {name for chain in chains for _, _, classes in chain for name in classes}


def _traits(el: lh.Element) -> set[str]:
    """What an element shows besides its classes: the tags around and below it, attributes, words."""
    around, outer = [el.tag], el.parent
    while outer is not None and len(around) < 6:
        around.append(outer.tag)
        outer = outer.parent
    traits = {"in " + "<".join(around)} | {f"with {name}" for name, _ in el.attrs if name != "class"}
    if el.ident:
        traits.add(f"id {el.ident}")
    for child in el.children:
        if isinstance(child, str):
            traits.update(f"says {word}" for word in child.split())
            continue
        traits.add(f"has {child.tag}")
        for inner in child.children:
            if isinstance(inner, str):
                traits.update(f"says {word}" for word in inner.split())
            else:
                traits.add(f"has {child.tag}>{inner.tag}")
    return traits


def _counted(counts: Counter) -> pa.RecordBatch:
    source, name, trait = zip(*counts) if counts else ((), (), ())
    columns = {"source": source, "name": name, "trait": trait}
    return pa.RecordBatch.from_pydict({k: pa.array(v, pa.string()) for k, v in columns.items()} | {"n": pa.array(counts.values(), pa.int64())})


def _count_traits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter = Counter()
    for batch in pops.few_pages(batches):
        for source, html in zip(batch.column("source"), batch.column("html")):
            for el in lh.select_all(lh.parse(html.as_py()), ANY_ELEMENT):
                if el.classes:
                    traits = _traits(el)
                    counts.update((source.as_py(), name, trait) for name in el.classes for trait in traits)
        if len(counts) > COUNTS_AT_ONCE:
            yield _counted(counts)
            counts = Counter()
    yield _counted(counts)


def class_traits(pages: DataFrame) -> DataFrame:
    """``source, name, trait, rate``: how often a page has an element of the class with the trait."""
    read = pages.where("source is not null").select("source", "html")
    counts = read.mapInArrow(_count_traits, TRAITS_SCHEMA).groupBy("source", "name", "trait").agg(F.sum("n").alias("n"))
    sizes = read.groupBy("source").agg(F.count(F.lit(1)).alias("pages"))
    return counts.join(sizes, "source").select("source", "name", "trait", (F.col("n") / F.col("pages")).alias("rate"))


def renamed_classes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``source, former, present, agreement``: what the selectors' classes are called on later pages.

    Agreement is the weighted Jaccard similarity of the traits' rates.  A class that kept its
    name is found under it.  Classes without a likely successor, and boards without pages on
    either side, have no row; equal agreement is decided by name.
    """
    former = class_traits(before).where(F.col("name").isin(*_selector_classes())).withColumnRenamed("name", "former").checkpoint()
    present = class_traits(after).withColumnRenamed("name", "present").checkpoint()
    shared = (
        former.withColumnRenamed("rate", "was").join(present, ["source", "trait"])
        .groupBy("source", "former", "present").agg(F.sum(F.least("was", "rate")).alias("shared"))
    )
    totals = [side.groupBy("source", name).agg(F.sum("rate").alias(f"all_{name}")) for side, name in ((former, "former"), (present, "present"))]
    agreement = F.col("shared") / (F.col("all_former") + F.col("all_present") - F.col("shared"))
    pairs = shared.join(totals[0], ["source", "former"]).join(totals[1], ["source", "present"]).withColumn("agreement", agreement)
    return (
        pairs.where(F.col("agreement") >= LEAST_AGREEMENT)
        .groupBy("source", "former").agg(F.max(F.struct("agreement", "present")).alias("best"))
        .select("source", "former", "best.present", "best.agreement")
    )


def extract_redesigned_cards(before: DataFrame, after: DataFrame) -> DataFrame:
    """The cards of pages from after a redesign, as ``extract_cards`` gives them.

    ``before`` are pages on which the known selectors work.
    """
    names: dict[str, set] = {}
    for row in renamed_classes(before, after).collect():
        names.setdefault(row.source, set()).add((row.former, row.present))
    return pops.extract_cards(after, renamed={board: frozenset(found) for board, found in names.items()})
