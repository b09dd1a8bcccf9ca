"""Folding and title terms over the stored cards, against plain-Python versions."""

import re
import unicodedata
from collections import Counter

from jobtide.plans import cards

STROKES = {"Đ": "D", "đ": "d", "Ø": "O", "ø": "o", "Ł": "L", "ł": "l", "Ħ": "H", "ħ": "h",
           "Ŧ": "T", "ŧ": "t", "Ɨ": "I", "ɨ": "i", "Ƶ": "Z", "ƶ": "z", "ı": "i",
           "\u2013": "-", "\u2014": "-", "\u00a0": " "}


def fold(text: str) -> str:
    out = []
    for ch in text:
        if ch in STROKES:
            out.append(STROKES[ch])
            continue
        cp = ord(ch)
        if 0x00C0 <= cp <= 0x024F or 0x1E00 <= cp <= 0x1EFF:
            base = unicodedata.normalize("NFD", ch)[0]
            if base.isascii() and base.isalpha():
                out.append(base)
                continue
        if 0x0300 <= cp <= 0x036F:
            continue
        out.append(ch)
    return "".join(out)


def clean(v):
    return "Not Available" if v is None else v.strip()


def test_ascii_fold_matches_python(spark, sf_small):
    raw = {r.card_id: r for r in spark.read.parquet(f"{sf_small}/job_cards.parquet").collect()}
    for r in cards.ascii_fold(spark, sf_small).collect():
        src = raw[r.card_id]
        assert (r.position, r.company, r.address) == tuple(
            fold(clean(getattr(src, f))) for f in ("position", "company", "address")
        )


def test_title_terms_match_python(spark, sf_small):
    titles = [r.position for r in spark.read.parquet(f"{sf_small}/job_cards.parquet").collect()
              if r.position is not None]
    cards_with, occurrences = Counter(), Counter()
    for t in titles:
        terms = re.findall("[a-z0-9]+", fold(t.strip()).lower())
        occurrences.update(terms)
        cards_with.update(set(terms))
    got = {r.term: (r.cards, r.occurrences) for r in cards.title_term_counts(spark, sf_small).collect()}
    assert got == {t: (cards_with[t], occurrences[t]) for t in occurrences}


def test_cross_board_matches_python(spark, sf_mid):
    from jobtide.plans import history

    def key(text):
        return " ".join(fold(text).lower().split())

    groups = {}
    for r in spark.read.parquet(f"{sf_mid}/job_history.parquet").collect():
        if r.query_day is None or r.position is None or r.company is None or r.company == "Not Available":
            continue
        g = groups.setdefault((r.query_day, key(r.position), key(r.company)), [set(), 0])
        if r.source is not None:
            g[0].add(r.source)
        g[1] += 1
    expected = {k: (sorted(s), len(s), n) for k, (s, n) in groups.items() if len(s) >= 2}
    got = {(r.query_day, r.position_key, r.company_key): (r.sources, r.n_sources, r.rows)
           for r in history.cross_board_postings(spark, sf_mid).collect()}
    assert got == expected
