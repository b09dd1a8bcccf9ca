"""Context and disguise of toxic terms (all texts made up for the test)."""

import numpy as np
import pytest

from jobtide.llm.toxicity import ToxicityModel

MODEL = ToxicityModel(["stupid", "idiot"], np.zeros(8))
EXACT, NEAR, QUOTED = 0, 2, 4


@pytest.mark.parametrize(
    ("text", "quoted"),
    [
        ('He said "you are a stupid person" to him', True),
        ("She wrote “what an idiot, don’t ask” and left", True),
        ("«stupid»", True),
        ("„so ein idiot“", True),
        ("you are a stupid person", False),
        ('the "quiet" stupid "person"', False),
        ('a 5" stupid screen', False),
        ('an open "quote and a stupid line\nwith an end"', False),
    ],
)
def test_terms_in_quotations(text, quoted):
    found = MODEL.features(text)
    assert bool(found[QUOTED]) == quoted and bool(found[EXACT]) != quoted


@pytest.mark.parametrize("text", ["you id1ot", "how st*pid", "st0pid!", "an idi0t."])
def test_disguised_letters_are_one_edit(text):
    assert MODEL.features(text)[NEAR] and not MODEL.features(text)[EXACT]


def test_many_open_marks_take_linear_time():
    assert MODEL.features("stupid " + "“a " * 500_000)[EXACT]
