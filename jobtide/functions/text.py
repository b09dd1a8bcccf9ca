"""Text cleaning expressions shared by every board and branch.

Everything here returns a ``Column`` built from Spark built-ins, so it runs
inside whole-stage code generation on the executors and works the same in
batch and streaming plans.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel stored for a card field whose element was absent.
NOT_AVAILABLE = "Not Available"

# The characters Python's str.isspace() accepts, which is what "whitespace" means
# for the posting text: ASCII tab..carriage return, the four information
# separators, space, next line, no-break space, ogham space, the en quad..hair
# space block, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space.  Written as a Java regex class.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
NON_WHITESPACE_RUN = WHITESPACE_CLASS.replace("[", "[^", 1) + "+"
_EDGE_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; inner text is untouched."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def clean_field(c: Column) -> Column:
    """Strip edge whitespace and turn an absent value into the sentinel."""
    return F.coalesce(strip_whitespace(c), F.lit(NOT_AVAILABLE))


def tokens(c: Column) -> Column:
    """Whitespace-separated tokens, like Python's ``str.split()`` with no argument."""
    return F.regexp_extract_all(c, F.lit(NON_WHITESPACE_RUN), F.lit(0))


def collapse_whitespace(c: Column) -> Column:
    """Collapse every whitespace run to one space and strip the edges."""
    return strip_whitespace(F.regexp_replace(c, WHITESPACE_CLASS + "+", " "))


# --- ASCII folding ---------------------------------------------------------
#
# Latin letters with diacritics fold to their base letter.  The table is built
# from the Unicode decomposition of every letter in the Latin blocks (Latin-1
# Supplement, Extended-A, Extended-B and Extended Additional, which holds the
# Vietnamese letters): a letter whose canonical decomposition starts with an
# ASCII letter maps to that letter.  Letters drawn with a stroke have no
# decomposition and are listed by hand, as are the dashes and the no-break
# space that decide how an address splits later.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]

# Stroke letters and punctuation folded explicitly: d with stroke (Vietnamese),
# other stroked Latin letters, dotless i, en dash, em dash, no-break space.
_EXPLICIT_FOLDS = {
    "Đ": "D", "đ": "d",
    "Ø": "O", "ø": "o",
    "Ł": "L", "ł": "l",
    "Ħ": "H", "ħ": "h",
    "Ŧ": "T", "ŧ": "t",
    "Ɨ": "I", "ɨ": "i",
    "Ƶ": "Z", "ƶ": "z",
    "ı": "i",
    "\u2013": "-", "\u2014": "-",
    "\u00a0": " ",
}


def _fold_table() -> tuple[str, str]:
    src, dst = [], []
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if ch in _EXPLICIT_FOLDS:
                continue
            base = unicodedata.normalize("NFD", ch)[0]
            if base != ch and base.isascii() and base.isalpha():
                src.append(ch)
                dst.append(base)
    for ch, base in _EXPLICIT_FOLDS.items():
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


FOLD_FROM, FOLD_TO = _fold_table()

# Combining diacritical marks (U+0300..U+036F): what remains of decomposed
# Latin text once the base letters are in place.
_COMBINING_MARKS = r"[\x{0300}-\x{036f}]"


def ascii_fold(c: Column) -> Column:
    """Fold Latin and Vietnamese letters to ASCII, keeping case.

    Precomposed and decomposed input give the same result: the base letters of
    decomposed text are already ASCII, so only their combining marks are
    dropped.  Characters outside the Latin script pass through.
    """
    return F.regexp_replace(F.translate(c, FOLD_FROM, FOLD_TO), _COMBINING_MARKS, "")


def fold_key(c: Column) -> Column:
    """A matching key: folded, lower-cased, whitespace runs collapsed."""
    return collapse_whitespace(F.lower(ascii_fold(c)))
