"""The main text of web pages, by the distribution of text over their blocks.

Markup is stripped into blocks of text, one for each paragraph-like element.  Each
block's length, links and page furniture not counted, is summed over a sliding window
of blocks.  The article lies between the point where those sums surge and the point
where they dive for good; everything between the two is kept, short paragraphs
included, except the furniture that stands inside it.

Where the markup names articles, text outside them has no weight, and an article that
the window meets is kept to its ends.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

_OTHER = r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
_TOKEN = re.compile(rf"{_OTHER}|</?[a-zA-Z](?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|(</?[a-zA-Z][^>]*(?:>|\Z))", re.S)
#: As above, where quotes no longer pair up.
_UNQUOTED = re.compile(rf"{_OTHER}|</?[a-zA-Z][^>]*(?:>|\Z)", re.S)
_NAME = re.compile(r"</?([a-zA-Z][\w:-]*)")
_HINTS = re.compile(r"\b(?:class|id|role|hidden|aria-hidden|itemprop|style)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
_SPACE = re.compile(r"\s+")

#: Elements whose content is text of no kind, up to their end tag.
RAW = frozenset({"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "xmp", "noembed"})
#: Elements that hold a page's furniture.
FURNITURE = frozenset(
    {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "object", "canvas", "audio", "video"}
)
#: Elements that flow within a block; any other element begins and ends one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role that name furniture.
FURNITURE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent "
    "disqus disclaimer footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice notices "
    "notification pager pagination popup promo promoted promotion related replies reply search share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription tags toolbar widget alert complementary contentinfo".split()
)
#: Elements that hold sentences.  Their names tell their subject as often as their use,
#: so only these words make them furniture.
SENTENCES = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd".split())
SENTENCE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising comment comments cookie cookies consent notice notices promo promoted "
    "sponsor sponsored newsletter".split()
)
#: Open elements that an end tag is compared with, and doubtful ones that a block remembers.
NESTED = 64

WINDOW = 3
SURGE = 60


@dataclass
class Block:
    """A stretch of text: its length without links, and what it stands in."""

    text: str
    plain: int
    furniture: bool
    article: int


def _is_furniture(name: str, tag: str, in_article: bool) -> int:
    """2 for furniture, 1 if only a part of a name says so, as in ``has-sidebar``, else 0."""
    if name in FURNITURE or name == "header" and not in_article:
        return 2
    if name in ("html", "body", "article", "main"):
        return 0
    words: set[str] = set()
    names: set[str] = set()
    for m in _HINTS.finditer(tag):
        value = (m[1] or m[2] or m[3] or "").lower()
        key = m[0].split("=")[0].strip().lower()
        if key == "hidden" or key == "aria-hidden" and value == "true":
            return 2
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return 2
        if key in ("class", "id", "role"):
            names.update(value.split())
            words.update(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1-\2", m[1] or m[2] or m[3] or "").lower()))
    furniture = SENTENCE_WORDS if name in SENTENCES else FURNITURE_WORDS
    if not words & furniture or words & {"article", "articlebody"}:
        return 0
    return 2 if names & furniture else 1


def _tokens(page: str):
    """The page's tags and comments in order, each character looked at a few times at most."""
    at, pattern = 0, _TOKEN
    while m := pattern.search(page, at):
        if pattern is _TOKEN and m[1]:
            # From here on a quote stays open up to the page's end.
            pattern = _UNQUOTED
        yield m
        at = m.end()


def blocks(page: str) -> list[Block]:
    """The page's blocks of text in order, decoded, white space collapsed."""
    found: list[Block] = []
    # For each block the open elements that only a part of a name calls furniture.
    within: list[tuple[int, ...]] = []
    parts: list[str] = []
    linked = 0
    # Open elements that matter: (name, furniture, article number, doubtful elements).
    stack: list[tuple[str, bool, int, tuple[int, ...]]] = []
    furniture, article, articles, links = False, 0, 0, 0
    doubtful: tuple[int, ...] = ()
    doubts = 0
    skip_until = ""
    # Elements without a further end tag, and how many of each name are open.
    endless: set[str] = set()
    n_open: Counter[str] = Counter()

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            found.append(Block(text, max(0, len(text) - linked), furniture, article))
            within.append(doubtful)
        parts.clear()
        linked = 0

    at = 0
    for m in _tokens(page):
        if skip_until:
            if m[0][:2] != "</" or _NAME.match(m[0])[1].lower() != skip_until:
                continue
            skip_until, at = "", m.end()
            continue
        if m.start() > at:
            parts.append(page[at : m.start()])
            linked += links and m.start() - at
        at = m.end()
        tag = m[0]
        if tag[:9] == "<![CDATA[":
            continue
        name = _NAME.match(tag)
        if not name:
            continue
        name = name[1].lower()
        if name == "br":
            parts.append(" ")
        if name not in INLINE:
            close()
        if tag[1] == "/":
            if name == "a":
                links = 0
            lowest = max(0, len(stack) - NESTED) if name in INLINE else 0
            for i in range(len(stack) - 1, lowest - 1 if n_open[name] else len(stack), -1):
                if stack[i][0] == name:
                    if name in INLINE and any(s[0] not in INLINE for s in stack[i:]):
                        break
                    if name in INLINE and (stack[i][1] or stack[i][3]):
                        close()
                    n_open.subtract(s[0] for s in stack[i:])
                    del stack[i:]
                    furniture, article, doubtful = stack[-1][1:] if stack else (False, 0, ())
                    break
            continue
        if name in RAW:
            end = None
            if tag[-2] != "/" and name not in endless:
                end = re.compile(rf"</{name}\s*>", re.I).search(page, m.end())
            if not end:
                endless.add(name)
            else:
                skip_until = name
                at = end.start()
            continue
        if name in VOID or tag[-2:] == "/>":
            continue
        if name == "a":
            links = 1
        own = _is_furniture(name, tag, article > 0)
        if name in INLINE and not own:
            continue
        if own and not (furniture or doubtful) and name in INLINE:
            close()
        if name in ("article", "main") and not furniture and not article:
            articles += 1
            article = articles
        if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == name:
            n_open[stack.pop()[0]] -= 1
            furniture, doubtful = (stack[-1][1], stack[-1][3]) if stack else (False, ())
        furniture = furniture or own == 2
        if own == 1 and len(doubtful) < NESTED:
            doubts += 1
            doubtful = (*doubtful, doubts)
        stack.append((name, furniture, article, doubtful))
        n_open[name] += 1
    if not skip_until:
        parts.append(page[at:])
    close()
    # An element that holds most of the page's text is the page, not its furniture.
    held = [0] * (doubts + 1)
    for block, elements in zip(found, within):
        if not block.furniture:
            for e in (0, *elements):
                held[e] += block.plain
    for block, elements in zip(found, within):
        block.furniture = block.furniture or any(2 * held[e] <= held[0] for e in elements)
    return found


def main_text(page: str | None, window: int = WINDOW, surge: int = SURGE) -> str:
    """The blocks between surge and dive, joined by an empty line."""
    if not page:
        return ""
    found = blocks(page)
    # An element named article that holds links alone is a list of other articles.
    named = {b.article for b in found if b.article and b.plain and not b.furniture}
    lengths = np.array([0 if b.furniture or named and b.article not in named else len(b.text) if named else b.plain for b in found], int)
    if not lengths.any():
        return ""
    sums = np.convolve(lengths, np.ones(window, int))
    enough = min(surge, sums.max())
    text = np.flatnonzero(lengths)
    # Surge: the first block that with those after it has enough text.  Dive: the last one with those before it.
    start = int(text[sums[text + window - 1] >= enough][0])
    end = int(text[sums[text] >= enough][-1])
    while start and lengths[start - 1]:
        start -= 1
    while end + 1 < len(found) and lengths[end + 1]:
        end += 1
    # A sentence that only links part from the article still belongs to it.
    after = end + 1
    while not named and after < len(found) and not found[after].furniture:
        if lengths[after] and found[after].text[-1] in ".!?\"'”’…":
            end = after
        after += 1
    met = {found[i].article for i in range(start, end + 1)} & named
    inside = [i for i, b in enumerate(found) if b.article in met]
    start, end = min([start, *inside]), max([end, *inside])
    return "\n\n".join(b.text for b in found[start : end + 1] if not b.furniture and (not named or b.article in named))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text`` in place of ``html``.

    A page that is null, empty or without an article has the empty text.  All
    rows and other columns are kept; an existing ``text`` column is replaced.
    """

    def rows(batches):
        for batch in batches:
            at = batch.schema.get_field_index("html")
            texts = pa.array([main_text(p.as_py()) for p in batch.column(at)], pa.string())
            names = [n for n in batch.schema.names if n != "html"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), texts], names=[*names, "text"])

    kept = pages.drop("text")
    return kept.mapInArrow(rows, StructType([*kept.drop("html").schema, StructField("text", StringType())]))
