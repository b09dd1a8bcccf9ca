"""Toxicity scores from a learned lexicon, misspellings included.

The lexicon holds word stems that labelled toxic texts have and clean ones
lack.  A trie of the stems, intersected with Levenshtein automata, recognises
words that start with a stem or with a misspelling of one; its states are made
as words reach them, and most words die after two or three letters.

What a hit means depends on its context: a term between an opening and a closing
quotation mark weighs differently from one in running abuse, and so do terms that
crowd in a window of words.  These counts feed a small logistic regression.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from jobtide.llm.sampling import sampled_ids

# Digits and signs inside a word may stand for letters: "id1ot", "st*pid".
WORD = re.compile(r"[^\W\d_](?:[^\W_]|['’*@$!](?=[^\W_]))*")
# Opening and closing marks; a longer passage without a closing mark is no quotation.
QUOTE_MARKS = ("\"\"", "“”", "„“", "«»", "‘’", "``")
QUOTATION = re.compile("|".join(rf"(?<!\w){a}(?=\S)[^{a}\n]{{1,400}}?(?<=\S){b}(?!\w)" for a, b in QUOTE_MARKS))
MIN_STEM, EDIT_FROM = 4, 5
WINDOW = 8


class StemAutomaton:
    """Recognises words that begin with a lexicon stem, up to one edit.

    A state is the set of trie nodes reached, each with the edits spent.  The
    first letter must be right, and stems under ``EDIT_FROM`` letters allow no
    edit.  ``match`` gives 0 or 1 for the edits needed, or -1.
    """

    def __init__(self, stems: list[str]):
        self._next: list[dict[str, int]] = [{}]
        self._final = [False]
        self._depth = [0]
        self._reach = [0]
        for stem in stems:
            node = 0
            for c in stem:
                if c not in self._next[node]:
                    self._next[node][c] = len(self._next)
                    self._next.append({})
                    self._final.append(False)
                    self._depth.append(self._depth[node] + 1)
                    self._reach.append(0)
                node = self._next[node][c]
                self._reach[node] = max(self._reach[node], len(stem))
            self._final[node] = True
        self._states: list[dict[str, int]] = [{}]
        self._sets: list[frozenset] = [frozenset({(0, 0)})]
        self._number = {self._sets[0]: 0}
        self._accept = [-1]

    def _step(self, state: int, c: str) -> int:
        reached = set()
        for node, spent in self._sets[state]:
            children = self._next[node]
            if c in children:
                reached.add((children[c], spent))
            if spent or not node:
                continue
            reached.add((node, 1))
            for child in children.values():
                reached.add((child, 1))
                if c in self._next[child]:
                    reached.add((self._next[child][c], 1))
        reached = frozenset((n, e) for n, e in reached if not e or self._reach[n] >= EDIT_FROM)
        number = self._number.get(reached)
        if number is None:
            number = self._number[reached] = len(self._sets)
            self._sets.append(reached)
            self._states.append({})
            done = [e for n, e in reached if self._final[n] and (not e or self._depth[n] >= EDIT_FROM)]
            self._accept.append(min(done, default=-1))
        self._states[state][c] = number
        return number

    def match(self, word: str) -> int:
        state, best = 0, -1
        for c in word:
            to = self._states[state].get(c)
            state = self._step(state, c) if to is None else to
            edits = self._accept[state]
            if edits == 0:
                return 0
            if edits == 1:
                best = 1
            if not self._sets[state]:
                break
        return best


def learn_stems(toxic: list[str], clean: list[str], min_texts: int = 3, by_chance: float = 5.0) -> list[str]:
    """Stems that toxic texts have and clean texts lack.

    A stem needs ``min_texts`` toxic texts, and enough of them that about
    ``by_chance`` stems at most would pass if labels were dealt at random.  It
    is as long as it can be without losing texts, so that a word's own
    beginning does not stand for the word.
    """
    toxic, clean = list(dict.fromkeys(toxic)), list(dict.fromkeys(clean))
    found: Counter = Counter()
    for text in toxic:
        words = {w for w in WORD.findall(text.lower()) if len(w) >= MIN_STEM}
        found.update({w[:n] for w in words for n in range(MIN_STEM, min(len(w), 14) + 1)})
    found = Counter({s: n for s, n in found.items() if n >= min_texts})
    against: Counter = Counter()
    for text in clean:
        words = {w for w in WORD.findall(text.lower()) if len(w) >= MIN_STEM}
        against.update({w[:n] for w in words for n in range(MIN_STEM, min(len(w), 14) + 1)} & found.keys())
    share = len(toxic) / max(len(toxic) + len(clean), 1)
    enough = np.log(max(len(found), 1) / by_chance) / -np.log(min(share, 0.9)) if share else 0
    strong = {s: n for s, n in found.items() if n >= enough and n > 20 * against[s]}
    longer: dict[str, int] = {}
    for s, n in strong.items():
        longer[s[:-1]] = max(longer.get(s[:-1], 0), n)
    stems: list[str] = []
    taken: set[str] = set()
    for s in sorted(strong, key=lambda s: (len(s), s)):
        if longer.get(s, 0) < 0.9 * strong[s] and not any(s[:n] in taken for n in range(MIN_STEM, len(s))):
            stems.append(s)
            taken.add(s)
    return stems


@dataclass
class ToxicityModel:
    """Lexicon stems and the weights of a text's context counts."""

    stems: list[str]
    weights: np.ndarray
    _automaton: StemAutomaton | None = field(default=None, repr=False)

    def __getstate__(self):
        return {"stems": self.stems, "weights": self.weights, "_automaton": None}

    def features(self, text: str | None) -> np.ndarray:
        """Exact and misspelled hits by context, per text and at their densest."""
        if self._automaton is None:
            self._automaton = StemAutomaton(self.stems)
        out = np.zeros(7)
        if not text:
            return out
        lowered = text.lower()
        kinds = {w: k for w in set(WORD.findall(lowered)) if (k := self._automaton.match(w)) >= 0}
        if not kinds:
            return out
        quotations = [m.span() for m in QUOTATION.finditer(lowered)]
        places, n, q = [], 0, 0
        for n, m in enumerate(WORD.finditer(lowered)):
            if m[0] in kinds:
                while q < len(quotations) and quotations[q][1] <= m.start():
                    q += 1
                places.append((n, kinds[m[0]], q < len(quotations) and quotations[q][0] < m.start()))
        at = np.array([p[0] for p in places])
        dense = (np.searchsorted(at, at + WINDOW, "right") - np.searchsorted(at, at - WINDOW)).max()
        exact = sum(k == 0 and not q for _, k, q in places)
        near = sum(k == 1 and not q for _, k, q in places)
        quoted = sum(q for *_, q in places)
        out[:] = (
            exact > 0, np.log1p(exact), near > 0, np.log1p(near), quoted > 0, np.log1p(dense - 1), len(at) / (n + 20)
        )
        return out

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-(self.features(text) @ self.weights[:-1] + self.weights[-1]))))


def fit_toxicity_model(toxic: list[str], clean: list[str], l2: float = 0.3) -> ToxicityModel:
    """Learn stems on half of the texts and weights on all of them.

    The other half shows how far stems can be trusted on unseen text.  Without toxic
    texts there is nothing to learn, and every text scores near 0.
    """
    if not toxic:
        return ToxicityModel(learn_stems([], []), np.array([0.0] * 7 + [-5.0]))
    halves = [(toxic[i::2], clean[i::2]) for i in (0, 1)]
    xs, ys = [], []
    for i in (0, 1):
        part = ToxicityModel(learn_stems(*halves[i]), np.zeros(8))
        for label, texts in ((1, halves[1 - i][0]), (0, halves[1 - i][1])):
            xs.extend(part.features(t) for t in texts)
            ys.extend([label] * len(texts))
    x = np.column_stack([np.array(xs).reshape(-1, 7), np.ones(len(xs))])
    y = np.array(ys, float)
    w = np.zeros(8)
    penalty = np.diag([l2] * 7 + [1e-3])
    for _ in range(25):  # Newton steps; the penalised loss is convex
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return ToxicityModel(learn_stems(toxic, clean), w)


def train_toxicity_model(labelled: DataFrame, max_toxic: int = 3000, max_clean: int = 6000) -> ToxicityModel:
    """Fit on at most so many documents of each label.

    ``labelled`` has ``doc_id``, ``text`` and ``toxic``, 0 or 1.
    """
    ids = sampled_ids(labelled, "toxic", {1: max_toxic, 0: max_clean})
    rows = (
        labelled.where(F.col("doc_id").isin(ids) & F.col("toxic").isin(0, 1))
        .select("doc_id", "text", "toxic")
        .distinct()
        .collect()
    )
    rows.sort(key=lambda r: (r.doc_id, r.toxic, r.text or ""))
    return fit_toxicity_model(*([r.text or "" for r in rows if r.toxic == y] for y in (1, 0)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the whole ``text``.

    A null or empty text is scored as one without hits.  All rows and columns
    are kept; a column already named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches):
        known = shared.value
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = pa.array([known.score(t.as_py()) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], names=[*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(rows, StructType([*kept.schema, StructField("score", DoubleType())]))
