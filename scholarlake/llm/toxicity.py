"""Toxicity scores from a learned lexicon, misspellings included.

* The lexicon holds words, and open stems such as ``abus*``, that labelled
  toxic texts use far more often than others.
* It is stored as a trie, intersected with a Levenshtein automaton: a single
  walk over the letters of a word finds every entry at most one edit away.
  Each distinct word is matched once per task.
* The words around a match tell quotation from abuse: a match between
  quotation marks or beside a reporting word counts as quoted, one that
  addresses the reader as aimed at them.
* Logistic regression turns the counts into a score.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import labelled_sample, text_function

#: Labelled texts fitted on, per label value; one half gives the lexicon, the other the weights.
MAX_PER_LABEL = 6000
#: Least number of toxic texts behind an entry, and how much likelier than in other texts it must be.
MIN_TEXTS, MIN_RATIO = 5, 8.0
#: Letters of an open stem.
STEMS = range(5, 9)
#: Shortest entry for which one edit is allowed.
FUZZY_FROM = 5
#: Characters looked at on each side of a match.
CONTEXT = 48
CACHE_SIZE = 1_000_000
WORD = re.compile(r"\w+")
QUOTES = re.compile("[\"«»“”„]")
REPORTED = re.compile(r"\b(said|says|wrote|writes|called|quoted?|word|term|dit|écrit|mot|sagte|schrieb|wort|dijo|escribió|palabra)\b")
ADDRESSED = re.compile(r"\b(you|your|you're|tu|toi|vous|du|dich|sie|usted|eres)\b")
FEATURES = 7


class State:
    """Trie nodes reached with the edits spent on the way, and the match if a word ends here."""

    def __init__(self, places: list[tuple[dict, int]], stem: float | None):
        self.places, self.stem, self.onward = places, stem, {}
        found = [] if stem is None else [(0, stem)]
        for node, edits in places:
            if edits == 0 and "word" in node:
                found.append((0, node["word"]))
            # One edit: spent already, or the entry's last letter is missing.
            near = [node] if edits else [child for letter, child in node.items() if len(letter) == 1]
            found += [(-1, entry["near"]) for entry in near if "near" in entry]
        best = max(found, default=None)
        self.match = best and (best[1], -best[0])


class Lexicon:
    """Levenshtein automaton of radius one intersected with the trie of entries (``stem*`` for open stems).

    A state is built when a word first leads to it, so matching a word is one
    lookup per letter, and ends where no entry is in reach any more.
    """

    def __init__(self, weights: dict[str, float]):
        root: dict = {}
        for entry, weight in weights.items():
            node, fuzzy = root, not entry.endswith("*") and len(entry) >= FUZZY_FROM
            for letter in entry.rstrip("*"):
                if fuzzy:
                    node["onto near"] = True
                node = node.setdefault(letter, {})
            node["stem" if entry.endswith("*") else "word"] = weight
            if fuzzy:
                node["near"] = weight
        self.states: dict[tuple, State] = {}
        self.start = self.state([(root, 0)], None)

    def state(self, places: list[tuple[dict, int]], stem: float | None) -> State:
        """The one state for these places; those from which an edit leads nowhere drop out."""
        useful = {(id(node), edits): (node, edits) for node, edits in places
                  if not edits or "near" in node or "onto near" in node}
        stems = [node["stem"] for node, edits in useful.values() if not edits and "stem" in node]
        stem = max(stems + ([] if stem is None else [stem]), default=None)
        key = frozenset(useful), stem
        if key not in self.states:
            self.states[key] = State(list(useful.values()), stem)
        return self.states[key]

    def step(self, state: State, letter: str) -> State:
        """Read one more letter: as it is, or as the one extra, replaced or preceded by a missing letter."""
        places = []
        for node, edits in state.places:
            if letter in node:
                places.append((node[letter], edits))
            if not edits:
                places.append((node, 1))
                for other, child in node.items():
                    if len(other) == 1:
                        places.append((child, 1))
                        if letter in child:
                            places.append((child[letter], 1))
        return self.state(places, state.stem)

    def match(self, word: str) -> tuple[float, int] | None:
        """Weight and edit distance of the best entry for a word, exact ones first."""
        state = self.start
        for letter in word:
            onward = state.onward.get(letter)
            if onward is None:
                onward = state.onward[letter] = self.step(state, letter)
            state = onward
            if not state.places:
                break
        return state.match


class Scanner:
    """Counts of lexicon matches per text; every distinct word is matched once."""

    def __init__(self, weights: dict[str, float]):
        self.lexicon, self.known, self.hits = Lexicon(weights), set(), {}

    def features(self, text: str | None) -> list[float]:
        lower = (text or "").lower()
        words = WORD.findall(lower)
        distinct = set(words)
        if len(self.known) > CACHE_SIZE:
            self.known, self.hits = set(), {}
        for word in distinct - self.known:
            if found := self.lexicon.match(word):
                self.hits[word] = found
        self.known |= distinct
        out = np.zeros(FEATURES)
        if not self.hits.keys().isdisjoint(distinct):
            for at in WORD.finditer(lower):
                if found := self.hits.get(at[0]):
                    self.add(out, found, lower[max(0, at.start() - CONTEXT): at.start()], lower[at.end(): at.end() + CONTEXT])
        return [*np.log1p(out[:5]), out[5], 100 * out[6] / max(len(words), 100)]

    @staticmethod
    def add(out: np.ndarray, found: tuple[float, int], left: str, right: str) -> None:
        weight, edits = found
        quoted = QUOTES.search(left) and QUOTES.search(right) or REPORTED.search(left[-24:])
        if quoted:
            out[2] += weight
            return
        out[edits] += weight
        out[3] += edits == 0
        out[4] += bool(ADDRESSED.search(left) or ADDRESSED.search(right))
        out[5] = max(out[5], weight / (1 + edits))
        out[6] += edits == 0


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Entries with their log ratio of use, from (text, label) rows."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), 1))
    stems = [F.transform(F.filter(F.col("words"), lambda w, k=k: F.length(w) > k),
                         lambda w, k=k: F.concat(F.substring(w, 1, k), F.lit("*"))) for k in STEMS]
    used = (rows.select("label", words.alias("words"))
            .select("label", F.explode(F.array_distinct(F.concat("words", *stems))).alias("entry")))
    size = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    if not size.get(1) or not size.get(0):
        return {}
    ratio = (F.col("toxic") / size[1]) / ((F.col("other") + 0.5) / size[0])
    counted = (used.groupBy("entry").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
               .filter((F.col("toxic") >= MIN_TEXTS) & (ratio >= MIN_RATIO) & (F.length("entry") > 3))
               .select("entry", F.log(ratio).alias("weight")))
    return {r.entry: r.weight for r in counted.collect()}


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton steps; the last one is the intercept."""
    x = np.column_stack((x, np.ones(len(x))))
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty @ w
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + penalty, slope)
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[dict, np.ndarray]:
    """Lexicon and score weights from a bounded sample of labelled texts.

    Without labelled rows of both values the lexicon is empty and every score
    is the share of toxic labels.
    """
    rows, share = labelled_sample(docs, labels, id_col, text_col, label_col, MAX_PER_LABEL)
    half = F.pmod(F.xxhash64(F.lit("half"), "id"), F.lit(2))
    lexicon = learn_lexicon(rows.filter(half == 0))
    counts = text_function("array<double>", lambda: lambda texts, s=Scanner(lexicon): pd.Series(list(map(s.features, texts))))
    found = rows.filter(half == 1).select(counts(F.col("text")).alias("x"), "label").collect()
    if not found:
        return {}, np.array([0.0] * FEATURES + [-3.0])
    y = np.array([r.label for r in found], float)
    return lexicon, logistic(np.array([r.x for r in found]), y, np.array([share.get(int(v), 1.0) for v in y]))


def score(text: Column, model: tuple[dict, np.ndarray]) -> Column:
    """Toxicity of a whole text from 0 to 1; null and empty texts get the score of a text without matches."""
    lexicon, weights = model

    def start():
        scanner = Scanner(lexicon)

        def work(texts: list) -> pd.Series:
            x = np.array([scanner.features(t) for t in texts]).reshape(-1, FEATURES)
            return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30))))
        return work
    return text_function("double", start)(text)
