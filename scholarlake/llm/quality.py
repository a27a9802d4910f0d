"""Quality scores from gradient-boosted trees over document statistics.

Trees are grown on histograms of the statistics and stored as flat arrays of
one complete binary tree each, so numpy walks a whole batch of texts through
all trees at once, one level at a time.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import labelled_sample, text_function

#: Labelled texts fitted on, per label value.
MAX_PER_LABEL = 6000
ROUNDS, DEPTH, RATE, BINS = 80, 4, 0.15, 64
#: Least total weight of second derivatives in a leaf, and its ridge penalty.
MIN_HESSIAN, RIDGE = 2.0, 1.0
KINDS = ("lower", "upper", "digit", "space", "other")


def kind_table() -> np.ndarray:
    """Kind of every code point: its position in ``KINDS``."""
    def kind(c: str) -> int:
        if c.isspace():
            return 3
        if c.isalpha():
            return 1 if c.isupper() else 0
        return 2 if c.isdigit() else 4
    return np.fromiter(map(kind, map(chr, range(0x110000))), np.uint8, 0x110000)


def statistics(text: str | None, kinds: np.ndarray) -> list[float]:
    """Statistics of a whole text; all zero for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * 16
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    shares = np.bincount(kinds[codes], minlength=5) / len(codes)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip()]
    n, pairs = len(words), set(zip(words, words[1:]))
    return [np.log1p(n), *shares.tolist(), lengths.mean(), lengths.std(), float(lengths.max() > 40),
            len(set(words)) / n, len(pairs) / max(1, n - 1), len(set(lines)) / len(lines), n / len(lines),
            sum(a == b for a, b in zip(words, words[1:])) / n,
            sum(not w[-1].isalnum() for w in words) / n, sum(not w[0].isalnum() for w in words) / n]


class Trees(NamedTuple):
    """``feature`` and ``threshold`` per inner node and ``leaf`` values, one row per tree."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for every row of ``x``."""
        tree, row = np.arange(len(self.leaf)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.leaf)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[row, self.feature[tree, node]] > self.threshold[tree, node])
        total = self.leaf[tree, node - (2 ** DEPTH - 1)].sum(axis=1) + self.base
        return 1 / (1 + np.exp(-total))


def best_splits(binned: np.ndarray, node: np.ndarray, n_nodes: int, grad: np.ndarray, hess: np.ndarray):
    """Gain, feature and bin of the best split of every node of one level."""
    best = np.zeros(n_nodes), np.zeros(n_nodes, np.int64), np.full(n_nodes, BINS)
    for j in range(binned.shape[1]):
        cell = node * BINS + binned[:, j]
        g = np.bincount(cell, grad, n_nodes * BINS).reshape(n_nodes, BINS).cumsum(axis=1)
        h = np.bincount(cell, hess, n_nodes * BINS).reshape(n_nodes, BINS).cumsum(axis=1)
        g_all, h_all = g[:, -1:], h[:, -1:]
        gain = g ** 2 / (h + RIDGE) + (g_all - g) ** 2 / (h_all - h + RIDGE) - g_all ** 2 / (h_all + RIDGE)
        gain[(h < MIN_HESSIAN) | (h_all - h < MIN_HESSIAN)] = 0
        at = gain.argmax(axis=1)
        top = gain[np.arange(n_nodes), at]
        better = top > best[0] + 1e-9
        for kept, new in zip(best, (top, j, at)):
            kept[better] = new[better] if isinstance(new, np.ndarray) else new
    return best


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Trees:
    """Boost ``ROUNDS`` trees on the logistic loss."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    share = np.clip(np.average(y, weights=weight), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** DEPTH - 1
    feature, threshold = np.zeros((ROUNDS, inner), np.int64), np.full((ROUNDS, inner), np.inf)
    leaf, total = np.zeros((ROUNDS, inner + 1)), np.full(len(y), base)
    for tree in range(ROUNDS):
        p = 1 / (1 + np.exp(-total))
        grad, hess, node = weight * (p - y), weight * p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(DEPTH):
            first = 2 ** level - 1
            _, split, at = best_splits(binned, node, first + 1, grad, hess)
            feature[tree, first: 2 * first + 1] = split
            threshold[tree, first: 2 * first + 1] = [edges[j][b] if b < len(edges[j]) else np.inf for j, b in zip(split, at)]
            node = 2 * node + (binned[np.arange(len(y)), split[node]] > at[node])
        leaf[tree] = -RATE * np.bincount(node, grad, inner + 1) / (np.bincount(node, hess, inner + 1) + RIDGE)
        total += leaf[tree, node]
    return Trees(feature, threshold, leaf, base)


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str) -> Trees:
    """Fit on the statistics of a bounded sample of labelled texts; without any, every score is 0.5."""
    rows, share = labelled_sample(docs, labels, id_col, text_col, label_col, MAX_PER_LABEL)
    measure = text_function("array<double>", lambda: lambda texts, k=kind_table(): pd.Series([statistics(t, k) for t in texts]))
    found = rows.select(measure(F.col("text")).alias("x"), "label").collect()
    if not found:
        return Trees(np.zeros((1, 2 ** DEPTH - 1), np.int64), np.zeros((1, 2 ** DEPTH - 1)), np.zeros((1, 2 ** DEPTH)), 0.0)
    y = np.array([r.label for r in found], float)
    return fit(np.array([r.x for r in found]), y, np.array([share.get(int(v), 1.0) for v in y]))


def score(text: Column, trees: Trees) -> Column:
    """Quality of a whole text from 0 to 1; null and empty texts are scored by their all-zero statistics."""
    def start():
        kinds = kind_table()
        return lambda texts: pd.Series(trees.score(np.array([statistics(t, kinds) for t in texts]).reshape(-1, 16)))
    return text_function("double", start)(text)
