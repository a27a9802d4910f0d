"""Language identification with a string kernel.

A text is cut into windows of ``WINDOW`` characters. A window is represented
by the set of letter n-grams of length 1 to 3 it contains (blended spectrum,
presence only), hashed to ``DIMS`` columns. The kernel of two windows is the
normalised number of shared n-grams. A bounded set of landmark windows gives
a Nystroem approximation of that kernel, on which one-versus-rest kernel
ridge regression is fitted.

The kernel against the landmarks is a matrix product ``X @ L.T`` and the
model another one, so both fold into one ``DIMS x languages`` matrix, and a
batch of windows is scored by a single product.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import sample_per_label, text_function

DIMS = 8192
WINDOW = 1024
#: Labelled windows fitted on, over all languages, and landmarks among them.
MAX_WINDOWS = 4000
LANDMARKS = 400
RIDGE = 1e-3
#: Windows scored by one matrix product; bounds its memory to 4 MB.
BLOCK = 128
UNDETERMINED = "und"


def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def presence(codes: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Unit-length n-gram presence vectors, one per window.

    ``codes`` are code points with every non-letter as a space, ``rows`` the
    window each belongs to.
    """
    x = np.zeros((n_rows, DIMS), np.float32)
    flat = x.reshape(-1)
    gram = np.zeros(len(codes), np.uint32)
    base = rows * DIMS
    for n in range(3):
        gram = gram[: len(codes) - n] * np.uint32(0x01000193) + codes[n:] + np.uint32(n + 1)
        column = (gram * np.uint32(0x9E3779B1)) >> np.uint32(19)
        flat[base[: len(column)] + column] = 1
    return x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1))


def windows(texts: list, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts, their windows, each window's text and each text's letter count."""
    codes, rows, owner, n_letters, first = [], [], [], np.zeros(len(texts), np.int64), 0
    for i, text in enumerate(texts):
        c = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        is_letter = letters[c]
        n_letters[i] = np.count_nonzero(is_letter)
        if not n_letters[i]:
            continue
        codes.append(np.where(is_letter, c, np.uint32(32)))
        rows.append(first + np.arange(len(c)) // WINDOW)
        count = -(-len(c) // WINDOW)
        owner.append(np.full(count, i))
        first += count
    if not codes:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64), n_letters
    return np.concatenate(codes), np.concatenate(rows), np.concatenate(owner), n_letters


def fit(texts: list[str], labels: list[str]) -> tuple[list[str], np.ndarray]:
    """Languages and the folded ``DIMS x languages`` score matrix.

    With no usable text, an empty list of languages.
    """
    letters = letter_table()
    codes, rows, owner, _ = windows(texts, letters)
    if not len(codes):
        return [], np.zeros((DIMS, 0), np.float32)
    x = presence(codes, rows, len(owner))
    names = sorted(set(labels))
    y = np.array([[1.0 if labels[o] == name else -1.0 for name in names] for o in owner])
    rng = np.random.default_rng(42)
    marks = x[rng.permutation(len(x))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    phi = (x @ marks.T) @ root
    weights = np.linalg.solve(phi.T @ phi + RIDGE * len(x) * np.eye(phi.shape[1]), phi.T @ y)
    return names, (marks.T @ (root @ weights)).astype(np.float32)


def train(docs: DataFrame, id_col: str, text_col: str, label_col: str) -> tuple[list[str], np.ndarray]:
    """Fit on one window from each of a bounded sample of labelled rows."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
    rows = rows.filter(F.col("label").isNotNull() & F.col("text").isNotNull())
    n_labels = max(1, rows.select("label").distinct().count())
    spare = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("id"), spare) + 1).cast("int")
    picked = (sample_per_label(rows, "id", "label", max(1, MAX_WINDOWS // n_labels))
              .select(F.col("text").substr(start, F.lit(WINDOW)).alias("window"), "label").collect())
    return fit([r.window for r in picked], [r.label for r in picked])


def predict(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for a whole text.

    A null or letterless text, or a model without languages, gives ``und``
    and 0. Every window counts, weighted equally.
    """
    names, matrix = model

    def start():
        letters = letter_table()

        def score(texts: list) -> pd.DataFrame:
            codes, rows, owner, n_letters = windows(texts, letters)
            total = np.zeros((len(texts), max(1, len(names))))
            for a in range(0, len(owner), BLOCK):
                b = min(a + BLOCK, len(owner))
                lo, hi = np.searchsorted(rows, [a, b])
                np.add.at(total, owner[a:b], presence(codes[lo:hi], rows[lo:hi] - a, b - a) @ matrix
                          if names else 0.0)
            mean = total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[:, None]
            known = (n_letters > 0) & bool(names)
            best = mean.argmax(axis=1)
            return pd.DataFrame({
                "lang_pred": [names[k] if ok else UNDETERMINED for k, ok in zip(best, known)],
                "score": np.where(known, np.clip((mean.max(axis=1) + 1) / 2, 0, 1), 0.0)})
        return score
    return text_function("lang_pred string, score double", start)(text)
