"""Benchmark decontamination with an FM-index per shard of documents.

A test phrase is ``WINDOW`` consecutive words of a benchmark item, or the whole
item when it is shorter. Every batch of documents becomes one shard:

1. Words become numbers. A word that no phrase holds cannot lie inside an
   occurrence, so it only separates; stretches between separators that are
   shorter than the shortest phrase are dropped. The index covers the rest,
   which is every place where an occurrence is possible.
2. The shard's Burrows-Wheeler transform is kept in a wavelet tree, whose
   ranks drive backward search for all phrases at once.
3. Occurrences are located from sampled suffix positions, and their spans
   merged per document.

The benchmark is taken in blocks of bounded size; each block is shipped to the
tasks and scanned by the same pass over the documents.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import ASCII_LOWER, text_function, utf8

#: Consecutive words that make a match.
WINDOW = 10
#: Characters of benchmark text shipped to the tasks at a time.
BLOCK_CHARS = 16 << 20
#: Every how many text positions a suffix position is kept.
SAMPLE = 16
#: A-Z to lower case; ASCII that is neither letter nor digit to a space.
WORD_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in ASCII_LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return utf8(text).translate(WORD_BYTES).split()


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Suffix order by prefix doubling."""
    rank = np.unique(text, return_inverse=True)[1].astype(np.int64)
    n, step = len(text), 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[:-step] = rank[step:] + 1
        key = rank * (n + 1) + ahead
        order = np.argsort(key, kind="stable")
        rank[order] = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        if rank[order[-1]] == n - 1 or step >= n:
            return order
        step *= 2


class WaveletTree:
    """Ranks of symbols in a sequence, one bit vector per bit of a symbol, highest first."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max()).bit_length())
        self.ones, self.zeros = [], []
        for b in reversed(range(self.bits)):
            bit = symbols >> b & 1
            self.ones.append(np.concatenate(([0], np.cumsum(bit))))
            self.zeros.append(len(bit) - int(bit.sum()))
            symbols = np.concatenate((symbols[bit == 0], symbols[bit == 1]))

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end, for many pairs at once."""
        start = np.zeros_like(end)
        for level, b in enumerate(reversed(range(self.bits))):
            ones, zeros = self.ones[level], self.zeros[level]
            one = (symbol >> b & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            end = np.where(one, zeros + ones[end], end - ones[end])
        return end - start


class FMIndex:
    """Finds number sequences in a text of numbers.

    Numbers are stored one higher, which leaves 0 for the end of the text. Only
    with an end that occurs once do steps back stay right across separators.
    """

    def __init__(self, text: np.ndarray):
        text = np.append(text + 1, 0)
        order = suffix_array(text)
        self.last = text[order - 1]
        self.tree = WaveletTree(self.last)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text))))
        self.sampled = order % SAMPLE == 0
        self.slot = np.cumsum(self.sampled) - 1
        self.position = order[self.sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of every row of ``phrases`` (one phrase each, equal lengths)."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1] + 1:
            known = symbol < len(self.before) - 1
            symbol = np.where(known, symbol, 0)
            low = self.before[symbol] + self.tree.rank(symbol, low)
            high = np.where(known, self.before[symbol] + self.tree.rank(symbol, high), low)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, walking back to a sampled one."""
        found = np.zeros(len(rows), np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            hit = self.sampled[rows]
            found[open_[hit]] = self.position[self.slot[rows[hit]]] + steps
            open_, rows = open_[~hit], rows[~hit]
            symbol = self.last[rows]
            rows = self.before[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return found


def phrases_of(items: list[tuple[str, str | None]], window: int) -> dict[tuple[bytes, ...], list[str]]:
    """Every test phrase with the ids of the items that hold it."""
    phrases: dict[tuple[bytes, ...], list[str]] = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            holders = phrases.setdefault(tuple(words[i: i + window]), [])
            if item not in holders:
                holders.append(item)
    return phrases


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int) -> Iterator[dict]:
    """Test phrases of the benchmark in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        block.append((row[0], row[1]))
        size += len(row[1] or "")
        if size >= BLOCK_CHARS:
            yield phrases_of(block, window)
            block, size = [], 0
    if block or not size:
        yield phrases_of(block, window)


class Scanner:
    """Finds one block of test phrases in batches of texts."""

    def __init__(self, phrases: dict[tuple[bytes, ...], list[str]]):
        vocabulary = sorted({word for phrase in phrases for word in phrase})
        self.number = {word: i + 1 for i, word in enumerate(vocabulary)}
        self.by_length: dict[int, tuple[np.ndarray, list]] = {}
        for length in sorted(set(map(len, phrases))):
            rows = [p for p in phrases if len(p) == length]
            coded = np.array([[self.number[w] for w in p] for p in rows], np.int64)
            self.by_length[length] = coded, [phrases[p] for p in rows]
        self.shortest = min(self.by_length, default=1)

    def scan(self, texts: list) -> pd.DataFrame:
        number, codes, lengths = self.number.get, [], np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            words = words_of(text)
            lengths[i] = len(words)
            codes += [number(w, 0) for w in words]
            codes.append(0)
        spans = [[] for _ in texts]
        items = [set() for _ in texts]
        for doc, start, end, holders in self.occurrences(np.array(codes, np.int64), lengths):
            items[doc].update(holders)
            if spans[doc] and start <= spans[doc][-1]["stop"]:
                spans[doc][-1]["stop"] = max(end, spans[doc][-1]["stop"])
            else:
                spans[doc].append({"start": start, "stop": end})
        return pd.DataFrame({"n_words": lengths, "spans": spans, "items": [sorted(i) for i in items]})

    def occurrences(self, codes: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int, int, list[str]]]:
        """(text, first word, word after the last, item ids) of all occurrences, in order."""
        # Stretches of phrase words long enough to hold the shortest phrase, each with its terminator.
        zero = np.flatnonzero(codes == 0)
        run = np.diff(np.concatenate(([-1], zero))) - 1
        long = run >= self.shortest
        if not long.any() or not self.by_length:
            return []
        size = run[long] + 1
        shift = (zero[long] - run[long]) - np.concatenate(([0], np.cumsum(size)[:-1]))
        origin = np.arange(size.sum()) + np.repeat(shift, size)
        index = FMIndex(codes[origin])
        base = np.concatenate(([0], np.cumsum(lengths + 1)))
        out = []
        for length, (coded, holders) in self.by_length.items():
            low, high = index.search(coded)
            hits = high - low
            phrase = np.repeat(np.arange(len(coded)), hits)
            rows = np.arange(hits.sum()) + np.repeat(low - np.concatenate(([0], np.cumsum(hits)[:-1])), hits)
            at = origin[index.locate(rows)]
            doc = np.searchsorted(base, at, "right") - 1
            start = at - base[doc]
            out += [(d, s, s + length, holders[p]) for d, s, p in zip(doc.tolist(), start.tolist(), phrase.tolist())]
        return sorted(out, key=lambda hit: hit[:2])


def find_benchmark(text: Column, benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text",
                   window: int = WINDOW) -> Column:
    """Struct of ``n_words``, ``spans`` (merged word ranges to remove) and ``items`` (ids as text, sorted).

    Null and wordless texts, and any text against an empty benchmark, have no
    spans and no items.
    """
    schema = "n_words long, spans array<struct<start:long,stop:long>>, items array<string>"
    found = []
    for phrases in benchmark_blocks(benchmark, id_col, text_col, window):
        shipped = benchmark.sparkSession.sparkContext.broadcast(phrases)
        found.append(text_function(schema, lambda shipped=shipped: Scanner(shipped.value).scan)(text))
    if len(found) == 1:
        return found[0]
    return F.struct(found[0]["n_words"].alias("n_words"),
                    merge_spans(F.flatten(F.array(*[f["spans"] for f in found]))).alias("spans"),
                    F.array_sort(F.array_distinct(F.flatten(F.array(*[f["items"] for f in found])))).alias("items"))


def merge_spans(spans: Column) -> Column:
    """Join overlapping and touching ranges."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["stop"], span["stop"]).alias("stop"))
        return (F.when(F.size(done) == 0, F.array(span))
                .when(span["start"] <= last["stop"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(F.array_sort(spans), F.slice(spans, 1, 0), add)
