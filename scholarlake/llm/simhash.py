"""SimHash near-duplicate groups.

Texts whose 64-bit fingerprints differ in at most ``max_distance`` bits are
linked; a group is everything reachable over links.

* Copies collapse first: only distinct fingerprints are compared.
* A fingerprint is cut into ``max_distance + 2`` blocks of bits. Two linked
  fingerprints agree in at least two whole blocks, so rows are dealt by every
  pair of blocks and no link is missed.
* Inside a bucket, bit planes are stored vertically, one long integer per bit
  position. Comparing every row with the one ``d`` places further is then 64
  shifted XORs, added up in carry-save counters for all rows at once, and a
  bucket is abandoned as soon as every comparison exceeds the radius.
* Buckets return a spanning star of their links instead of all pairs, and
  stars are merged to groups by alternating star contraction.
"""

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.common import ASCII_LOWER, text_function, utf8
from scholarlake.llm.components import connected_components
from scholarlake.session import checkpoint

#: Rows of whole buckets that a task compares at a time.
COMPARED_ROWS = 100_000


def fingerprint_of(text: str | None, shingle: int) -> int:
    """Bitwise majority over the XXH64 hashes of a text's word shingles."""
    words = utf8(text).translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist())
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), np.uint64, n)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """The fingerprint of a whole text as a 64-bit long; zero without words."""
    def start():
        def work(texts: list) -> pd.Series:
            return pd.Series(np.array([fingerprint_of(t, shingle) for t in texts], np.uint64).view(np.int64))
        return work
    return text_function("long", start)(text)


def plane_integers(prints: np.ndarray) -> list[int]:
    """Bit planes: integer ``b`` holds bit ``b`` of every row, row 0 lowest."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(len(prints), 8), axis=1, bitorder="little")
    packed = np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little")
    return [int.from_bytes(row.tobytes(), "little") for row in packed]


def within(planes: list[int], d: int, alive: int, radius: int) -> int:
    """Rows (as set bits) at most ``radius`` bits away from the row ``d`` places on.

    ``counters[k]`` holds bit k of every row's running distance. Rows leave
    ``alive`` once their distance exceeds the radius.
    """
    counters = [0] * (radius + 1).bit_length()
    limit = radius + 1
    for plane in planes:
        carry = (plane ^ (plane >> d)) & alive
        for k in range(len(counters)):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
            if not carry:
                break
        over = alive
        for k, c in enumerate(counters):
            over &= c if limit >> k & 1 else ~c
        alive &= ~over
        if not alive:
            break
    return alive


def set_bits(mask: int, n: int) -> np.ndarray:
    raw = np.frombuffer(mask.to_bytes((n + 7) // 8, "little"), np.uint8)
    return np.flatnonzero(np.unpackbits(raw, bitorder="little")[:n])


def bucket_roots(keys: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """For rows sorted by bucket key, the first row each is connected to inside its bucket."""
    root = np.arange(len(keys))

    def find(rows: np.ndarray) -> np.ndarray:
        while True:
            up = root[rows]
            if np.array_equal(up, root[up]):
                return up
            root[rows] = root[up]

    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    length = np.repeat(np.diff(edges), np.diff(edges))
    rows, d = np.arange(len(keys)), 1
    while True:
        # Rows of buckets too short for this distance drop out.
        rows = rows[length[rows] > d]
        if not len(rows):
            return find(np.arange(len(keys)))
        planes, here = plane_integers(prints[rows]), keys[rows]
        for d in range(d, 2 * d):
            if d >= len(rows):
                break
            same = np.packbits(here[:-d] == here[d:], bitorder="little").tobytes()
            near = within(planes, d, int.from_bytes(same, "little"), radius)
            if near:
                at = set_bits(near, len(rows))
                a, b = find(rows[at]), find(rows[at + d])
                while (a != b).any():
                    np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
                    a, b = find(a), find(b)
        d += 1


def links(prints: DataFrame, radius: int) -> DataFrame:
    """(src, dst): spanning links between the ``node`` ids of distinct fingerprints."""
    blocks = radius + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])
    dealt = prints.select("node", "print", F.explode(keys).alias("key")).repartition("key").sortWithinPartitions("key")

    def compare(batches):
        held, n, enough = [], 0, COMPARED_ROWS
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= enough:
                rows = pd.concat(held, ignore_index=True)
                cut = int(np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]))
                yield stars(rows.iloc[:cut])
                held, n = [rows.iloc[cut:]], len(rows) - cut
                enough = max(COMPARED_ROWS, 2 * n)
        if held:
            yield stars(pd.concat(held, ignore_index=True))

    def stars(rows: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame({"src": [], "dst": []}, dtype=np.int64)
        node = rows["node"].to_numpy()
        top = bucket_roots(rows["key"].to_numpy(), rows["print"].to_numpy().view(np.uint64), radius)
        linked = top != np.arange(len(top))
        return pd.DataFrame({"src": node[linked], "dst": node[top[linked]]})

    return dealt.mapInPandas(compare, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_distance: int = 4) -> DataFrame:
    """One row per document: id, ``print`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's
    own id included. Null and wordless texts have fingerprint zero and link
    like any other. An empty table gives an empty result; ids must be unique
    integers.
    """
    spark = docs.sparkSession
    marked = checkpoint(docs.select(F.col(id_col).cast("long").alias("id"),
                                    fingerprint(F.col(text_col), shingle).alias("print")), spark, "simhash")
    prints = checkpoint(marked.groupBy("print").agg(F.min("id").alias("node")), spark, "simhash")
    groups = connected_components(links(prints, max_distance), spark)
    resolved = (prints.join(groups, "node", "left")
                .select("print", F.coalesce("component", "node").alias("component_id")))
    return marked.join(resolved, "print").select(F.col("id").alias(id_col), "print", "component_id")
