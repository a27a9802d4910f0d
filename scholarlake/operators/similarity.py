"""Cosine similarity between paper embeddings.

Both searches share one primitive, :func:`blocked_pairs`. Rows carry a group
key; each group is cut into hash sub-blocks of bounded size and every pair
of sub-blocks is scored in one task as a numpy Gram matrix, emitting only
the pairs above the threshold. A group never lands whole in one task, so a
hot group (a third of all rows in one bucket) is spread over many tasks.

* ``similar_pairs`` is exact: all usable vectors form a single group.
* ``similar_pairs_lsh`` is the approximate path for large inputs: banded
  sign-random-projection signatures (SimHash) put vectors into buckets, and
  only vectors sharing a bucket are compared. The cosine of every returned
  pair is exact, so no pair at or below the threshold is returned.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The grouped and batch functions below run in Python workers, where this
# package need not be installed: ship them by value, not by import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIM = 768
#: Sub-blocks of a group before they grow, and how many times they may.
BLOCKS = 8
PAIR_SCHEMA = "arxiv_id_1 string, arxiv_id_2 string, similarity double"


def norm(col: Column) -> Column:
    return F.sqrt(F.aggregate(col, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def cosine(a: Column, b: Column) -> Column:
    return dot(a, b) / (norm(a) * norm(b))


def usable_vectors(vectors: DataFrame, dim: int = DIM, nonzero: bool = True) -> DataFrame:
    """Non-null vectors of ``dim`` values, optionally not all zero."""
    ok = F.col("embedding").isNotNull() & (F.size("embedding") == dim)
    if nonzero:
        ok = ok & F.exists("embedding", lambda x: x != 0)
    return vectors.filter(ok)


def unit_features(vectors: DataFrame) -> DataFrame:
    """(arxiv_id, embedding, features) with ``features`` the unit-length ML vector."""
    raw = vectors.select("arxiv_id", "embedding",
                         array_to_vector(F.transform("embedding", lambda x: x.cast("double"))).alias("_raw"))
    return Normalizer(inputCol="_raw", outputCol="features", p=2.0).transform(raw).drop("_raw")


def usable_unit_features(vectors: DataFrame, dim: int = DIM) -> DataFrame:
    """Usable vectors with unit ML features, written to a shared table first.

    Writing them out guarantees the length filter has run before any model
    UDF sees a vector, and later stages read the table instead of
    recomputing it.
    """
    from scholarlake.session import checkpoint

    return checkpoint(unit_features(usable_vectors(vectors, dim)), vectors.sparkSession, "unit-vectors")


def _unit_matrix(embeddings) -> np.ndarray:
    m = np.stack([np.asarray(e, dtype=np.float64) for e in embeddings])
    lengths = np.linalg.norm(m, axis=1, keepdims=True)
    return m / np.where(lengths == 0, 1.0, lengths)


def _score_tasks(threshold: float, keep: int | None):
    """Scores every sub-block pair that one task holds.

    Rows are tagged with their group, the sub-block pair (_a, _b) and their
    own sub-block ``_sub``; many small pairs share a task, so tiny buckets
    do not each pay a Python round trip.
    """

    def best(found: pd.DataFrame) -> pd.DataFrame:
        if keep is None or len(found) <= keep:
            return found
        return found.sort_values(["similarity", "arxiv_id_1", "arxiv_id_2"], ascending=[False, True, True]).head(keep)

    def pair_scores(pdf: pd.DataFrame, a: int, b: int):
        left = pdf[pdf["_sub"] == a]
        right = left if a == b else pdf[pdf["_sub"] == b]
        if left.empty or right.empty:
            return
        x = _unit_matrix(left["embedding"])
        y = x if a == b else _unit_matrix(right["embedding"])
        # Some rows at a time, so that no matrix of all scores is held.
        for start in range(0, len(x), 1024):
            skip = start if a == b else 0
            sims = x[start:start + 1024] @ y[skip:].T
            above = sims > threshold
            li, ri = np.nonzero(np.triu(above, k=1) if a == b else above)
            ids_l = left["arxiv_id"].to_numpy()[li + start]
            ids_r = right["arxiv_id"].to_numpy()[ri + skip]
            out = pd.DataFrame({"arxiv_id_1": np.where(ids_l < ids_r, ids_l, ids_r),
                                "arxiv_id_2": np.where(ids_l < ids_r, ids_r, ids_l), "similarity": sims[li, ri]})
            yield best(out[out["arxiv_id_1"] != out["arxiv_id_2"]])

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = [part for k, sub in pdf.groupby(["_group", "_a", "_b"], sort=False)
                 for part in pair_scores(sub, int(k[1]), int(k[2])) if not part.empty]
        if not parts:
            return pd.DataFrame({"arxiv_id_1": pd.Series([], dtype=object), "arxiv_id_2": pd.Series([], dtype=object),
                                 "similarity": pd.Series([], dtype=float)})
        return best(pd.concat(parts, ignore_index=True))

    return score


def blocked_pairs(rows: DataFrame, threshold: float, block_rows: int = 2048,
                  keep_per_task: int | None = None, tasks: int | None = None,
                  single_group: bool = False) -> DataFrame:
    """Pairs of rows of the same ``_group`` whose cosine exceeds ``threshold``.

    ``rows`` holds (_group, arxiv_id, embedding). A group of n rows is cut
    into ceil(n / block_rows) hash sub-blocks, but no more than ``BLOCKS``
    until they hold ``BLOCKS`` times ``block_rows``; each row is sent to every
    sub-block pair it belongs to, so once to every sub-block. A group that fits in one block is packed
    with other small groups into one of ``tasks`` grouped tasks (default:
    the session's shuffle partitions); every sub-block pair of a larger
    group is a task of its own, so no task holds more than two blocks of it.
    ``keep_per_task`` keeps only that many best pairs per task, which is
    exact for a global top-k of that size. With ``single_group`` the row
    count is a scalar subquery rather than a join on the group key.
    """
    tasks = tasks or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if single_group:
        sized = rows.withColumn("_n", rows.select(F.count(F.lit(1))).scalar())
    else:
        sized = rows.join(rows.groupBy("_group").agg(F.count(F.lit(1)).alias("_n")), "_group")
    blocks = F.greatest(F.lit(1), F.least(F.ceil(F.col("_n") / block_rows), F.lit(BLOCKS)),
                        F.ceil(F.col("_n") / (BLOCKS * block_rows))).cast("int")
    tagged = (sized
              .withColumn("_blocks", blocks)
              .withColumn("_sub", F.pmod(F.xxhash64("arxiv_id"), F.col("_blocks")).cast("int"))
              .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
              .withColumn("_a", F.least("_sub", "_other"))
              .withColumn("_b", F.greatest("_sub", "_other"))
              .withColumn("_task", F.when(F.col("_blocks") == 1, F.pmod(F.xxhash64("_group"), F.lit(tasks)))
                          .otherwise(F.xxhash64("_group", "_a", "_b")))
              .select("_task", "_group", "_a", "_b", "_sub", "arxiv_id", "embedding"))
    return tagged.groupBy("_task").applyInPandas(_score_tasks(threshold, keep_per_task), PAIR_SCHEMA)


def similar_pairs(vectors: DataFrame, threshold: float = 0.8, k: int | None = 100,
                  block_rows: int = 2048) -> DataFrame:
    """Exact pairs with cosine above ``threshold``; the ``k`` most similar when
    ``k`` is given (ties by the two ids)."""
    rows = usable_vectors(vectors).select(F.lit(0).alias("_group"), "arxiv_id", "embedding")
    pairs = blocked_pairs(rows, threshold, block_rows, keep_per_task=k, single_group=True)
    ordered = pairs.orderBy(F.desc("similarity"), "arxiv_id_1", "arxiv_id_2")
    return ordered.limit(k) if k is not None else ordered


def _simhash_bands(dim: int, bands: int, bits: int, seed: int):
    """Band keys of each vector: signs of ``bands * bits`` seeded random projections."""

    def signatures(batches):
        planes = np.random.default_rng(seed).standard_normal((dim, bands * bits))
        weights = 1 << np.arange(bits, dtype=np.int64)
        for pdf in batches:
            if pdf.empty:
                continue
            m = np.stack([np.asarray(e, dtype=np.float64) for e in pdf["embedding"]])
            signs = (m @ planes > 0).reshape(len(pdf), bands, bits).astype(np.int64)
            keys = signs @ weights
            yield pd.DataFrame({"arxiv_id": pdf["arxiv_id"].to_numpy(),
                                "_keys": [k.tolist() for k in keys]})

    return signatures


def bands_for(threshold: float, bits: int, target: float = 0.99, margin: float = 0.05) -> int:
    """Bands needed so a pair at cosine ``threshold + margin`` shares a band
    with probability ``target``: 1 - (1 - p ** bits) ** bands >= target with
    p = 1 - angle / pi, the chance that one random hyperplane agrees."""
    cos = min(threshold + margin, 1.0)
    p = 1.0 - math.acos(cos) / math.pi
    hit = p ** bits
    if hit >= 1.0:
        return 1
    return max(1, math.ceil(math.log(1.0 - target) / math.log(1.0 - hit)))


def similar_pairs_lsh(vectors: DataFrame, threshold: float = 0.8, bits: int = 8, bands: int | None = None,
                      seed: int = 42, block_rows: int = 2048, dim: int = DIM) -> DataFrame:
    """Approximate pairs above ``threshold`` by banded SimHash, exact cosine.

    Two vectors at angle t agree on one sign with probability 1 - t / pi, so
    they share one of ``bands`` bands of ``bits`` signs with probability
    1 - (1 - (1 - t / pi) ** bits) ** bands. By default the band count makes
    that 0.99 at ``threshold + 0.05`` (20 bands at 0.8, where unrelated
    vectors meet with probability about 0.08).
    """
    bands = bands or bands_for(threshold, bits)
    usable = usable_vectors(vectors, dim).select("arxiv_id", "embedding")
    keys = usable.mapInPandas(_simhash_bands(dim, bands, bits, seed), "arxiv_id string, _keys array<bigint>")
    buckets = keys.select("arxiv_id", F.posexplode("_keys").alias("_band", "_key")).select(
        F.concat_ws(":", "_band", "_key").alias("_group"), "arxiv_id")
    rows = buckets.join(usable, "arxiv_id").select("_group", "arxiv_id", "embedding")
    pairs = blocked_pairs(rows, threshold, block_rows)
    return (pairs.groupBy("arxiv_id_1", "arxiv_id_2").agg(F.max("similarity").alias("similarity"))
            .orderBy(F.desc("similarity"), "arxiv_id_1", "arxiv_id_2"))
