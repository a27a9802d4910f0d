"""The most similar papers of every paper, through a nearest-neighbour index.

K-means cells are fitted to a bounded sample of the vectors; every vector is
then stored in its nearest cell and looks for neighbours in the ``probes``
cells nearest to it. Inside a cell, blocks of queries meet blocks of vectors as
matrix products, so a cell that holds a third of all vectors is shared by many
tasks. Cosines are exact. A paper whose cells hold too few others searches all
of them, so every paper gets its full number of rows.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.operators.similarity import unit_features, usable_vectors
from scholarlake.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Vectors the cells are fitted to, at most.
SAMPLE_ROWS = 200_000
#: Cells, at most; their centres are sent to every task (12 MB).
MAX_CELLS = 4096
#: Vectors that one task holds while it searches, on average (60 MB).
TASK_ROWS = 20_000
FOUND = "arxiv_id string, related_id string, similarity double"


def fit_cells(vectors: DataFrame, rows: int, cell_rows: int, seed: int = 42) -> np.ndarray:
    """Centres of about ``rows / cell_rows`` cells, one a row."""
    cells = min(MAX_CELLS, max(1, round(rows / cell_rows)))
    if cells == 1:
        return np.zeros((1, 1), np.float32)
    share = F.pmod(F.xxhash64(F.lit(seed), "arxiv_id"), F.lit(1 << 30)) / float(1 << 30)
    model = KMeans(k=cells, seed=seed, maxIter=10).fit(unit_features(vectors.filter(share < SAMPLE_ROWS / rows)))
    return np.stack(model.clusterCenters()).astype(np.float32)


def place(vectors: DataFrame, centres: np.ndarray, probes: int) -> DataFrame:
    """Every vector with its own ``cell`` and the ``probed`` cells nearest to it."""
    def nearest(batches):
        half = (centres ** 2).sum(axis=1) / 2
        for batch in batches:
            if len(centres) == 1:
                order = np.zeros((len(batch), 1), np.int64)
            else:
                x = np.array(batch["embedding"].tolist(), np.float32).reshape(len(batch), -1)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                order = np.argsort(half - x @ centres.T, axis=1, kind="stable")[:, :probes]
            yield batch.assign(cell=order[:, 0], probed=order.tolist())
    return vectors.mapInPandas(nearest, "arxiv_id string, paper string, embedding array<float>, cell int, probed array<int>")


def best_in_block(k: int):
    """The ``k`` best vectors of one block for every query of another."""
    def search(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("arxiv_id")
        query, stored = rows[rows["asks"]], rows[~rows["asks"]]
        if query.empty or stored.empty:
            return pd.DataFrame({"arxiv_id": [], "related_id": [], "similarity": []}).astype({"similarity": float})
        a, b = (np.array(part["embedding"].tolist(), np.float64) for part in (query, stored))
        a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
        found = []
        # Some queries at a time, so that no matrix of all scores is held.
        for start in range(0, len(a), 500):
            asked = query.iloc[start:start + 500]
            score = a[start:start + 500] @ b.T
            score[asked["paper"].to_numpy()[:, None] == stored["paper"].to_numpy()] = -np.inf
            # Stored vectors are in order of their ids, which a stable sort keeps among equals.
            top = np.argsort(-score, axis=1, kind="stable")[:, :k]
            value = np.take_along_axis(score, top, axis=1)
            at, rank = np.nonzero(value > -np.inf)
            found.append(pd.DataFrame({"arxiv_id": asked["arxiv_id"].to_numpy()[at], "related_id": stored["arxiv_id"].to_numpy()[top[at, rank]],
                                       "similarity": value[at, rank]}))
        return pd.concat(found, ignore_index=True)
    return search


def search_cells(queries: DataFrame, stored: DataFrame, k: int, block_rows: int) -> DataFrame:
    """The ``k`` best stored vectors of every query over its ``probed`` cells, ranked from 1."""
    asking = queries.select("arxiv_id", "paper", "embedding", F.explode("probed").alias("cell"))
    # Each query is copied to all stored blocks of a cell; they are larger, as queries are many.
    sizes = (stored.groupBy("cell").agg(F.count("*").alias("kept")).join(asking.groupBy("cell").agg(F.count("*").alias("asked")), "cell")
             .select("cell", "kept", "asked", F.ceil(F.col("kept") / (4 * block_rows)).alias("stored_blocks"),
                     F.ceil(F.col("asked") / block_rows).alias("query_blocks")))
    copies = sizes.agg(F.sum(F.expr("asked * stored_blocks + kept * query_blocks"))).first()[0] or 0
    tasks = max(int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(copies / TASK_ROWS))

    def deal(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        """Rows in one block of their own kind, copied to every block of the other."""
        return (rows.join(F.broadcast(sizes), "cell").withColumn(own, F.pmod(F.xxhash64("arxiv_id"), F.col(f"{own}_blocks")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)))
                .select("cell", "query", "stored", F.lit(asks).alias("asks"), "arxiv_id", "paper", "embedding"))
    met = deal(asking, "query", "stored", True).unionByName(
        deal(stored.select("arxiv_id", "paper", "embedding", "cell"), "stored", "query", False))
    best = Window.partitionBy("arxiv_id").orderBy(F.desc("similarity"), "related_id")
    return (met.repartition(tasks, "cell", "query", "stored").groupBy("cell", "query", "stored").applyInPandas(best_in_block(k), FOUND)
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k))


def related_papers(vectors: DataFrame, k: int = 10, cell_rows: int = 2000, probes: int = 8, block_rows: int = 2000) -> DataFrame:
    """(arxiv_id, rank, related_id, similarity): ``k`` rows for every paper with a usable vector.

    Versions of the same paper are not related to each other. A paper has fewer
    rows only when there are fewer other papers.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors).select("arxiv_id", F.regexp_replace("arxiv_id", "v[0-9]+$", "").alias("paper"), "embedding")
    rows = usable.count()
    centres = fit_cells(usable, rows, cell_rows)
    placed = checkpoint(place(usable, centres, probes), spark, "vector-cells")
    found = checkpoint(search_cells(placed, placed, k, block_rows), spark, "related")
    if len(centres) > probes:
        full = found.groupBy("arxiv_id").count().filter(F.col("count") >= k)
        everywhere = F.array(*[F.lit(cell) for cell in range(len(centres))])
        lacking = checkpoint(placed.join(full, "arxiv_id", "left_anti").withColumn("probed", everywhere), spark, "related")
        found = found.join(full, "arxiv_id", "left_semi").select(*found.columns).unionByName(
            search_cells(lacking, placed, k, block_rows))
    return found.select("arxiv_id", "rank", "related_id", "similarity")
