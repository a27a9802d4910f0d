"""Similarity search against brute force, and model laws."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarlake.operators import similarity
from scholarlake.operators.refine import clean_papers


def brute_force(vectors, threshold):
    rows = [(r["arxiv_id"], np.asarray(r["embedding"], dtype=np.float64)) for r in vectors.collect()
            if r["embedding"] is not None and len(r["embedding"]) == 768 and any(r["embedding"])]
    ids = [i for i, _ in rows]
    m = np.stack([v / np.linalg.norm(v) for _, v in rows])
    sims = m @ m.T
    out = {}
    for i in range(len(ids)):
        for j in range(len(ids)):
            if ids[i] < ids[j] and sims[i, j] > threshold:
                out[(ids[i], ids[j])] = sims[i, j]
    return out


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "paper_vectors.parquet")).cache()


def test_exact_pairs_match_brute_force(vectors):
    truth = brute_force(vectors, 0.8)
    got = {(r[0], r[1]): r[2] for r in similarity.similar_pairs(vectors, 0.8, k=None, block_rows=128).collect()}
    assert set(got) == set(truth)
    assert all(abs(got[k] - truth[k]) < 1e-9 for k in got)
    top = similarity.similar_pairs(vectors, 0.8, k=10, block_rows=128).collect()
    assert [(r[0], r[1]) for r in top] == sorted(truth, key=lambda k: (-truth[k], k))[:10]


def test_lsh_recall_and_precision(vectors):
    threshold = 0.6
    truth = brute_force(vectors, threshold)
    got = {(r[0], r[1]): r[2] for r in similarity.similar_pairs_lsh(vectors, threshold, block_rows=64).collect()}
    assert all(v > threshold - 1e-6 for v in got.values())
    strong = [k for k, v in truth.items() if v >= threshold + 0.05]
    assert len(truth) > 0
    assert sum(k in got for k in strong) >= 0.95 * len(strong)
    assert sum(k in got for k in truth) >= 0.8 * len(truth)


def test_large_groups_get_larger_blocks_and_not_more_copies(spark, monkeypatch):
    # 600 made-up vectors in blocks of 10: at most 8 blocks before these grow, so 8 copies of each vector and not 60.
    rows = spark.range(600).select(F.lit(0).alias("_group"), F.col("id").cast("string").alias("arxiv_id"),
                                   F.array(F.lit(1.0), F.col("id").cast("double")).alias("embedding"))

    def count_rows(threshold, keep):
        return lambda rows: rows[["arxiv_id"]].head(1).assign(arxiv_id_2="", similarity=float(len(rows))).set_axis(
            ["arxiv_id_1", "arxiv_id_2", "similarity"], axis=1)

    monkeypatch.setattr(similarity, "_score_tasks", count_rows)
    copies = similarity.blocked_pairs(rows, 0.8, block_rows=10, single_group=True).agg(F.sum("similarity")).first()[0]
    assert copies == 600 * 8
