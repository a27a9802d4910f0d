"""Related papers against all cosines."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scholarlake.operators import neighbours


def truth(rows, k):
    """The ``k`` best (id, cosine) of every usable vector by brute force."""
    usable = sorted((r.arxiv_id, r.embedding) for r in rows if r.embedding and len(r.embedding) == 768 and any(r.embedding))
    ids, x = [i for i, _ in usable], np.array([v for _, v in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    paper = [re.sub("v[0-9]+$", "", i) for i in ids]
    out = {}
    for i, cosines in enumerate(x @ x.T):
        order = sorted((j for j in range(len(ids)) if paper[j] != paper[i]), key=lambda j: (-cosines[j], ids[j]))
        out[ids[i]] = {ids[j]: cosines[j] for j in order[:k]}, {ids[j]: cosines[j] for j in order}
    return out


def recall(found, expected, k):
    rows = {}
    for r in found.collect():
        rows.setdefault(r.arxiv_id, []).append(r)
    assert set(rows) == set(expected)
    hits = 0
    for paper, (best, every) in expected.items():
        mine = sorted(rows[paper], key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, min(k, len(every)) + 1))
        assert all(abs(r.similarity - every[r.related_id]) < 1e-9 for r in mine)
        assert [(-r.similarity, r.related_id) for r in mine] == sorted((-r.similarity, r.related_id) for r in mine)
        hits += sum(r.related_id in best for r in mine)
    return hits / sum(len(best) for best, _ in expected.values())


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "paper_vectors.parquet"))


@pytest.fixture(scope="module")
def expected(vectors):
    return truth(vectors.collect(), 10)


def test_one_cell_in_blocks_is_exact(vectors, expected):
    assert recall(neighbours.related_papers(vectors, block_rows=100), expected, 10) > 0.999


def test_index_finds_nine_in_ten(vectors, expected):
    # 30 cells of about 20 vectors, of which each paper asks 8.
    assert recall(neighbours.related_papers(vectors, cell_rows=20), expected, 10) >= 0.9


def test_small_cells_still_give_every_row(vectors, expected):
    recall(neighbours.related_papers(vectors, cell_rows=5, probes=1), expected, 10)


def test_few_papers_and_versions(spark):
    # Made-up vectors: two versions of one paper, two others, a zero one, a short one and none.
    one = [1.0] + [0.0] * 767
    rows = [("1v1", one), ("1v2", one), ("2v1", [1.0, 1.0] + [0.0] * 766), ("hep-th/3v1", [0.0, 1.0] + [0.0] * 766),
            ("z", [0.0] * 768), ("s", [1.0] * 384), ("n", None)]
    df = spark.createDataFrame(rows, "arxiv_id string, embedding array<float>")
    assert recall(neighbours.related_papers(df), truth(df.collect(), 10), 10) == 1
    assert neighbours.related_papers(df.limit(0)).count() == 0


def test_search_tasks_grow_in_number(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 300, raising=False)
    placed = vectors.select("arxiv_id", F.col("arxiv_id").alias("paper"), "embedding", F.lit(0).alias("cell"), F.array(F.lit(0)).alias("probed"))
    plan = neighbours.search_cells(placed, placed, 10, 100)._jdf.queryExecution().executedPlan().toString()
    # 600 queries for 2 stored blocks and 600 vectors for 6 blocks of queries; nothing is dealt by its cell alone.
    assert re.findall(r"hashpartitioning\(cell#\d+, query#\d+L?, stored#\d+L?, (\d+)\)", plan) == ["16"]
    assert "SortMergeJoin" not in plan.split("FlatMapGroupsInPandas")[1]
