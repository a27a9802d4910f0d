"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from scholarlake.llm import merkle

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """Root of the leaves and, for each, its siblings up to the root."""
    proofs, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for a, b in ((i, i + 1), (i + 1, i)):
                for x in below[a]:
                    proofs[x].append(nodes[b])
        below = [sum(below[i: i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i: i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(leaf(row))
    trees = [tree(leaves) for leaves in groups.values()]
    root, top = tree([subroot for subroot, _ in trees])
    return sorted((x, subroot, root, *proof, *above) for leaves, (subroot, proofs), above in zip(groups.values(), trees, top)
                  for x, proof in zip(leaves, proofs))


def check(spark, rows):
    # A further column whose name clashes with a result.
    docs = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA).repartition(5)
    proof = F.transform("proof", lambda step: F.lower(F.hex(F.substring(step, 2, 32)))).alias("proof")
    found = merkle.manifest(docs, "doc_id", "lang", COLUMNS).select("leaf", "subroot", "root", proof).collect()
    # A node without a sibling adds nothing to the list.
    assert sorted((r.leaf, r.subroot, r.root, *filter(None, r.proof)) for r in found) == expected(rows)


@pytest.mark.parametrize("n", [1, 2, 7])
def test_small_trees(spark, n):
    check(spark, [(i, "s", "en", i, "text") for i in range(n)])


def test_hot_group_nulls_and_repeats(spark):
    rows = [(i, None if i % 5 == 0 else "s", "hot", i, "ü" * (i % 3)) for i in range(0, 1400, 2)]
    rows += [(3, "s", None, None, None), (9, "s", "", 1, ""), (None, "s", "de", 1, "no id"), (8, None, "de", 1, "long " * 50_000)]
    check(spark, rows + [(4, "s", "es", 1, "same")] * 3)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.audit(docs, "doc_id", "lang", COLUMNS, {}).collect() == []


def test_altered_values_fail(spark):
    docs = spark.createDataFrame([(i, "s", "en" if i % 3 else None, i, "t", "x") for i in range(40)], SCHEMA)
    docs = docs.withColumn("again", F.when(F.col("doc_id").isin(4, 9), F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    found = merkle.audit(docs, "doc_id", "lang", COLUMNS, {"n_chars": "again"}).collect()
    assert {r.doc_id for r in found if not r.verified} == {4, 9}
    assert all((r.folded_root == r.root) == r.verified for r in found)
