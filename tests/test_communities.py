"""Author communities on made-up co-authorship graphs."""

from itertools import combinations

from pyspark.sql import functions as F
from scholarlake.plans import gold
from tests.builders import raw_df, raw_row

GROUPS = [[f"{name}{i}" for i in range(5)] for name in ("ann", "bo", "cy", "di")]


def ring(spark):
    """Four groups in which all publish together, each linked to the next by one paper, and one lone author."""
    pairs = [p for g in GROUPS for p in combinations(g, 2)]
    pairs += [(GROUPS[i][0], GROUPS[(i + 1) % 4][1]) for i in range(4)]
    rows = [raw_row(f"p{i}", 2021, list(p), ["x"]) for i, p in enumerate(pairs)]
    return raw_df(spark, rows + [raw_row("lone", 2021, ["zed", None], ["x"]), raw_row("none", 2021, None, ["x"])])


def test_every_author_has_one_community(spark, odd):
    found = gold.author_communities(spark, odd)
    authors = gold.clean(spark, odd).select(F.explode("authors").alias("author")).filter("author is not null").distinct()
    assert found.count() == authors.count() == found.select("author").distinct().count()
    assert found.join(authors, "author", "left_anti").isEmpty()
