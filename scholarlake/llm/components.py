"""Connected components of a link table by alternating star contraction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.session import checkpoint


def large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
    return (both.filter("dst > src").join(least, "src").filter("dst <> low")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct())


def small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    least = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(least, "src").filter("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(links: DataFrame, spark: SparkSession) -> DataFrame:
    """(node, component): every linked node with the smallest node it can reach.

    Nodes that are the smallest of their component are not listed. Each round
    is written to the shared work folder, which cuts the lineage; rounds end
    when the links stop changing, after a number logarithmic in the longest
    chain.
    """
    def state(table: DataFrame):
        return table.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()

    edges = checkpoint(links, spark, "components")
    before = state(edges)
    while before[0]:
        edges = checkpoint(small_star(large_star(edges)), spark, "components")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
