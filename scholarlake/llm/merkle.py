"""Merkle manifest of a dataset: one root for all rows and a proof for each.

Every row is a leaf. The leaves of a group form a binary tree in order of
their ids, and the group roots, in order of the groups, form the top tree. A
node is the SHA-256 of its children's digests as lower-case hex text; the last
child of a level may be an only one.

Proofs come from pointer jumping. A node starts with the step to its parent:
the sibling's digest and side. Each round joins the nodes with themselves, puts
the segment of the node pointed at behind the own one and points as far as that
node did, so the distance to the ancestor doubles until every leaf has reached
the root. After a round only nodes are kept that a later jump starts from or
lands on, so a round has little more rows than there are leaves.
"""

import hashlib
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.session import new_work_dir, remove_own_folder

#: Tree levels that one task builds at a time, from at most ``2 ** LEVELS`` neighbouring nodes.
LEVELS = 8
#: Tree of the group roots. Trees of groups are named ``-`` (null) or ``=`` and the group.
TOP = "^"
#: First byte of a proof step: side of the sibling. A node without one has an empty step.
LEFT, RIGHT = b"L", b"R"


def row_digest(columns: list[Column]) -> Column:
    """Digest of a row: per value its UTF-8 length, a colon and its text, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to over the steps of its proof."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.lower(F.hex(F.substring(sibling, 2, 32)))
        return F.sha2(F.when(F.octet_length(sibling) == 0, node)
                      .when(F.substring(sibling, 1, 1) == F.lit(LEFT), F.concat(other, node))
                      .otherwise(F.concat(node, other)), 256)
    return F.aggregate(proof, digest, step)


class Tables:
    """Intermediate tables of one run, in a folder of its own below the shared work folder."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.n = spark, new_work_dir(spark, "merkle"), 0

    def store(self, df: DataFrame, replaces: str | None = None) -> tuple[DataFrame, str]:
        """``df`` written and read back, and its path; then drops the table it replaces."""
        self.n += 1
        path = f"{self.root}/{self.n}"
        df.write.parquet(path)
        if replaces:
            remove_own_folder(self.spark, replaces)
        return self.spark.read.parquet(path), path


def numbered(rows: DataFrame, order: list[str], tables: Tables) -> DataFrame:
    """``rows`` with ``place`` in their tree by ``order``, from 0, and ``size`` of the tree.

    Rows are sorted over all tasks; a row's place is its place in its task plus
    the rows of the tree in earlier tasks. No tree is gathered in one task.
    """
    in_order = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = tables.store(in_order.withColumn("at", F.monotonically_increasing_id()))[0]
    placed = placed.withColumn("part", F.shiftright("at", 33))
    runs = placed.groupBy("tree", "part").agg(F.min("at").alias("low"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    shift = F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("low")
    runs = tables.store(runs.select("tree", "part", shift.alias("shift"), F.sum("n").over(tree).alias("size")))[0]
    return (placed.join(runs, ["tree", "part"])
            .select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"), "size"))


def block_nodes(digests: list[bytes], whole: bool) -> list[dict]:
    """Nodes above neighbouring ones, up to ``LEVELS`` levels, with the step to their parent.

    ``whole`` says that the nodes are all of their tree, which ends at its root.
    The last node is the one the block ends in; it has no step.
    """
    found, level = [], 0
    while len(digests) > 1 if whole else level < LEVELS:
        for i, digest in enumerate(digests):
            sibling = LEFT + digests[i - 1] if i % 2 else RIGHT + digests[i + 1] if i + 1 < len(digests) else b""
            found.append({"level": level, "place": i, "digest": digest, "step": sibling})
        pairs = [digests[i: i + 2] for i in range(0, len(digests), 2)]
        digests = [hashlib.sha256("".join(d.hex() for d in pair).encode()).digest() for pair in pairs]
        level += 1
    return [*found, {"level": level, "place": 0, "digest": digests[0], "step": None}]


def grow(leaves: DataFrame, tables: Tables) -> tuple[DataFrame, DataFrame, int]:
    """Nodes with a parent, the root of every tree, and the height of the highest tree.

    ``leaves`` has tree, place, size of the tree and digest.
    """
    @F.pandas_udf("array<struct<level int, place long, digest binary, step binary>>")
    def grow_blocks(digests: pd.Series, whole: pd.Series) -> pd.Series:
        return pd.Series([block_nodes(list(d), w) for d, w in zip(digests, whole)])

    span = 1 << LEVELS
    size, base, grown = leaves.agg(F.max("size")).first()[0] or 0, 0, []
    height = max(size - 1, 0).bit_length()
    while size:
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m["digest"])
        blocks = leaves.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block")).agg(members.alias("digests"))
        nodes = blocks.select("tree", "size", "block", F.explode(grow_blocks("digests", F.col("size") <= span)).alias("n"))
        nodes = tables.store(nodes.select(
            "tree", "size", "block", (F.col("n.level") + base).alias("level"),
            (F.expr(f"shiftleft(block, {LEVELS} - n.level)") + F.col("n.place")).alias("place"), "n.digest", "n.step"))[0]
        grown.append(nodes)
        leaves = nodes.filter(F.col("step").isNull() & (F.col("size") > span)).select(
            "tree", "place", F.shiftright(F.col("size") + span - 1, LEVELS).alias("size"), "digest")
        size, base = -(-size // span) if size > span else 0, base + LEVELS
    every = reduce(DataFrame.unionByName, grown or [leaves.select(
        "tree", "size", F.lit(0).alias("block"), F.lit(0).alias("level"), "place", "digest", F.lit(b"").alias("step"))])
    inner = every.filter(F.col("step").isNotNull()).select("tree", "level", "place", "step")
    return inner, every.filter(F.col("step").isNull() & (F.col("size") <= span)).select("tree", "level", "digest"), height


def node(tree, level, place) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def jump(starts: DataFrame, landings: DataFrame) -> DataFrame:
    """Every start pointing as far as the node it points at, with that node's segment behind its own."""
    there = landings.select(F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
    return starts.join(there, "up", "left").select(
        *[c for c in starts.columns if c not in ("up", "path")], F.col("further").alias("up"),
        F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path"))


def manifest(rows: DataFrame, id_col: str, group_col: str, columns: list[str],
             carry: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof), one row per row of ``rows``.

    A leaf is the :func:`row_digest` of ``columns``; ``subroot`` is the root of
    its group's tree. ``proof`` lists the steps from leaf to root for
    :func:`fold`. ``carry`` adds further columns computed from ``rows``.

    Null values, ids and groups are values of their own, null first. Rows that
    repeat an id follow each other by their digests, so repeated rows are
    leaves of their own. An empty table gives an empty result.
    """
    spark, carry = rows.sparkSession, carry or {}
    tables = Tables(spark)
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = tables.store(rows.select(
        tree.alias("tree"), F.col(id_col).alias("id"), F.unhex(row_digest([F.col(c) for c in columns])).alias("digest"),
        F.struct(F.lit(0), *[c.alias(name) for name, c in carry.items()]).alias("carried")))[0]
    leaves = numbered(leaves, ["id", "digest"], tables)
    inner, subroots, height = grow(leaves.select("tree", "place", "size", "digest"), tables)
    groups = numbered(subroots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "level", "digest"), ["group"], tables)
    groups = tables.store(groups)[0]
    top_inner, top_root, top_height = grow(groups.select("tree", "place", "size", "digest"), tables)

    parent = node(F.col("tree"), F.col("level") + 1, F.shiftright("place", 1))
    here, none = node(F.col("tree"), F.col("level"), F.col("place")), F.array().cast("array<binary>")
    steps = inner.unionByName(top_inner).select(
        here.alias("node"), parent.alias("up"), F.when(F.octet_length("step") >= 0, F.array("step")).alias("path"))
    hops = groups.select(node(F.col("group"), F.col("level"), F.lit(0)).alias("node"),
                         node(F.lit(TOP), F.lit(0), F.col("place")).alias("up"), none.alias("path"))
    end = top_root.select(node(F.lit(TOP), F.col("level"), F.lit(0)).alias("node"),
                          F.lit(None).cast("struct<tree string, level int, place long>").alias("up"), none.alias("path"))
    links = steps.unionByName(hops).unionByName(end)
    is_leaf = (F.col("node.level") == 0) & (F.col("node.tree") != TOP)
    first = leaves.select(node(F.col("tree"), F.lit(0), F.col("place")).alias("node"), "id", "digest", "carried")
    low, low_path = tables.store(first.join(links.filter(is_leaf), "node").withColumn("tree", F.col("node.tree")).drop("node"))
    high, high_path = tables.store(links.filter(~is_leaf))
    distance = 1
    while distance < height + 1 + top_height:
        stay = (F.col("node.tree") == TOP) | (F.col("node.level") % (2 * distance) == 0)
        low, low_path = tables.store(jump(low, high), low_path)
        high, high_path = tables.store(jump(high.filter(stay), high), high_path)
        distance *= 2
    root = top_root.select(F.lower(F.hex("digest"))).first()
    return (low.join(groups.select(F.col("group").alias("tree"), F.lower(F.hex("digest")).alias("subroot")), "tree")
            .select(F.col("id").alias(id_col), F.lower(F.hex("digest")).alias("leaf"), "subroot",
                    F.lit(root[0] if root else None).cast("string").alias("root"), F.col("path").alias("proof"),
                    *[F.col("carried")[name].alias(name) for name in carry]))


def audit(rows: DataFrame, id_col: str, group_col: str, columns: list[str], received: dict[str, str]) -> DataFrame:
    """The manifest of ``rows``, and whether the values received later still lead to its root.

    ``received`` names, for columns that were delivered again, the column that
    holds the new value. ``folded_root`` is the root those values lead to over
    the row's proof, and ``verified`` tells whether it is the manifest's.
    """
    again = row_digest([F.col(received.get(c, c)) for c in columns])
    found = manifest(rows, id_col, group_col, columns, {"received": again})
    return (found.withColumn("folded_root", fold(F.col("received"), F.col("proof"))).drop("received")
            .withColumn("verified", F.col("folded_root") == F.col("root")))
