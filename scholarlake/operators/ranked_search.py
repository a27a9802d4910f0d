"""Full-text search with relevance ranking over a stored index of titles and abstracts.

The index is two tables. ``postings`` has one row per term and paper, in the
order of terms, so a query reads only the row groups of its own terms. A term
that most papers have is spread over many files. ``papers`` has the number of
terms of every paper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarlake.operators.features import TERM
from scholarlake.operators.storage import overwrite_table

#: How soon repeats of a term stop counting, and how much long texts are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def build_index(clean: DataFrame, path: str) -> None:
    """Write the index of ``clean`` below ``path``, replacing an earlier one. A null text adds no terms."""
    terms = F.regexp_extract_all(F.lower(F.concat_ws("\n", "title", "abstract")), F.lit(TERM), 0)
    papers = overwrite_table(clean.select("arxiv_id", "title", F.size(terms).cast("long").alias("length"), F.sort_array(terms).alias("terms")),
                             f"{path}/papers")
    # Equal terms stand together, so each paper is counted by itself, from where one term starts to where the next does.
    first = F.filter(F.transform("terms", lambda t, i: F.when((i == 0) | (t != F.get("terms", i - 1)), i)), lambda i: i.isNotNull())
    starts = papers.filter(F.col("length") > 0).select("arxiv_id", "length", "terms", first.alias("starts"))
    counts = F.transform("starts", lambda at, i: F.struct(
        F.get("terms", at).alias("term"), (F.coalesce(F.get("starts", i + 1).cast("long"), F.col("length")) - at).alias("n")))
    postings = starts.select("arxiv_id", "length", F.inline(counts)).select("term", "arxiv_id", "length", "n")
    overwrite_table(postings.repartitionByRange("term", "arxiv_id").sortWithinPartitions("term", "arxiv_id"), f"{path}/postings")


def search(spark: SparkSession, path: str, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best papers of each distinct query, from the index at ``path``.

    A paper's score adds up, over the distinct terms of a query, how rare the
    term is and how often the paper has it for its length (BM25). Equal scores
    are in the order of ids. Papers without any of the terms never appear.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    wanted = asked.select("query", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("query"), F.lit(TERM), 0))).alias("term"))
    papers = spark.read.parquet(f"{path}/papers")
    # Literal terms reach the scan of the postings; their number is that of the words asked for.
    found = spark.read.parquet(f"{path}/postings").filter(F.col("term").isin([r.term for r in wanted.select("term").distinct().collect()]))
    held = found.groupBy("term").agg(F.count(F.lit(1)).alias("d"))
    corpus = papers.agg(F.count(F.lit(1)).alias("papers"), F.avg("length").alias("mean")).first()
    rarity = F.log(1 + (corpus.papers - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weights = F.broadcast(wanted.join(held, "term").select("query", "term", rarity.alias("rarity")))
    slowed = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(corpus.mean))
    scored = (found.join(weights, "term").groupBy("query", "arxiv_id")
              .agg(F.round(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("n") / (F.col("n") + slowed)), 6).alias("score")))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "arxiv_id")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return papers.select("arxiv_id", "title").join(F.broadcast(best), "arxiv_id").select("query", "rank", "arxiv_id", "title", "score")
