"""One feature table for models: embeddings, exact TF-IDF weights and paper statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.operators.similarity import usable_vectors
from scholarlake.session import checkpoint

#: A term is a run of at least two letters, marks or digits.
TERM = r"[\p{L}\p{M}\p{Nd}]{2,}"
#: Terms of more than one in so many papers are common. A paper of n terms adds
#: at most n / papers to the sum of all shares, so there are at most this times
#: the mean number of terms of them, whatever the size of the corpus.
COMMON_SHARE = 1000
STATISTICS = ["primary_category", "publication_year", "title_length", "abstract_length", "authors_count", "categories_count"]


def term_counts(clean: DataFrame) -> DataFrame:
    """(arxiv_id, term, n): how often each abstract has each of its terms."""
    terms = F.regexp_extract_all(F.lower("abstract"), F.lit(TERM), 0)
    return clean.select("arxiv_id", F.explode(terms).alias("term")).groupBy("arxiv_id", "term").agg(F.count("*").alias("n"))


def tfidf(clean: DataFrame) -> DataFrame:
    """(arxiv_id, terms, tfidf): terms of each abstract in code-point order, and their weights.

    A weight is ``n * ln((N + 1) / (d + 1))`` for ``N`` abstracts of which
    ``d`` have the term. Paper counts of common terms are sent to every task;
    those of all others meet their terms by a shuffle, in which no term has
    more than one in ``COMMON_SHARE`` papers. The vocabulary is never gathered.
    """
    spark = clean.sparkSession
    counts = checkpoint(term_counts(clean), spark, "term-counts")
    papers = clean.filter(F.col("abstract").isNotNull()).count()
    spread = checkpoint(counts.groupBy("term").agg(F.count("*").alias("d")), spark, "term-papers")
    is_common = F.col("d") * COMMON_SHARE > papers
    common = F.broadcast(spread.filter(is_common))
    weighted = (counts.join(common, "term")
                .unionByName(counts.join(common, "term", "left_anti").join(spread.filter(~is_common), "term")))
    weight = F.col("n") * F.log((F.lit(papers) + 1) / (F.col("d") + 1))
    return (weighted.groupBy("arxiv_id").agg(F.array_sort(F.collect_list(F.struct("term", weight.alias("weight")))).alias("t"))
            .select("arxiv_id", F.col("t.term").alias("terms"), F.col("t.weight").alias("tfidf")))


def ml_features(clean: DataFrame, vectors: DataFrame) -> DataFrame:
    """One row per clean paper; a paper without a usable vector has a null embedding."""
    papers = clean.select("arxiv_id", *STATISTICS).join(usable_vectors(vectors).select("arxiv_id", "embedding"), "arxiv_id", "left")
    return papers.join(tfidf(clean), "arxiv_id", "left").select(
        "arxiv_id", "embedding", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("tfidf", F.array().cast("array<double>")).alias("tfidf"), *STATISTICS)
