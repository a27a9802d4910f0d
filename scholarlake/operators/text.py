"""Abstract tokens and keyword statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.functions.text import whitespace_tokens


def abstract_tokens(clean: DataFrame) -> DataFrame:
    """Lower-cased whitespace tokens of each abstract, in order, repeats kept."""
    return clean.select("arxiv_id", whitespace_tokens(F.col("abstract")).alias("tokens"))


def token_papers(clean: DataFrame) -> DataFrame:
    """Distinct (publication_year, token, arxiv_id) for papers with a year."""
    tokens = F.array_distinct(whitespace_tokens(F.col("abstract")))
    return (clean.filter(F.col("publication_year").isNotNull())
            .select("publication_year", F.explode(tokens).alias("token")))


def year_token_counts(clean: DataFrame) -> DataFrame:
    """Distinct papers per (publication_year, token); a partial aggregate."""
    return token_papers(clean).groupBy("publication_year", "token").agg(F.count(F.lit(1)).alias("paper_count"))


def keyword_counts(clean: DataFrame, k: int = 20) -> DataFrame:
    """Per year, the ``k`` tokens used by most papers, ranked from 1."""
    w = Window.partitionBy("publication_year").orderBy(F.desc("paper_count"), F.asc("token"))
    return (year_token_counts(clean).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("publication_year", F.col("rank").cast("int"), "token", "paper_count")
            .orderBy("publication_year", "rank"))


def emerging_keywords(clean: DataFrame, year: int | None = None, min_papers: int = 5, k: int = 20) -> DataFrame:
    """Tokens whose paper count grew most from ``year - 1`` to ``year``.

    ``year`` defaults to the latest publication year, as a scalar subquery.
    Only the two years are scanned into the aggregate.
    """
    y = F.lit(year) if year is not None else clean.select(F.max("publication_year")).scalar()
    two_years = clean.filter(F.col("publication_year").isNotNull() &
                             ((F.col("publication_year") == y) | (F.col("publication_year") == y - 1)))
    counts = year_token_counts(two_years)
    per_token = counts.groupBy("token").agg(
        F.sum(F.when(F.col("publication_year") == y, F.col("paper_count")).otherwise(0)).cast("long").alias("n_year"),
        F.sum(F.when(F.col("publication_year") == y - 1, F.col("paper_count")).otherwise(0)).cast("long")
        .alias("n_prev"))
    growth = ((F.col("n_year") + 1) / (F.col("n_prev") + 1)).cast("double")
    return (per_token.filter(F.col("n_year") >= min_papers).withColumn("growth", growth)
            .orderBy(F.desc("growth"), F.desc("n_year"), "token").limit(k))
