"""Star schema of papers, authors and categories.

Dimension keys are 64-bit hashes of the natural key, so every table is
computed independently and in parallel, without a global sequence or a
join to look keys up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_of(col: F.Column) -> F.Column:
    return F.xxhash64(col)


def star_tables(clean: DataFrame) -> dict[str, DataFrame]:
    papers = clean.select(key_of(F.col("arxiv_id")).alias("paper_key"), "arxiv_id", "title", "primary_category",
                          "published_date", "publication_year", "abstract_length", "authors_count",
                          "categories_count")
    paper_authors = clean.select(key_of(F.col("arxiv_id")).alias("paper_key"),
                                 F.posexplode("authors").alias("position", "author")).filter(
        F.col("author").isNotNull())
    paper_categories = clean.select(key_of(F.col("arxiv_id")).alias("paper_key"),
                                    F.posexplode("categories").alias("position", "category")).filter(
        F.col("category").isNotNull())
    authors = (paper_authors.groupBy("author").agg(F.count_distinct("paper_key").alias("paper_count"))
               .select(key_of(F.col("author")).alias("author_key"), "author", "paper_count"))
    categories = (paper_categories.groupBy("category").agg(F.count_distinct("paper_key").alias("paper_count"))
                  .select(key_of(F.col("category")).alias("category_key"), "category", "paper_count"))
    return {
        "dim_paper": papers,
        "dim_author": authors,
        "dim_category": categories,
        "bridge_paper_author": paper_authors.select("paper_key", key_of(F.col("author")).alias("author_key"),
                                                    "position"),
        "bridge_paper_category": paper_categories.select("paper_key",
                                                         key_of(F.col("category")).alias("category_key"),
                                                         "position"),
    }


def write_star_schema(clean: DataFrame, out: str) -> DataFrame:
    spark = clean.sparkSession
    counts = None
    for name, df in star_tables(clean).items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        row = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts
