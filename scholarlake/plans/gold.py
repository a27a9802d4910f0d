"""Gold-table and report jobs over the paper-grain clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.operators import analytics, communities, graph, text
from scholarlake.operators.storage import overwrite_table
from scholarlake.plans.common import clean
from scholarlake.session import new_work_dir


def _gold(df: DataFrame, spark: SparkSession, name: str, order: list, out: str | None = None) -> DataFrame:
    """Write a gold table below ``out`` (replacing it) or a fresh shared folder."""
    return overwrite_table(df, f"{out or new_work_dir(spark, 'gold')}/{name}", order=order)


def papers_per_year(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct papers with authors per publication year (written as a gold table)."""
    return _gold(analytics.papers_per_year(clean(spark, root)), spark, "papers_per_year",
                 [F.asc_nulls_first("publication_year")], out)


def papers_per_category(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct papers with authors per listed category, largest first (written as a gold table)."""
    return _gold(analytics.papers_per_category(clean(spark, root)), spark, "papers_per_category",
                 [F.desc("num_papers"), "category"], out)


def categories_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers per listed category, authorless papers included."""
    return analytics.categories_distribution(clean(spark, root))


def category_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct papers with authors per category and year (written as a graph-layer table)."""
    return _gold(analytics.category_trends(clean(spark, root)), spark, "category_trends",
                 ["category", F.asc_nulls_first("publication_year")], out)


def research_trends(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Year-over-year growth per category against the previous observed year (written as a gold table)."""
    trends = analytics.research_trends(analytics.category_trends(clean(spark, root)))
    return _gold(trends, spark, "research_trends", ["category", F.asc_nulls_first("publication_year")], out)


def papers_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers per year with the mean abstract length over author rows."""
    return analytics.papers_by_year(clean(spark, root))


def publication_trends(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers per publication year and primary category."""
    return analytics.publication_trends(clean(spark, root))


def abstract_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum, mean and exact median abstract length over author rows."""
    return analytics.abstract_statistics(clean(spark, root))


def top_authors(spark: SparkSession, root: str, k: int = 5, out: str | None = None) -> DataFrame:
    """The ``k`` authors with most author credits (written as a gold table)."""
    return _gold(analytics.top_authors(clean(spark, root), k), spark, "top_authors",
                 [F.desc("num_papers"), "author"], out)


def top_authors_distinct(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` authors with most distinct papers."""
    return analytics.top_authors_distinct(clean(spark, root), k)


def author_paper_lists(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with most distinct papers and their sorted paper ids."""
    return analytics.author_paper_lists(clean(spark, root), k)


def author_category_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per author and category element of each paper."""
    return analytics.author_category_rows(clean(spark, root))


def recent_papers(spark: SparkSession, root: str, as_of=None, days: int = 7) -> DataFrame:
    """Papers of the last ``days`` days before ``as_of``; by default ``as_of``
    is the newest publication time in the table."""
    papers = clean(spark, root)
    if as_of is None:
        as_of = papers.select(F.max("published_date")).scalar()
    return analytics.recent_papers(papers, as_of, days)


def many_author_papers(spark: SparkSession, root: str, more_than: int = 3) -> DataFrame:
    """Papers with more than ``more_than`` authors, largest team first."""
    return analytics.many_author_papers(clean(spark, root), more_than)


def latest_in_category(spark: SparkSession, root: str, category: str = "cs.LG", k: int = 100) -> DataFrame:
    """The newest ``k`` papers of one primary category with their author counts."""
    return analytics.latest_in_category(clean(spark, root), category, k)


def daily_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers per primary category and publication day."""
    return analytics.daily_category_counts(clean(spark, root))


def abstract_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Papers per 250-character bucket of abstract length."""
    return analytics.abstract_length_histogram(clean(spark, root))


def length_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Papers whose abstract length is more than three standard deviations from the mean."""
    return analytics.length_anomalies(clean(spark, root))


def trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of yearly counts per category and a one-year forecast."""
    return analytics.trend_forecast(analytics.category_trends(clean(spark, root)))


def author_experts_per_category(spark: SparkSession, root: str) -> DataFrame:
    """Leading authors of each primary category, dense-ranked by distinct papers."""
    return analytics.author_experts_per_category(clean(spark, root))


def author_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per author: papers, active years, main primary category and co-author count."""
    papers = clean(spark, root)
    network = graph.author_network_summary(graph.author_coauthor_edges(graph.coauthor_pairs(papers, by_block=True)))
    return analytics.author_profiles(papers, network)


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Papers listing each pair of distinct categories together."""
    return graph.category_cooccurrence(clean(spark, root))


def abstract_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased whitespace tokens of each paper's abstract."""
    return text.abstract_tokens(clean(spark, root))


def keyword_counts(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per year, the ``k`` tokens used by most papers."""
    return text.keyword_counts(clean(spark, root), k)


def emerging_keywords(spark: SparkSession, root: str, year: int | None = None, min_papers: int = 5,
                      k: int = 20) -> DataFrame:
    """Tokens whose paper count grew most into ``year`` from the year before."""
    return text.emerging_keywords(clean(spark, root), year, min_papers, k)


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every unordered pair of distinct co-authors of each paper."""
    return graph.coauthor_pairs(clean(spark, root))


def author_coauthor_edges(spark: SparkSession, root: str) -> DataFrame:
    """Distinct papers shared by each author pair (written as a graph-layer table)."""
    edges = graph.author_coauthor_edges(graph.coauthor_pairs(clean(spark, root), by_block=True))
    return overwrite_table(edges, f"{new_work_dir(spark, 'graph')}/author_coauthor_edges",
                           order=[F.desc("shared_papers"), "author1", "author2"])


def author_network_summary(spark: SparkSession, root: str) -> DataFrame:
    """Degree and weighted degree of each author with co-authors (written as a graph-layer table)."""
    out = new_work_dir(spark, "graph")
    edges = overwrite_table(graph.author_coauthor_edges(graph.coauthor_pairs(clean(spark, root), by_block=True)),
                            f"{out}/author_coauthor_edges")
    return overwrite_table(graph.author_network_summary(edges), f"{out}/author_network_summary",
                           order=[F.desc("num_collaborators"), F.desc("collaboration_weight"), "author"])


def author_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship edges in both directions."""
    return graph.author_adjacency(graph.author_coauthor_edges(graph.coauthor_pairs(clean(spark, root), by_block=True)))


def author_communities(spark: SparkSession, root: str) -> DataFrame:
    """Research communities: every author with the group they publish in (written as a graph-layer table)."""
    out = new_work_dir(spark, "graph")
    papers = overwrite_table(clean(spark, root).select("arxiv_id", "authors"), f"{out}/papers")
    edges = overwrite_table(graph.author_coauthor_edges(graph.coauthor_pairs(papers, by_block=True)), f"{out}/author_coauthor_edges")
    return overwrite_table(communities.author_communities(papers, edges), f"{out}/author_communities")


def paper_versions(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each paper: ids that differ only in their version suffix."""
    return analytics.paper_versions(clean(spark, root))
