"""Gold-layer aggregates, trends and rankings.

Every aggregate here starts from the paper-grain clean table, so distinct
paper counts are plain counts after at most one ``explode`` and no shuffle is
spent undoing the author fan-out of silver. Sorts come last; top-k reports
use ``orderBy(...).limit(k)``, which Spark plans as a bounded
TakeOrderedAndProject, and per-group top-k uses rank filters that Spark turns
into a partial WindowGroupLimit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarlake.operators.refine import paper_categories, with_authors


def papers_per_year(clean: DataFrame) -> DataFrame:
    """Distinct papers per publication year (null year is a group)."""
    return (with_authors(clean).groupBy("publication_year")
            .agg(F.count(F.lit(1)).alias("num_papers"))
            .orderBy(F.asc_nulls_first("publication_year")))


def papers_per_category(clean: DataFrame) -> DataFrame:
    """Distinct papers listing each category, among papers with authors."""
    return (paper_categories(with_authors(clean)).groupBy("category")
            .agg(F.count(F.lit(1)).alias("num_papers"))
            .orderBy(F.desc("num_papers"), F.asc("category")))


def categories_distribution(clean: DataFrame) -> DataFrame:
    """Distinct papers listing each category, authorless papers included."""
    return (paper_categories(clean).groupBy("category")
            .agg(F.count(F.lit(1)).alias("paper_count"))
            .orderBy(F.desc("paper_count"), F.asc("category")))


def category_trends(clean: DataFrame) -> DataFrame:
    """Distinct papers per (category, publication_year), papers with authors."""
    return (paper_categories(with_authors(clean))
            .groupBy("category", "publication_year")
            .agg(F.count(F.lit(1)).alias("num_papers"))
            .orderBy("category", F.asc_nulls_first("publication_year")))


def research_trends(trends: DataFrame) -> DataFrame:
    """Growth against the previous observed year of each category.

    The window runs over the already aggregated trend rows (categories x
    years), so its per-category partitions are tiny at any data size.
    """
    w = Window.partitionBy("category").orderBy(F.asc_nulls_first("publication_year"))
    prev = F.lag("num_papers").over(w)
    growth = F.round((F.col("num_papers") - F.col("prev_year_papers")) / F.col("prev_year_papers") * 100, 2)
    return (trends.withColumn("prev_year_papers", prev)
            .withColumn("growth_rate", growth.cast("double"))
            .orderBy("category", F.asc_nulls_first("publication_year")))


def author_row_weight() -> F.Column:
    """Author rows a paper contributes: its list size, or 1 when authorless."""
    return F.greatest(F.col("authors_count"), F.lit(1)).cast("long")


def papers_by_year(clean: DataFrame) -> DataFrame:
    """Distinct papers per year and the mean abstract length over author rows.

    Computed at paper grain with each paper weighted by its author rows, which
    equals the mean over the exploded rows without materialising them.
    """
    w = author_row_weight()
    return (clean.filter(F.col("publication_year").isNotNull())
            .groupBy("publication_year")
            .agg(F.count(F.lit(1)).alias("paper_count"),
                 (F.sum(F.col("abstract_length") * w) / F.sum(w)).alias("avg_abstract_length"))
            .orderBy("publication_year"))


def publication_trends(clean: DataFrame) -> DataFrame:
    """Distinct papers per (publication_year, primary_category)."""
    return (clean.filter(F.col("publication_year").isNotNull() & F.col("primary_category").isNotNull())
            .groupBy("publication_year", "primary_category")
            .agg(F.count(F.lit(1)).alias("paper_count"))
            .orderBy("publication_year", F.desc("paper_count"), "primary_category"))


def abstract_statistics(clean: DataFrame) -> DataFrame:
    """Min, max, mean and exact median of abstract length over author rows.

    The exact median is found from the distribution of lengths: a hash
    aggregate to (length, rows) pairs, whose count is bounded by the longest
    abstract rather than the number of rows, then a running sum over that
    small table locates the middle row(s).
    """
    dist = clean.groupBy("abstract_length").agg(F.sum(author_row_weight()).alias("w"))
    ordered = Window.orderBy("abstract_length").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(0))
    cum = dist.withColumns({"cum": F.sum("w").over(ordered), "n": F.sum("w").over(everything)})
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.floor(F.col("n") / 2) + 1
    stats = cum.agg(
        F.min("abstract_length").cast("double").alias("min"),
        F.max("abstract_length").cast("double").alias("max"),
        (F.sum(F.col("abstract_length") * F.col("w")) / F.sum("w")).alias("mean"),
        ((F.min(F.when(F.col("cum") >= lo, F.col("abstract_length")))
          + F.min(F.when(F.col("cum") >= hi, F.col("abstract_length")))) / 2.0).alias("median"),
    )
    return stats.select(F.expr(
        "stack(4, 'min', min, 'max', max, 'mean', mean, 'median', median) as (metric, value)"))


def top_authors(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors with most author credits (a repeated name counts twice)."""
    credits = with_authors(clean).select(F.explode("authors").alias("author"))
    return (credits.filter(F.col("author").isNotNull()).groupBy("author")
            .agg(F.count(F.lit(1)).alias("num_papers"))
            .orderBy(F.desc("num_papers"), F.asc("author")).limit(k))


def author_papers(clean: DataFrame) -> DataFrame:
    """Distinct non-null ``(arxiv_id, author)`` pairs, at paper grain."""
    names = F.array_distinct(F.filter("authors", lambda a: a.isNotNull()))
    return clean.select("arxiv_id", F.explode(names).alias("author"))


def top_authors_distinct(clean: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` authors with most distinct papers."""
    return (author_papers(clean).groupBy("author")
            .agg(F.count(F.lit(1)).alias("paper_count"))
            .orderBy(F.desc("paper_count"), F.asc("author")).limit(k))


def author_paper_lists(clean: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` authors by distinct papers with their sorted paper ids.

    Counts are a partial aggregate; only the ``k`` winners (a bounded,
    broadcast side) are joined back to collect their id lists.
    """
    pairs = author_papers(clean)
    top = (pairs.groupBy("author").agg(F.count(F.lit(1)).alias("num_papers"))
           .orderBy(F.desc("num_papers"), F.asc("author")).limit(k))
    lists = (pairs.join(F.broadcast(top.select("author")), "author")
             .groupBy("author").agg(F.sort_array(F.collect_list("arxiv_id")).alias("paper_ids")))
    return (top.join(lists, "author").select("author", "num_papers", "paper_ids")
            .orderBy(F.desc("num_papers"), F.asc("author")))


def author_category_rows(clean: DataFrame) -> DataFrame:
    """One row per (author element, category element) of each paper."""
    return (clean.select("arxiv_id", F.explode("authors").alias("author"), "categories")
            .select("arxiv_id", "author", F.explode("categories").alias("category")))


def recent_papers(clean: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Papers published on or after ``as_of`` minus ``days`` x 24 hours."""
    since = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(days))
    return (clean.filter(F.col("published_date") >= since)
            .select("arxiv_id", "title", "primary_category", "published_date")
            .orderBy(F.desc("published_date"), "arxiv_id"))


def many_author_papers(clean: DataFrame, more_than: int = 3) -> DataFrame:
    """Papers with more than ``more_than`` authors, largest team first."""
    return (clean.filter(F.col("authors_count") > more_than)
            .select("arxiv_id", "title", "authors_count")
            .orderBy(F.desc("authors_count"), "arxiv_id"))


def latest_in_category(clean: DataFrame, category: str, k: int = 100) -> DataFrame:
    """The newest ``k`` papers of one primary category, ranked from 1."""
    top = (clean.filter(F.col("primary_category") == F.lit(category))
           .orderBy(F.desc_nulls_last("published_date"), "arxiv_id").limit(k))
    w = Window.orderBy(F.desc_nulls_last("published_date"), "arxiv_id")
    return (top.select(F.row_number().over(w).alias("rank"), "arxiv_id", "title", "published_date",
                       F.col("authors_count").alias("author_count"))
            .orderBy("rank"))


def daily_category_counts(clean: DataFrame) -> DataFrame:
    """Distinct papers per primary category and UTC publication day."""
    return (clean.filter(F.col("primary_category").isNotNull() & F.col("published_date").isNotNull())
            .groupBy("primary_category", F.to_date("published_date").alias("publication_day"))
            .agg(F.count(F.lit(1)).alias("daily_count"))
            .orderBy("primary_category", "publication_day"))


def abstract_length_histogram(clean: DataFrame, width: int = 250, last_bucket: int = 20) -> DataFrame:
    """Papers per fixed-width bucket of abstract length; the last bucket is open."""
    bucket = F.least(F.floor(F.col("abstract_length") / width), F.lit(last_bucket)).cast("int")
    return (clean.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("paper_count"))
            .select("bucket", (F.col("bucket") * width).cast("int").alias("lower_bound"), "paper_count")
            .orderBy("bucket"))


def length_anomalies(clean: DataFrame, z: float = 3.0) -> DataFrame:
    """Papers whose abstract length lies more than ``z`` population standard
    deviations from the mean. Mean and deviation are scalar subqueries."""
    base = clean.filter(F.col("abstract").isNotNull())
    mean = base.select(F.avg("abstract_length")).scalar()
    sd = base.select(F.stddev_pop("abstract_length")).scalar()
    zs = (F.col("abstract_length") - mean) / sd
    return (base.filter(sd > 0)
            .select("arxiv_id", "abstract_length", zs.alias("z_score"))
            .filter(F.abs("z_score") > z)
            .orderBy("arxiv_id"))


def trend_forecast(trends: DataFrame) -> DataFrame:
    """Least-squares line of yearly counts per category, one year ahead."""
    t = trends.filter(F.col("publication_year").isNotNull())
    y, x = F.col("num_papers").cast("double"), F.col("publication_year").cast("double")
    fit = (t.groupBy("category")
           .agg(F.count(F.lit(1)).alias("n"), F.regr_slope(y, x).alias("slope"),
                F.regr_intercept(y, x).alias("intercept"),
                (F.max("publication_year") + 1).cast("int").alias("next_year"))
           .filter(F.col("n") >= 2))
    return (fit.select("category", "slope", "intercept", "next_year",
                       (F.col("slope") * F.col("next_year") + F.col("intercept")).alias("forecast"))
            .orderBy("category"))


def author_experts_per_category(clean: DataFrame, top: int = 3) -> DataFrame:
    """Authors of each primary category dense-ranked by distinct papers."""
    names = F.array_distinct(F.filter("authors", lambda a: a.isNotNull()))
    pairs = (clean.filter(F.col("primary_category").isNotNull())
             .select("primary_category", F.explode(names).alias("author")))
    counts = pairs.groupBy("primary_category", "author").agg(F.count(F.lit(1)).alias("papers"))
    w = Window.partitionBy("primary_category").orderBy(F.desc("papers"))
    return (counts.withColumn("expert_rank", F.dense_rank().over(w))
            .filter(F.col("expert_rank") <= top)
            .orderBy("primary_category", "expert_rank", "author"))


def author_profiles(clean: DataFrame, network: DataFrame) -> DataFrame:
    """Per author: distinct papers, active years, main primary category and
    co-author count (0 when the author has no co-author)."""
    names = F.array_distinct(F.filter("authors", lambda a: a.isNotNull()))
    rows = clean.select("arxiv_id", "publication_year", "primary_category",
                        F.explode(names).alias("author"))
    per_author = rows.groupBy("author").agg(
        F.count(F.lit(1)).alias("papers"),
        F.min("publication_year").alias("first_year"),
        F.max("publication_year").alias("last_year"))
    main = (rows.filter(F.col("primary_category").isNotNull())
            .groupBy("author", "primary_category").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("author")
            .agg(F.min_by("primary_category", F.struct(-F.col("n"), F.col("primary_category")))
                 .alias("main_category")))
    return (per_author.join(main, "author", "left")
            .join(network.select("author", F.col("num_collaborators").alias("coauthors")), "author", "left")
            .select("author", "papers", F.col("first_year").cast("int"), F.col("last_year").cast("int"),
                    "main_category", F.coalesce("coauthors", F.lit(0)).cast("long").alias("coauthors"))
            .orderBy("author"))


VERSION_SUFFIX = r"v(\d+)$"


def paper_versions(clean: DataFrame) -> DataFrame:
    """Versions of each paper: ids that differ only in their ``vN`` suffix.

    Per base id (the id without the suffix): the number of distinct
    versions, the sorted version ids, the latest version (highest N) and
    the first and last publication times over the versions. Ids without a
    suffix are their own base with version 0.
    """
    number = F.coalesce(F.regexp_extract("arxiv_id", VERSION_SUFFIX, 1).try_cast("int"), F.lit(0))
    base = F.regexp_replace("arxiv_id", VERSION_SUFFIX, "")
    versions = clean.select(base.alias("base_id"), "arxiv_id", number.alias("_n"), "published_date")
    return (versions.groupBy("base_id")
            .agg(F.count(F.lit(1)).alias("version_count"),
                 F.sort_array(F.collect_list("arxiv_id")).alias("version_ids"),
                 F.max_by("arxiv_id", F.struct("_n", "arxiv_id")).alias("latest_version"),
                 F.min("published_date").alias("first_published"),
                 F.max("published_date").alias("last_published"))
            .orderBy("base_id"))
