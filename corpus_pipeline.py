"""Corpus preparation: from raw documents to token ids in five stages.

Every stage takes ``(spark, docs, sf_dir)`` and works on what the one before
kept. All but the last return the columns of ``docs``. Every row is judged by
itself, so repeated and null ids lose no text. An empty table passes through
all stages, and null texts count as empty. Stages can also be called one by
one, so each bounds the batches of text that reach its Python workers.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import bpe, decontaminate, exact_dedup, language, simhash
from scholarlake.llm.common import bound_batches
from scholarlake.llm.jobs import RANK_FILE, tokenizer_file
from scholarlake.session import checkpoint, read_table


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: those without letters, whether or not any document names its language."""
    bound_batches(spark)
    model = language.train(docs, "doc_id", "text", "lang")
    if not model[0]:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language.predict(F.col("text"), model)
    return docs.filter(found["lang_pred"] != language.UNDETERMINED)


def keep_one(rows: DataFrame, groups: DataFrame, best: Column) -> DataFrame:
    """Of every group, the row that comes first by ``best``, with the columns it arrived with.

    ``groups`` has the group of every ``_row``. Each row is decided on its own,
    whether its id is repeated, null or unique.
    """
    chosen = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("_group").agg(F.min_by("_row", best).alias("_row"))
    return rows.join(chosen, "_row", "left_semi").drop("_row")


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, written out so that it stays."""
    bound_batches(spark)
    return checkpoint(docs.withColumn("_row", F.monotonically_increasing_id()), spark, "numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id; one without an id only if no other has one."""
    rows = numbered(spark, docs)
    groups = exact_dedup.exact_duplicates(rows, "_row").select("_row", F.col("keep_id").alias("_group"))
    return keep_one(rows, groups, F.struct(F.col("doc_id").isNull(), -F.col("doc_id"), "_row"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each near-duplicate group, keep the document with the smallest id; one without an id comes last."""
    rows = numbered(spark, docs)
    groups = simhash.near_duplicates(rows, "_row", shingle=4, max_distance=4).select("_row", F.col("component_id").alias("_group"))
    return keep_one(rows, groups, F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))


def cut_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    bound_batches(spark)
    found = decontaminate.find_benchmark(F.col("text"), read_table(spark, sf_dir, "benchmark"))
    return docs.filter(F.size(found["spans"]) == 0)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, and whether the bytes decoded from them are its text."""
    bound_batches(spark)
    tokens = bpe.ship(spark, tokenizer_file(RANK_FILE))
    return (docs.select("doc_id", "text", bpe.round_trip(F.col("text"), tokens).alias("coded"))
            .select("doc_id", "coded.ids", F.size("coded.ids").cast("long").alias("n_tokens"),
                    (F.col("coded.decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("restored")))


STAGES = [
    ("language", keep_language),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", cut_benchmark),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents; each result is written to the shared work folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), spark, name.replace(" ", "-"))
    return docs
