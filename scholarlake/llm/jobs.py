"""Runnable document jobs ``(spark, root)`` over the tables stored in ``root``.

Tokenizer files are looked up in the folder that the environment variable
``TOKENIZER_DIR`` names, unless a path is given.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import (bpe, chat, decontaminate, exact_dedup, html_text, language, licenses, merkle, phrases, quality,
                             simhash, token_counts, toxicity)
from scholarlake.llm.common import bound_batches, held_out
from scholarlake.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
#: Score from which a text counts as label 1, and tokens above which it is over the limit.
LABEL_FROM = 0.3
TOKEN_LIMIT = 2048


def documents(spark: SparkSession, root: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, root, "documents")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest_of_ids(ids: Column) -> Column:
    """SHA-256 of comma-joined values."""
    return F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256)


def predict_language(spark: SparkSession, root: str) -> DataFrame:
    """Language and score of every document, learned from the three folds that are not held out."""
    docs, fold = documents(spark, root), held_out("doc_id", 4, 2)
    model = language.train(docs.filter(~fold), "doc_id", "text", "lang")
    return (docs.select("doc_id", fold.alias("held_out"), language.predict(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fold."""
    docs, fold = documents(spark, root), held_out("doc_id", 4, 2)
    model = toxicity.train(docs, read_table(spark, root, "labels").filter(~fold), "doc_id", "text", "toxic")
    return (docs.select("doc_id", fold.alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= LABEL_FROM).cast("int")))


def encode_documents(spark: SparkSession, root: str, rank_file: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the bytes decoded from them."""
    docs = documents(spark, root)
    tokens = bpe.ship(spark, rank_file or tokenizer_file(RANK_FILE))
    return (docs.select("doc_id", bpe.round_trip(F.col("text"), tokens).alias("coded"))
            .select("doc_id", F.size("coded.ids").cast("long").alias("n_tokens"),
                    digest_of_ids(F.col("coded.ids")).alias("ids_sha256"),
                    F.sha2("coded.decoded", 256).alias("decoded_sha256")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return (simhash.near_duplicates(documents(spark, root))
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))


def count_document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = documents(spark, root)
    count = token_counts.count_tokens(F.col("text"), spark, tokenizer or tokenizer_file(TOKENIZER_FILE))
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))


def find_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses stated in documents."""
    return licenses.scan_licenses(read_table(spark, root, "documents"), licenses.notice_table(spark))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out fold."""
    docs, fold = documents(spark, root), held_out("doc_id", 5, 0)
    trees = quality.train(docs, read_table(spark, root, "labels").filter(~fold), "doc_id", "text", "quality")
    return (docs.select("doc_id", fold.alias("held_out"), quality.score(F.col("text"), trees).alias("score"))
            .withColumn("predicted", (F.col("score") >= LABEL_FROM).cast("int")))


def find_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = decontaminate.find_benchmark(F.col("text"), read_table(spark, root, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return (documents(spark, root).select("doc_id", found.alias("found"))
            .select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("long").alias("n_items"),
                    digest_of_ids(F.col("found.items")).alias("items_sha256"), (hit > 0).alias("contaminated")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    bound_batches(spark)
    return (read_table(spark, root, "pages").select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document the equal one that stays, and the size of their group."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def audit_documents(docs: DataFrame, received: dict[str, str]) -> DataFrame:
    """Merkle manifest of documents, the digest of every proof, and whether the columns in ``received`` still match it."""
    found = merkle.audit(docs, "doc_id", "lang", ["doc_id", "source", "lang", "n_chars", "text"], received)
    siblings = F.transform("proof", lambda step: F.lower(F.hex(F.substring(step, 2, 32))))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                        "folded_root", "verified")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Digests of the turns and of the trainable text that the examples of every conversation hold."""
    back = chat.read_back(chat.training_examples(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                       "formatted_chars")


def mine_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The strongest collocations of every language."""
    return phrases.collocations(documents(spark, root))
