"""Helpers shared by the document operators."""

import ctypes
import gc
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Upper-case A-Z to lower case, every other byte kept.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Rows and bytes handed to a Python worker at a time; both bound its memory.
BATCH_ROWS = 1000
BATCH_BYTES = 1 << 20


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, however long the texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def release_memory() -> None:
    """Hand free memory back to the system: workers are reused and would hold it through later jobs."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def text_function(schema: str, start: Callable[[], Callable[[list], pd.DataFrame]]) -> Callable[[Column], Column]:
    """A column function over whole texts.

    ``start`` runs once per task and returns the function from a list of texts
    (None for null) to one result row per text, so tables and caches are built
    once per task.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = start()
        for texts in batches:
            yield work([t if isinstance(t, str) else None for t in texts.tolist()])
        # Tables and caches go first, or their memory would stay in use.
        del work
        release_memory()
    return F.pandas_udf(run, schema)


def utf8(text: str | None) -> bytes:
    """UTF-8 bytes of a text, empty for null."""
    return text.encode("utf-8", "replace") if text else b""


def held_out(id_col: str, folds: int, fold: int) -> Column:
    """True for rows of one fold by the CRC-32 of the id's text."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def sample_per_label(rows: DataFrame, id_col: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label value, chosen by id hash.

    Two scans and no shuffle of texts. The number of label values must be
    small (languages, classes); it bounds what reaches the caller.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1 << 53)) / float(1 << 53)
    keep = F.lit(False)
    for value, n in counts.items():
        keep = keep | ((F.col(label) == F.lit(value)) & (share < per_label / n))
    return rows.filter(keep)


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
                    per_label: int) -> tuple[DataFrame, dict[int, float]]:
    """(id, text, label) of about ``per_label`` rows of each 0/1 label, and the weight that restores its share.

    Rows without a label or an id do not count. Only ids of the sample, whose
    number is bounded, are broadcast.
    """
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1)).dropDuplicates(["id"]))
    counts = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    picked = sample_per_label(marked, "id", "label", per_label)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), "id"), {k: max(1.0, n / per_label) for k, n in counts.items()}
