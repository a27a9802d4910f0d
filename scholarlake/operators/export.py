"""Flat exports: Parquet files of bounded size, CSV dumps and list parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scholarlake.functions import json as J
from scholarlake.functions.dates import date_text, export_text
from scholarlake.schemas import RAW_COLUMNS
from scholarlake.session import checkpoint, remove_own_folder

NULL_TOKENS = ["null", "none", ""]  # compared lower-cased, untrimmed


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Text equal to 'null', 'none' or '' (any case, not trimmed) becomes null.

    Only top-level text columns change; lists and their elements stay.
    """
    cols = {
        f.name: F.when(F.lower(F.col(f.name)).isin(NULL_TOKENS), F.lit(None).cast("string"))
        .otherwise(F.col(f.name))
        for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.withColumns(cols)


def flatten_for_export(df: DataFrame) -> DataFrame:
    """Every column as text: dates ``yyyy-MM-dd``, timestamps in export text,
    lists joined by ',' without quoting (lossy; [] gives ''), null stays null."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = date_text(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = export_text(c)
        elif isinstance(f.dataType, T.ArrayType):
            c = F.array_join(c, ",")
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def export_parquet(df: DataFrame, path: str, chunk_size: int = 400) -> DataFrame:
    """Write flat text rows as Parquet files of at most ``chunk_size`` rows and
    return what the folder holds. An empty table leaves no data file."""
    return write_chunks(flatten_for_export(df), path, chunk_size)


def write_chunks(flat: DataFrame, path: str, chunk_size: int) -> DataFrame:
    """Write rows as Parquet files of at most ``chunk_size`` rows; no rows leave no data file."""
    flat.write.mode("overwrite").option("maxRecordsPerFile", chunk_size).parquet(path)
    reader = flat.sparkSession.read.schema(flat.schema)
    written = reader.parquet(path)
    if written.isEmpty():
        # Spark writes one file without rows to keep the schema.
        for file in written.inputFiles():
            remove_own_folder(flat.sparkSession, file)
        written = reader.parquet(path)
    return written


def export_summary(exported: DataFrame, output_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Rows exported, data files written, folder, time and status of one export."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return exported.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files_created"),
    ).select("total_rows", "files_created", F.lit(output_dir).alias("output_dir"),
             F.lit(now.isoformat()).alias("export_timestamp"), F.lit("success").alias("status"))


# Unquoted empty fields read back as null through this token, which no
# rendered value holds; quoted empty fields read back as empty text.
CSV_NULL_TOKEN = "\u0000"
CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def render_csv_text(raw: DataFrame) -> DataFrame:
    """The raw columns as CSV text values: export text for dates, JSON for lists."""
    cols = []
    for f in raw.select(*RAW_COLUMNS).schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.ArrayType):
            c = F.to_json(c)
        elif isinstance(f.dataType, T.DateType):
            c = date_text(c)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = export_text(c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def csv_line(columns: list[str]) -> F.Column:
    """One CSV record: values quoted, quotes inside doubled, null an empty field without quotes."""
    quoted = [F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"')) for c in columns]
    return F.concat_ws(",", *[F.coalesce(value, F.lit("")) for value in quoted])


def write_csv_dump(raw: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV dump with every value quoted; nulls are empty unquoted fields."""
    line = csv_line(RAW_COLUMNS)
    # A task writes one file; its rows are numbered from a multiple of 2 ** 33.
    first = F.monotonically_increasing_id() % (1 << 33) == 0
    headed = F.when(first, F.concat(F.lit(",".join(RAW_COLUMNS) + "\n"), line)).otherwise(line)
    render_csv_text(raw).select(headed.alias("value")).write.mode("overwrite").text(path)


def csv_dump_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV dump with every column a string; values may span lines."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in (columns or RAW_COLUMNS)])
    return (spark.read.options(**CSV_OPTIONS).option("nullValue", CSV_NULL_TOKEN)
            .option("mode", "FAILFAST").schema(schema).csv(path))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file, block, record, text): the records of CSV files, headers included, however large a file is.

    Files are read in blocks by many tasks. A line break belongs to a value
    when the quotes before it are odd in number, so quotes are counted per
    block first, then per line within its block. Only records that cross the
    border of a block are put together from pieces of several blocks.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes")).select(
        "file", "block", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)).alias("quotes_before"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    inside = (F.col("quotes_before") + F.coalesce(F.sum("quotes").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))) % 2
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda line: line["value"]), "\n")
    pieces = checkpoint(lines.join(blocks, ["file", "block"]).withColumn("begins", 1 - inside)
                        .withColumn("record", F.sum("begins").over(in_block))
                        .groupBy("file", "block", "record").agg(text.alias("text")), spark, "csv-records")

    # Record 0 of a block continues the last record that began in an earlier one.
    last = pieces.groupBy("file", "block").agg(F.max("record").alias("last"))
    home = F.last(F.when(F.col("last") > 0, F.struct("block", F.col("last").alias("record"))), ignorenulls=True).over(earlier)
    placed = pieces.join(last.withColumn("home", home), ["file", "block"])
    border = F.col("record").isin(0) | (F.col("record") == F.col("last"))
    own = F.struct("block", "record")
    joined = (placed.filter(border).withColumn("home", F.when(F.col("record") == 0, F.col("home")).otherwise(own))
              .groupBy("file", "home").agg(F.array_sort(F.collect_list(F.struct("block", "text"))).alias("parts"))
              .select("file", "home.block", "home.record", F.array_join("parts.text", "\n").alias("text")))
    return placed.filter(~border).select("file", "block", "record", "text").unionByName(joined)


def large_csv_scan(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Like :func:`csv_dump_scan`, but one large file is read by many tasks."""
    schema = ", ".join(f"`{c}` string" for c in (columns or RAW_COLUMNS))
    data = csv_records(spark, path).filter((F.col("block") > 0) | (F.col("record") > 1))
    options = {**CSV_OPTIONS, "header": "false", "nullValue": CSV_NULL_TOKEN, "mode": "FAILFAST", "maxCharsPerColumn": "-1"}
    return data.select(F.from_csv("text", schema, options).alias("row")).select("row.*")


def parse_list_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """JSON array text of strings and nulls becomes a list; anything else []."""
    empty = F.array().cast("array<string>")
    out = {}
    for c in columns:
        v = J.parse(F.col(c))
        out[c] = F.when(J.is_string_list(v), J.string_list(v)).otherwise(empty)
    return df.withColumns(out)
