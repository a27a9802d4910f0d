"""Session helpers: time zone, shared work folders and table paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Calendar years, days and text renderings of timestamps are defined in UTC,
    whatever zone the cluster runs in.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Parse JSON objects that repeat a key, the last value winning, instead of calling them malformed."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by jobs and streaming checkpoints live below it, so they
    survive the loss of any executor. Raises when the setting is absent.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for their tables")
        # A single-machine session has no shared storage to name; keep its own folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="scholarlake-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/scholarlake/{label}-{uuid.uuid4().hex}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder or file that the calling job created in this run.

    Only for what the caller made itself (a fresh uuid-named staging folder,
    a file it has just written); never for a path that came from an argument or the data.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def stream_glob(root: str, name: str) -> str:
    """A path that a file stream source accepts for the table ``name``.

    File stream sources list a folder; a single-file table is addressed
    through a one-file glob so the source sees exactly that file.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def checkpoint(df: DataFrame, spark: SparkSession, label: str) -> DataFrame:
    """Cut lineage by writing ``df`` to a fresh shared folder and reading it back."""
    path = new_work_dir(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
