"""Runnable jobs. Each takes ``(spark, root)``: ``root`` is the folder that
holds the stored tables as ``<name>.parquet``. Jobs that write tables put
them in a fresh folder below the cluster's shared ``spark.checkpoint.dir``
and return what they read back, so the returned DataFrame has a short
lineage that survives the loss of executors."""
