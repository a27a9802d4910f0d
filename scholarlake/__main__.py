"""Run one job and write its result as Parquet.

    spark-submit --py-files scholarlake.zip -m scholarlake JOB ROOT OUT
    python -m scholarlake JOB ROOT OUT

JOB is a job name from ``scholarlake.plans`` (for example
``research_trends`` or ``stream_ingest``), ROOT the folder holding the
stored tables as ``<name>.parquet``, OUT the folder for the result.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

PLAN_MODULES = ["layers", "gold", "lookup", "quality", "ingest", "export", "streams", "models"]


def find_job(name: str):
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"scholarlake.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scholarlake", description="Run one scholarlake job.")
    parser.add_argument("job")
    parser.add_argument("root", help="folder holding the stored tables")
    parser.add_argument("out", help="folder for the job's result (replaced)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"scholarlake-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
