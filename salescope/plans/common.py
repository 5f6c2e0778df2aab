"""Helpers shared by the jobs: run folders and write-then-read materialisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.workspace import new_run_dir


def run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """``out_dir`` when given, else a new folder for this run of ``job``."""
    return out_dir.rstrip("/") if out_dir else new_run_dir(spark, job)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` as Parquet at a new ``path`` and returns the written copy."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
