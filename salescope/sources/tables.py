"""Readers of the shop's tables, always with their declared schema.

A table is a Parquet file or folder, or raw text as it was delivered: ``<name>.csv`` with a
header, or ``<name>.txt`` with one value on each line. Either may be a folder of any number of
files. Every job reads its tables here, so every job also runs on a folder of raw files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.sources.log_lines import read_text_lines
from salescope.sources.schemas import SCHEMAS
from salescope.sources.sinks import read_csv
from salescope.sources.workspace import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads a table with its declared schema: Parquet, or raw text where there is no Parquet.

    In CSV an empty field is null and empty text stands in quotes.
    """
    stored, schema = table_path(data_dir, name), SCHEMAS[name]
    raw = stored.removesuffix(".parquet")
    if not path_exists(spark, stored):
        if path_exists(spark, f"{raw}.csv"):
            return read_csv(spark, f"{raw}.csv", schema, keep_empty=True)
        if path_exists(spark, f"{raw}.txt"):
            return read_text_lines(spark, f"{raw}.txt").toDF(*schema.names)
    return spark.read.schema(schema).parquet(stored)


def user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_log")


def user_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_info")


def excluded_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "excluded_users")


def train_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_pairs")


def test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "test_pairs")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
