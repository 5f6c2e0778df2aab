"""Summaries of the feature and pair tables, returned as typed DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.schemas import ALL_FEATURES


def table_shape(df: DataFrame, name: str, n_cols: int | None = None) -> DataFrame:
    """One row: the table's name, row count and column count."""
    cols = len(df.columns) if n_cols is None else n_cols
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows", F.lit(cols).cast("int").alias("n_cols")
    )


def describe_features(df: DataFrame, columns=ALL_FEATURES) -> DataFrame:
    """Per column: non-null count, mean, sample standard deviation, min and max.

    One aggregation pass computes every statistic of every column; the result is
    then turned into one row per column with ``stack``.
    """
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"{c}__n"),
            F.avg(col.cast("double")).alias(f"{c}__mean"),
            F.stddev_samp(col.cast("double")).alias(f"{c}__sd"),
            F.min(col).cast("long").alias(f"{c}__min"),
            F.max(col).cast("long").alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    stack_args = ", ".join(
        f"'{c}', `{c}__n`, `{c}__mean`, `{c}__sd`, `{c}__min`, `{c}__max`" for c in columns
    )
    return wide.selectExpr(
        f"stack({len(columns)}, {stack_args}) AS (feature, n, mean, stddev, min_value, max_value)"
    )


def label_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """Rows per label with each label's share of all rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy()))


def label_counts_by(df: DataFrame, by: str, label: str = "label") -> DataFrame:
    return df.groupBy(by, label).agg(F.count(F.lit(1)).alias("n"))


def label_means(df: DataFrame, columns=ALL_FEATURES, label: str = "label") -> DataFrame:
    """Per label: row count and the mean of every feature (nulls ignored; ids not averaged)."""
    return df.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in columns],
    )
