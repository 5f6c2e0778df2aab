"""The submission: template lines in order, each with its pair's score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.ordering import with_row_index
from salescope.sources.schemas import SUBMISSION
from salescope.sources.sinks import write_indexed_csv


def pair_scores(scores: DataFrame) -> DataFrame:
    """One score per pair, so a pair scored on several lines never adds rows."""
    return scores.groupBy("user_id", "merchant_id").agg(F.max("prob").alias("prob"))


def align_scores(template: DataFrame, scores: DataFrame) -> DataFrame:
    """Template lines with their 0-based ``row_id`` by ``line_no`` and their pair's score.

    The template's own ``prob`` is dropped; a line whose pair has no score keeps null.
    """
    indexed = with_row_index(template.select("line_no", "user_id", "merchant_id"), "line_no")
    joined = indexed.join(pair_scores(scores), ["user_id", "merchant_id"], "left")
    return joined.select("row_id", "user_id", "merchant_id", "prob")


def write_submission(submission: DataFrame, path: str) -> None:
    """One CSV in row order: an unnamed index column, then user_id, merchant_id, prob."""
    write_indexed_csv(submission.select("row_id", "user_id", "merchant_id", "prob"), "row_id", path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Reads a written submission back with its declared types."""
    return spark.read.schema(SUBMISSION).option("header", True).csv(path)


def submission_checks(spark: SparkSession, path: str, template: DataFrame) -> DataFrame:
    """Checks a written submission against its template, one row per check.

    ``row_count``: as many rows as template lines (failures: the difference);
    ``order``: file row k holds the pair of the template line with the k-th smallest
    line_no and index k; ``prob_present``: no null prob; ``prob_range``: prob in [0, 1].
    """
    file_rows = read_submission(spark, path).withColumn("_read_order", F.monotonically_increasing_id())
    got = with_row_index(file_rows, "_read_order", name="position").select(
        F.col("position").alias("f_position"),
        F.col("row_id").alias("f_row_id"),
        F.col("user_id").alias("f_user_id"),
        F.col("merchant_id").alias("f_merchant_id"),
        F.col("prob").alias("f_prob"),
    )
    want = with_row_index(template.select("line_no", "user_id", "merchant_id"), "line_no", name="position").select(
        F.col("position").alias("t_position"),
        F.col("user_id").alias("t_user_id"),
        F.col("merchant_id").alias("t_merchant_id"),
    )
    pairs = got.join(want, F.col("f_position") == F.col("t_position"), "full_outer")
    order_ok = (
        (F.col("f_row_id") == F.col("f_position"))
        & (F.col("f_user_id") == F.col("t_user_id"))
        & (F.col("f_merchant_id") == F.col("t_merchant_id"))
    )
    summary = pairs.agg(
        F.count(F.col("f_position")).alias("file_rows"),
        F.count(F.col("t_position")).alias("template_rows"),
        F.count_if(~F.coalesce(order_ok, F.lit(False))).alias("order_failures"),
        F.count_if(F.col("f_position").isNotNull() & F.col("f_prob").isNull()).alias("null_prob"),
        F.count_if((F.col("f_prob") < 0) | (F.col("f_prob") > 1)).alias("bad_range"),
    )
    return summary.selectExpr(
        "stack(4, "
        "'row_count', abs(file_rows - template_rows), "
        "'order', order_failures, "
        "'prob_present', null_prob, "
        "'prob_range', bad_range) AS (check_name, failures)"
    ).select("check_name", (F.col("failures") == 0).alias("passed"), F.col("failures").cast("long"))
