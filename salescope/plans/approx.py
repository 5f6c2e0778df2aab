"""Approximate summaries of the whole log, each one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.functions.codes import SALE_DAY
from salescope.operators import filters, sketches
from salescope.plans.common import materialize, run_dir
from salescope.sources import tables

# Probabilities of the pair-activity quantiles used to pick feature buckets.
PAIR_ACTIVITY_PROBABILITIES = (0.5, 0.9, 0.99, 0.999)


def approx_top_items_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = 100,
                              epsilon: float = 0.001) -> DataFrame:
    """Approximate top-k items by the day's engagement rows (frequent-items summary, error epsilon*N)."""
    return sketches.approx_top_engagement(tables.user_log(spark, data_dir), "item_id", day, k, epsilon)


def approx_buyers_per_seller(spark: SparkSession, data_dir: str, day: str = SALE_DAY, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct buyers of the day per seller (HyperLogLog++)."""
    rows = filters.filter_action(filters.filter_day(tables.user_log(spark, data_dir), day), codes.PURCHASE)
    return sketches.approx_distinct_by(rows, "seller_id", "user_id", rsd, "buyers_est")


def approx_daily_active_users(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active users per stored day text (HyperLogLog++)."""
    rows = filters.not_null(tables.user_log(spark, data_dir), "time_stamp")
    return sketches.approx_distinct_by(rows, "time_stamp", "user_id", rsd, "users_est")


def approx_pair_activity_quantiles(spark: SparkSession, data_dir: str,
                                   probabilities=PAIR_ACTIVITY_PROBABILITIES) -> DataFrame:
    """Approximate quantiles of the log rows per (user, seller) pair."""
    log = tables.user_log(spark, data_dir)
    per_pair = log.groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("logs"))
    return sketches.approx_quantiles(per_pair, "logs", probabilities)


def repeat_rate_by_history(spark: SparkSession, data_dir: str, probabilities=PAIR_ACTIVITY_PROBABILITIES,
                           out_dir: str | None = None) -> DataFrame:
    """Share of labelled pairs that are repeat buyers per bucket of pair history length.

    Bucket edges are approximate quantiles of the log rows per (user, seller) pair
    over the whole log. Bucket 0 holds pairs with at most the first edge of rows
    (pairs without history have 0); bucket i holds pairs above edge i-1 and at most
    edge i; the last bucket has no upper edge. ``pairs`` counts labelled rows,
    ``positives`` those with label 1.
    """
    log = tables.user_log(spark, data_dir)
    per_pair = materialize(
        log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(F.count(F.lit(1)).alias("logs")),
        f"{run_dir(spark, 'repeat_rate_by_history', out_dir)}/pair_logs",
    )
    cuts = [r["value"] for r in sketches.approx_quantiles(per_pair, "logs", probabilities).collect()]
    edges = sorted({int(c) for c in cuts if c is not None})
    labelled = tables.train_pairs(spark, data_dir).join(per_pair, ["user_id", "merchant_id"], "left")
    logs = F.coalesce(F.col("logs"), F.lit(0))
    bucket = sum((F.when(logs > F.lit(e), 1).otherwise(0) for e in edges), F.lit(0)).cast("int")
    lower = F.element_at(F.array(F.lit(None).cast("long"), *[F.lit(e).cast("long") for e in edges]), bucket + 1)
    upper = F.element_at(F.array(*[F.lit(e).cast("long") for e in edges], F.lit(None).cast("long")), bucket + 1)
    out = labelled.select(bucket.alias("bucket"), lower.alias("above_logs"), upper.alias("up_to_logs"), "label")
    return out.groupBy("bucket", "above_logs", "up_to_logs").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("label") == 1).alias("positives"),
    ).withColumn("rate", F.col("positives") / F.col("pairs"))
