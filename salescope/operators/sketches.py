"""Bounded-memory approximate summaries of the log.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and quantiles
its Greenwald-Khanna summary (``percentile_approx``); frequent values use its frequent-items
summary (``approx_top_k``). All three merge per-task sketches of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import filters
from salescope.operators.ranking import top_k


def approx_distinct_by(df: DataFrame, key: str, value: str, rsd: float, name: str) -> DataFrame:
    """Estimated distinct ``value`` per ``key`` within relative standard error ``rsd``."""
    return df.groupBy(key).agg(F.approx_count_distinct(value, rsd).cast("long").alias(name))


def approx_quantiles(values: DataFrame, column: str, probabilities, accuracy: int = 10_000) -> DataFrame:
    """One row per probability with an approximate quantile (rank error 1/accuracy)."""
    probs = [float(p) for p in probabilities]
    q = values.agg(F.percentile_approx(column, probs, accuracy).alias("_q"))
    return q.select(
        F.posexplode(F.col("_q")).alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in probs]), F.col("_i") + 1).alias("p"),
        F.col("value").cast("long").alias("value"),
    )


def heavy_hitters(df: DataFrame, key: str, k: int, epsilon: float) -> DataFrame:
    """The ``k`` most frequent ``key`` values with counts that are off by at most ``epsilon`` of all rows.

    Every value with a larger share than that is found if ``k`` leaves room for it.
    """
    # The summary errs by at most 3.5 rows in as many as the values it tracks.
    tracked = math.ceil(3.5 / epsilon)
    top = df.agg(F.call_function("approx_top_k", F.col(key), F.lit(k), F.lit(max(k, tracked))).alias("top"))
    return top.select(F.inline("top")).toDF(key, "n_est")


def approx_top_engagement(log: DataFrame, key: str = "item_id", day: str = codes.SALE_DAY,
                          k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """Approximate top-k keys by the day's engagement rows in one bounded-memory pass."""
    rows = filters.not_null(filters.engagement_rows(log, day), key)
    return top_k(heavy_hitters(rows, key, k, epsilon), key, k, n="n_est")
