"""How well scores put the positive rows first, computed over a distributed order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.operators.ordering import with_row_index, with_running_totals


def best_first(scored: DataFrame) -> DataFrame:
    """Adds ``position``, from 0, with the highest ``prob`` first, then by user and merchant."""
    order = F.struct((-F.col("prob")).alias("prob"), "user_id", "merchant_id")
    return with_row_index(scored.withColumn("_order", order), "_order", "position").drop("_order")


def gain_curve(ordered: DataFrame, bands: int = 10) -> DataFrame:
    """Equal bands of rows from :func:`best_first`, and the share of positives reached by each.

    Band sizes differ by at most one, larger ones first; fewer rows than bands give one each.
    """
    size, larger = divmod(ordered.count(), bands)
    place = F.col("position")
    edge = larger * (size + 1)
    band = F.when(place < edge, F.floor(place / (size + 1))).otherwise(larger + F.floor((place - edge) / max(size, 1)))
    counts = ordered.groupBy((band + 1).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("label") == 1).alias("positives"), F.min("prob").alias("min_prob")
    )
    # At most ``bands`` rows are left.
    so_far = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return counts.withColumn("captured", F.try_divide(F.sum("positives").over(so_far), F.sum("positives").over(every)))


def roc_area(ordered: DataFrame) -> DataFrame:
    """One row: ``rows``, ``positives`` and the exact ``area`` under the ROC curve, null with one class only.

    The area is the chance that a positive row is scored higher than a negative one, a tie
    counting half. It follows from the mean position of each group of equal scores.
    """
    ties = ordered.groupBy("prob").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("p"), ((F.min("position") + F.max("position")) / 2).alias("place")
    )
    sums = ties.agg(F.sum("n").alias("rows"), F.sum("p").alias("positives"), F.sum(F.col("p") * F.col("place")).alias("places"))
    p, negatives = F.col("positives"), F.col("rows") - F.col("positives")
    # Positives in first places would have these positions; each place lost is a negative row in front.
    return sums.select("rows", "positives", (1 - F.try_divide(F.col("places") - p * (p - 1) / 2, p * negatives)).alias("area"))


def roc_area_by_group(scored: DataFrame, group: str) -> DataFrame:
    """Per group: ``rows``, ``positives`` and the exact ``area`` under the ROC curve, null with one class only."""
    ties = scored.groupBy(group, "prob").agg(F.count_if(F.col("label") == 1).alias("p"), F.count_if(F.col("label") != 1).alias("negatives"))
    ranked = with_running_totals(ties, group, [F.col("prob")], "negatives", "rank", "so_far")
    # A positive row beats the negative ones that score lower, and half of those that score the same.
    beaten = F.sum(F.col("p") * (F.col("so_far") - F.col("negatives") / 2))
    sums = ranked.groupBy(group).agg(F.sum("p").alias("positives"), F.sum("negatives").alias("negatives"), beaten.alias("beaten"))
    area = F.try_divide("beaten", F.col("positives") * F.col("negatives"))
    return sums.select(group, (F.col("positives") + F.col("negatives")).alias("rows"), "positives", area.alias("area"))
