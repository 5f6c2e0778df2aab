"""Labelled examples from the log itself: a month's buyers, what was known of them, and whether they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators.features import PAIR_KEYS, pair_action_count, pair_log_count
from salescope.sources.schemas import ACTION_FEATURES, COUNT_FEATURES

_DISTINCT = {"items": "item_id", "categories": "cat_id", "browse": "day"}


def _dated(log: DataFrame) -> DataFrame:
    """The log rows whose day has a month, with ``day`` and ``month``."""
    day = codes.full_day()
    return log.where(day.rlike(r"^(0[1-9]|1[0-2])[0-9]{2}\z")).withColumn("day", day).withColumn("month", F.substring("day", 1, 2).cast("int"))


def latest_month(log: DataFrame) -> int | None:
    """The last month with a log row, found among the different days."""
    return _dated(log.select("time_stamp").distinct()).agg(F.max("month")).first()[0]


def monthly_activity(log: DataFrame) -> DataFrame:
    """Counts and distinct values per month, of every user and merchant with a purchase; rows whose day has no month are left out.

    The other pairs, by far the most, are dropped before their values are collected.
    """
    dated = _dated(log)
    buyers = dated.where(codes.is_action(codes.PURCHASE)).select(F.col("user_id").alias("_buyer"), F.col("seller_id").alias("_seller")).distinct()
    bought = F.col("user_id").eqNullSafe(F.col("_buyer")) & F.col("seller_id").eqNullSafe(F.col("_seller"))
    dated = dated.join(buyers, bought, "left_semi")
    actions = zip(ACTION_FEATURES, (codes.CLICK, codes.CART, codes.PURCHASE, codes.FAVORITE))
    return dated.groupBy("month", "user_id", F.col("seller_id").alias("merchant_id")).agg(
        pair_log_count(), *(pair_action_count(code, name) for name, code in actions),
        # Within a struct a missing value counts like any other.
        *(F.collect_set(F.struct(column)).alias(name) for name, column in _DISTINCT.items()),
    )


def monthly_pairs(monthly: DataFrame, latest: int | None) -> DataFrame:
    """Each month's buyers with their history up to its end; ``label`` is 1 if they buy again the next month.

    ``monthly`` is the result of :func:`monthly_activity`. The ``latest`` month of the log gives no rows, as
    nothing is known of the one after it. A pair has at most twelve months to look back on.
    """
    pair = Window.partitionBy(*PAIR_KEYS).orderBy("month")
    so_far = pair.rowsBetween(Window.unboundedPreceding, 0)
    again = (F.lead("month").over(pair) == F.col("month") + 1) & (F.lead("purchase").over(pair) > 0)
    history = {
        name: F.size(F.array_distinct(F.flatten(F.collect_list(name).over(so_far)))).cast("long") if name in _DISTINCT else F.sum(name).over(so_far)
        for name in COUNT_FEATURES
    }
    rows = monthly.select("month", *PAIR_KEYS, F.coalesce(again, F.lit(False)).cast("int").alias("label"),
                          (F.col("purchase") > 0).alias("_buys"), *(count.alias(name) for name, count in history.items()))
    return rows.where(F.col("_buys") & (F.col("month") < F.lit(latest))).drop("_buys")
