"""Per (user, merchant) history features of the repeat-buyer task.

All eight history counts come from one aggregation over the log keyed by
(user_id, seller_id): the row count and the four action counts are plain partial
sums, and the three distinct counts (items, categories, days) are the sizes of sets.
Each task deduplicates its rows first, so the log is scanned once and shuffled as at
most one record per row, and a very busy pair arrives as a few sets. These hold distinct
values only: no more than the merchant's items, the categories and the days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import filters
from salescope.sources.schemas import ACTION_FEATURES, COUNT_FEATURES

PAIR_KEYS = ["user_id", "merchant_id"]


def pair_log_count():
    return F.count(F.lit(1)).alias("logs")


def pair_distinct_count(column: str, name: str):
    """Distinct values of ``column`` in the pair's history, null counting as one value."""
    missing = F.max(F.col(column).isNull().cast("int"))
    return (F.size(F.collect_set(column)) + missing).cast("long").alias(name)


def pair_action_count(code: int, name: str):
    return F.count_if(codes.is_action(code)).alias(name)


def pair_aggregates():
    """The eight history aggregates in feature order."""
    return [
        pair_log_count(),
        pair_distinct_count("item_id", "items"),
        pair_distinct_count("cat_id", "categories"),
        pair_distinct_count("time_stamp", "browse"),
        pair_action_count(codes.CLICK, "clicks"),
        pair_action_count(codes.CART, "carts"),
        pair_action_count(codes.PURCHASE, "purchase"),
        pair_action_count(codes.FAVORITE, "favorite"),
    ]


def pair_activity_stats(log: DataFrame) -> DataFrame:
    """History counts for every (user, merchant) pair present in the log."""
    keyed = log.withColumnRenamed("seller_id", "merchant_id")
    return keyed.groupBy(*PAIR_KEYS).agg(*pair_aggregates())


def restrict_to_pairs(log: DataFrame, pairs: DataFrame) -> DataFrame:
    """Log rows of the wanted pairs only; Spark chooses the join by the size of the pair set."""
    wanted = pairs.select("user_id", F.col("merchant_id").alias("seller_id")).distinct()
    return log.join(wanted, ["user_id", "seller_id"], "left_semi")


def profile_rows(info: DataFrame) -> DataFrame:
    """Distinct imputed profiles: null age 0 and null gender 2."""
    return filters.impute_profiles(info).select("user_id", "age_range", "gender").distinct()


def attach_profile(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row per pair row and distinct profile of its user; no profile gives nulls."""
    return pairs.join(profiles, "user_id", "left")


def attach_pair_features(pairs: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds the history counts; action counts of an empty history become 0."""
    joined = pairs.join(stats, PAIR_KEYS, "left")
    return filters.zero_fill(joined, ACTION_FEATURES)


def feature_table(
    pairs: DataFrame,
    profiles: DataFrame,
    stats: DataFrame,
    lead: list[str],
) -> DataFrame:
    """Pairs with profile and history features, columns ``lead`` then the ten features."""
    with_profile = attach_profile(pairs, profiles)
    out = attach_pair_features(with_profile, stats)
    return out.select(*lead, "age_range", "gender", *COUNT_FEATURES)


def train_features(pairs: DataFrame, log: DataFrame, info: DataFrame) -> DataFrame:
    """The labelled feature table: one row per training row and distinct profile."""
    stats = pair_activity_stats(restrict_to_pairs(log, pairs))
    return feature_table(pairs.select("user_id", "merchant_id", "label"), profile_rows(info), stats,
                         ["user_id", "merchant_id", "label"])


def one_row_per_label(pairs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The labelled feature rows a model learns from: one for every row of ``pairs``.

    A user with several profiles has several feature rows per pair; the one with the
    lowest age code, then gender, stands for all of them.
    """
    chosen = labelled.groupBy(*PAIR_KEYS).agg(F.min(F.struct("age_range", "gender", *COUNT_FEATURES)).alias("_row"))
    return pairs.select(*PAIR_KEYS, "label").join(chosen, PAIR_KEYS).select(*PAIR_KEYS, "label", "_row.*")


def scoring_features(template: DataFrame, log: DataFrame, info: DataFrame) -> DataFrame:
    """The unlabelled feature table: one row per template line and distinct profile."""
    stats = pair_activity_stats(restrict_to_pairs(log, template))
    return feature_table(template.select("line_no", "user_id", "merchant_id"), profile_rows(info), stats,
                         ["line_no", "user_id", "merchant_id"])


def pairs_without_history(train: DataFrame, template: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct labelled and template pairs with no log rows, with their row counts.

    ``has_log_user`` tells whether the user has any log row at all. The distinct pairs
    that the wanted users have in the log answer both questions.
    """
    tagged = train.select(F.lit("train").alias("source"), "user_id", "merchant_id").unionByName(
        template.select(F.lit("test").alias("source"), "user_id", "merchant_id")
    )
    per_pair = tagged.groupBy("source", "user_id", "merchant_id").agg(F.count(F.lit(1)).alias("rows"))
    log_pairs = (
        log.join(tagged.select("user_id").distinct(), "user_id", "left_semi")
        .select("user_id", F.col("seller_id").alias("merchant_id"))
        .distinct()
    )
    missing = per_pair.join(log_pairs, ["user_id", "merchant_id"], "left_anti")
    log_users = log_pairs.select("user_id").distinct().withColumn("has_log_user", F.lit(True))
    return (
        missing.join(log_users, "user_id", "left")
        .select("source", "user_id", "merchant_id", "rows",
                F.coalesce("has_log_user", F.lit(False)).alias("has_log_user"))
    )
