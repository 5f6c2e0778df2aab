"""Sale-day buyers and how they split by gender and age.

Buyers are a distinct set of user ids, never collected to the driver; profiles are
matched with a semi-join. Shares are taken over the few output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import filters
from salescope.operators.cohorts import DEFAULT_BROADCAST_ROWS


def bought_on(day: str = codes.SALE_DAY):
    """True for a purchase row of ``day``; false (never null) otherwise."""
    return F.coalesce(codes.is_day(day) & codes.is_action(codes.PURCHASE), F.lit(False))


def sale_day_buyers(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct users with at least one purchase row on ``day``."""
    return filters.filter_action(filters.filter_day(log, day), codes.PURCHASE).select("user_id").distinct()


def sale_day_non_buyers(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Distinct log users without a purchase row on ``day``.

    One aggregation per user (partial first, so a hot user is one row per task)
    decides both membership in the log and the absence of a purchase.
    """
    per_user = log.groupBy("user_id").agg(F.bool_or(bought_on(day)).alias("bought"))
    return per_user.where(~F.col("bought")).select("user_id")


def buyer_profiles(info: DataFrame, buyers: DataFrame) -> DataFrame:
    """Profile rows of the buyers, unchanged and with repeats (left semi-join)."""
    return info.join(buyers.select("user_id"), "user_id", "left_semi")


def profiles_minus_non_buyers(info: DataFrame, log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Profile rows of users who are not non-buyers: buyers plus users with no log rows."""
    return info.join(sale_day_non_buyers(log, day), "user_id", "left_anti")


def segment_count(df: DataFrame, predicate, name: str = "n") -> DataFrame:
    """Rows matching ``predicate`` as one count; an empty segment gives no row."""
    return df.where(predicate).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 0)


def with_share(counts: DataFrame, n: str, name: str = "share") -> DataFrame:
    """Adds each row's share of the column total (over the few output rows)."""
    return counts.withColumn(name, F.col(n) / F.sum(n).over(Window.partitionBy()))


def distinct_users_by(profiles: DataFrame, segments: list[str], name: str = "buyers") -> DataFrame:
    """Distinct users per segment combination; repeated rows do not add."""
    return profiles.select("user_id", *segments).distinct().groupBy(*segments).agg(
        F.count(F.lit(1)).alias(name)
    )


def buyers_by_gender(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Buyers per known gender (0, 1) with their share of the known total."""
    profiles = filters.filter_known_gender(buyer_profiles(info, sale_day_buyers(log, day)))
    return with_share(distinct_users_by(profiles, ["gender"]), "buyers").select("gender", "buyers", "share")


def buyers_by_age_range(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Buyers per age code 1..8 with shares; empty codes give no row."""
    profiles = filters.filter_known_age(buyer_profiles(info, sale_day_buyers(log, day)))
    return with_share(distinct_users_by(profiles, ["age_range"]), "buyers").select("age_range", "buyers", "share")


def buyers_by_age_band(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Buyers per age band (codes 7 and 8 merged) with shares."""
    profiles = filters.with_age_band(buyer_profiles(info, sale_day_buyers(log, day)))
    profiles = filters.not_null(profiles, "age_band")
    return with_share(distinct_users_by(profiles, ["age_band"]), "buyers").select("age_band", "buyers", "share")


def buyers_by_gender_and_age_band(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Buyers per (known gender, age band) with their share of all such buyers."""
    profiles = filters.with_age_band(filters.filter_known_gender(buyer_profiles(info, sale_day_buyers(log, day))))
    profiles = filters.not_null(profiles, "age_band")
    counts = distinct_users_by(profiles, ["gender", "age_band"])
    return with_share(counts, "buyers").select("gender", "age_band", "buyers", "share")


def profiles_without_non_buyers_by_gender(log: DataFrame, info: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Known-gender split of buyers plus profiled users who have no log rows."""
    kept = filters.filter_known_gender(profiles_minus_non_buyers(info, log, day))
    return distinct_users_by(kept, ["gender"], name="users")


def sale_day_overview(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """One row of the day's totals: rows, engagement rows, buyers, items and sellers."""
    rows = filters.filter_day(log, day)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(codes.is_engagement()).alias("engagement_rows"),
        F.count_distinct(F.when(codes.is_action(codes.PURCHASE), F.col("user_id"))).alias("buyers"),
        F.count_distinct("item_id").alias("items"),
        F.count_distinct("seller_id").alias("sellers"),
    )


def seller_funnel(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Per seller, the day's clicks, carts, purchases, favourites and distinct buyers."""
    return sale_day_funnel(log, "seller_id", day)


def sale_day_funnel(log: DataFrame, key: str, day: str = codes.SALE_DAY) -> DataFrame:
    """Per ``key`` value, the day's clicks, carts, purchases, favourites and distinct buyers."""
    rows = filters.filter_day(log, day)
    return rows.groupBy(key).agg(
        F.count_if(codes.is_action(codes.CLICK)).alias("clicks"),
        F.count_if(codes.is_action(codes.CART)).alias("carts"),
        F.count_if(codes.is_action(codes.PURCHASE)).alias("purchases"),
        F.count_if(codes.is_action(codes.FAVORITE)).alias("favorites"),
        F.count_distinct(F.when(codes.is_action(codes.PURCHASE), F.col("user_id"))).alias("buyers"),
    )


def young_engagement_share(log: DataFrame, excluded: DataFrame, day: str = codes.SALE_DAY,
                           key: str = "seller_id", max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per ``key`` value, all engagement rows of the day and those of users not excluded.

    A small excluded set (counted first) is shipped to every task and each row is
    flagged map-side before one count per key. A larger set is matched after the
    rows are counted per (user, key), so the user join sees one row per pair rather
    than every raw row of a hot user.
    """
    rows = filters.engagement_rows(log, day)
    marked = excluded.select("user_id").distinct().withColumn("excluded", F.lit(True))
    if marked.count() <= max_broadcast_rows:
        flagged = rows.select("user_id", key).join(F.broadcast(marked), "user_id", "left").withColumn("n", F.lit(1))
    else:
        per_user = rows.groupBy("user_id", key).agg(F.count(F.lit(1)).alias("n"))
        flagged = per_user.join(marked, "user_id", "left")
    out = flagged.groupBy(key).agg(
        F.sum("n").alias("n_all"),
        F.sum(F.when(F.col("excluded").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_young"),
    )
    return out.withColumn("young_share", F.col("n_young") / F.col("n_all"))


def young_buyers_by(log: DataFrame, excluded: DataFrame, key: str, day: str = codes.SALE_DAY,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per ``key`` value, distinct buyers of the day among users not in ``excluded``.

    Purchases are reduced to distinct (user, key) pairs first; the excluded set is
    broadcast when its checked count allows, else matched by a shuffle join of
    those pairs, so no raw purchase row of a hot user crosses the join.
    """
    pairs = filters.filter_action(filters.filter_day(log, day), codes.PURCHASE).select("user_id", key).distinct()
    ids = excluded.select("user_id").distinct()
    if ids.count() <= max_broadcast_rows:
        kept = pairs.join(F.broadcast(ids), "user_id", "left_anti")
    else:
        marked = ids.withColumn("_excluded", F.lit(True))
        kept = pairs.join(marked, "user_id", "left").where(F.col("_excluded").isNull()).drop("_excluded")
    return kept.groupBy(key).agg(F.count(F.lit(1)).alias("young_buyers"))
