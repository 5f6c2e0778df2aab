"""How users and merchants behave over time: cohorts of buyers, interest before the sale, activity profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes


def _purchase() -> Column:
    return codes.is_action(codes.PURCHASE)


def purchase_cohorts(log: DataFrame) -> DataFrame:
    """Buyers of a merchant by the month of their first purchase there, followed through later months.

    A pair's months are the bits of one number, so each pair is one record in the only
    shuffle of the log. Rows whose day has no month are left out.
    """
    day = codes.full_day()
    valid = log.where(_purchase() & day.rlike(r"^(0[1-9]|1[0-2])[0-9]{2}\z"))
    month_bit = F.call_function("shiftleft", F.lit(1), F.substring(day, 1, 2).cast("int"))
    months = valid.groupBy("user_id", "seller_id").agg(F.bit_or(month_bit).alias("months"))
    # Few different sets of months exist, whatever the number of pairs.
    sets = months.groupBy("months").agg(F.count(F.lit(1)).alias("pairs"))
    listed = F.filter(F.sequence(F.lit(1), F.lit(12)), lambda month: F.getbit("months", month) == 1)
    rows = sets.select("pairs", F.array_min(listed).alias("cohort_month"), F.explode(listed).alias("month"))
    counts = rows.groupBy("cohort_month", "month").agg(F.sum("pairs").alias("pairs"))
    sizes = counts.where("month = cohort_month").select("cohort_month", F.col("pairs").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "month", "pairs", "cohort_size", (F.col("pairs") / F.col("cohort_size")).alias("share"))


def interest_conversion(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Per seller, the items that users carted or favourited before ``day``, and those they bought on it."""
    earlier = codes.full_day()
    interest = F.col("action_type").isin(codes.CART, codes.FAVORITE) & earlier.rlike(r"^[0-9]{4}\z") & (earlier >= "0101") & (earlier < day)
    bought = codes.is_day(day) & _purchase()
    wanted = log.where(F.col("item_id").isNotNull() & (interest | bought)).groupBy("seller_id", "user_id", "item_id").agg(
        F.bool_or(F.coalesce(interest, F.lit(False))).alias("interested"), F.bool_or(F.coalesce(bought, F.lit(False))).alias("converted")
    )
    counts = wanted.where("interested").groupBy("seller_id").agg(F.count(F.lit(1)).alias("interested"), F.count_if("converted").alias("converted"))
    return counts.withColumn("rate", F.col("converted") / F.col("interested"))


def daily_activity(log: DataFrame) -> DataFrame:
    """Rows and purchases per user, seller and day: all that the activity profiles need of the log."""
    return log.groupBy("user_id", "seller_id", codes.full_day().alias("day")).agg(
        F.count(F.lit(1)).alias("logs"), F.count_if(_purchase()).alias("purchases")
    )


def user_activity(daily: DataFrame) -> DataFrame:
    """Per user: log rows, distinct merchants, distinct known days, and purchases."""
    return daily.groupBy("user_id").agg(
        F.sum("logs").alias("user_logs"), F.count_distinct("seller_id").alias("user_merchants"),
        F.count_distinct("day").alias("user_days"), F.sum("purchases").alias("user_purchases"),
    )


def log_activity(log: DataFrame) -> DataFrame:
    """The counts of :func:`user_activity` straight from the log, shuffled once as one record per task and user."""
    return log.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_logs"), F.size(F.collect_set("seller_id")).cast("long").alias("user_merchants"),
        F.size(F.collect_set(codes.full_day())).cast("long").alias("user_days"), F.count_if(_purchase()).alias("user_purchases"),
    )


def merchant_activity(daily: DataFrame) -> DataFrame:
    """Per merchant: log rows, users, buyers, and buyers with purchases on two or more known days."""
    users = daily.groupBy(F.col("seller_id").alias("merchant_id"), "user_id").agg(
        F.sum("logs").alias("logs"), F.sum("purchases").alias("purchases"),
        F.count_if((F.col("purchases") > 0) & F.col("day").isNotNull()).alias("days"),
    )
    return users.groupBy("merchant_id").agg(
        F.sum("logs").alias("merchant_logs"), F.count(F.lit(1)).alias("merchant_users"),
        F.count_if(F.col("purchases") > 0).alias("merchant_buyers"), F.count_if(F.col("days") >= 2).alias("merchant_repeat_buyers"),
    )


def pair_context(pairs: DataFrame, daily: DataFrame) -> DataFrame:
    """Every distinct pair with the activity of its user and of its merchant, 0 where there is none."""
    wanted = pairs.select("user_id", "merchant_id").distinct()
    users = user_activity(daily.join(wanted.select("user_id").distinct(), "user_id", "left_semi"))
    joined = wanted.join(users, "user_id", "left").join(merchant_activity(daily), "merchant_id", "left").fillna(0)
    return joined.select("user_id", "merchant_id", *users.columns[1:], "merchant_logs", "merchant_users", "merchant_buyers", "merchant_repeat_buyers")
