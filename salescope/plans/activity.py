"""Activity reports: day totals, the seller funnel, daily curves and young engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.functions.codes import SALE_DAY
from salescope.operators import cohorts, demographics, filters, quality
from salescope.sources import tables
from salescope.sources.workspace import checkpoint_root


def sale_day_overview(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """One row of the day's totals: rows, engagement rows, buyers, items and sellers."""
    return demographics.sale_day_overview(tables.user_log(spark, data_dir), day)


def seller_sale_day_funnel(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per seller, the day's clicks, carts, purchases, favourites and distinct buyers."""
    return demographics.seller_funnel(tables.user_log(spark, data_dir), day)


def daily_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per (stored day text, action code): the activity curve around the sale."""
    return quality.daily_action_counts(tables.user_log(spark, data_dir))


def young_engagement_share_by_seller(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per seller, the share of the day's engagement rows from users not known to be over 29."""
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, data_dir))
    return demographics.young_engagement_share(log, excluded, day).select(
        "seller_id", "n_all", "n_young", "young_share"
    )


def brand_sale_day_funnel(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per brand (null brand as its own row), the day's clicks, carts, purchases, favourites and buyers."""
    return demographics.sale_day_funnel(tables.user_log(spark, data_dir), "brand_id", day).select(
        "brand_id", "clicks", "carts", "purchases", "favorites", "buyers"
    )


def category_young_engagement_share(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per category, the share of the day's engagement rows from users not known to be over 29."""
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, data_dir))
    return demographics.young_engagement_share(log, excluded, day, key="cat_id").select(
        "cat_id", "n_all", "n_young", "young_share"
    )


def young_buyers_by_category(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per category, distinct sale-day buyers among users not known to be over 29.

    A purchase row counts for its category; a user is excluded when any profile row
    has an unknown age or one outside the young codes, and users without a profile
    are kept. Rows without a category form their own group.
    """
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, data_dir))
    return demographics.young_buyers_by(log, excluded, "cat_id", day).select("cat_id", "young_buyers")


def young_buyers_by_brand(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per brand, distinct sale-day buyers among users not known to be over 29.

    Same rules as the category report; purchases of items without a brand form
    their own group.
    """
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, data_dir))
    return demographics.young_buyers_by(log, excluded, "brand_id", day).select("brand_id", "young_buyers")


def seller_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant, its labelled sale-day buyers and the share who came back to buy again.

    ``buyers`` counts distinct users in the labelled pairs of the merchant,
    ``repeat_buyers`` those whose pair has label 1; repeated pair rows do not add.
    """
    pairs = tables.train_pairs(spark, data_dir)
    per_merchant = pairs.groupBy("merchant_id").agg(
        F.count_distinct("user_id").alias("buyers"),
        F.count_distinct(F.when(F.col("label") == 1, F.col("user_id"))).alias("repeat_buyers"),
    )
    return per_merchant.withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))


def normalized_day():
    """The stored day as ``MMDD``: a day that lost its leading zero ('511') is padded back."""
    day = F.col("time_stamp")
    # Padding also cuts, which would turn longer text into a day.
    return F.when(F.length(day) < 4, F.lpad(day, 4, "0")).otherwise(day)


def sale_day_lift_by_seller(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per seller, sale-day engagement rows against its average engagement rows per other day.

    Other days are the distinct valid days (``MMDD`` after padding a lost leading
    zero) of the whole log other than the sale day, so a seller's quiet days count
    as zero. ``lift`` is the sale-day rows over that average; null without any
    engagement on other days. The log is read once into per (seller, day) counts,
    at most sellers x calendar days rows, which serve both the day count and the sums.
    """
    log = tables.user_log(spark, data_dir).withColumn("_day", normalized_day())
    checkpoint_root(spark)
    per_day = (
        log.where(F.col("_day").rlike(quality.DAY_PATTERN))
        .groupBy("seller_id", "_day")
        .agg(F.count_if(codes.is_engagement()).alias("n"))
        .checkpoint(eager=True)
    )
    n_days = per_day.where(F.col("_day") != day).agg(F.count_distinct("_day").alias("days")).first()["days"]
    per_seller = per_day.groupBy("seller_id").agg(
        F.sum(F.when(F.col("_day") == day, F.col("n")).otherwise(0)).alias("sale_day_rows"),
        F.sum(F.when(F.col("_day") != day, F.col("n")).otherwise(0)).alias("other_rows"),
        F.max("n").alias("_any"),
    ).where(F.col("_any") > 0)
    baseline = F.col("other_rows") / F.lit(n_days) if n_days else F.lit(None).cast("double")
    return per_seller.select(
        "seller_id",
        F.col("sale_day_rows").cast("long").alias("sale_day_rows"),
        baseline.alias("baseline_daily_rows"),
        F.when(F.col("other_rows") > 0, F.col("sale_day_rows") / baseline).alias("lift"),
    )


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.

SALE_DAY_OVERVIEW_SQL = """
SELECT count(*) AS rows,
       count(*) FILTER (WHERE action_type IN (1, 2, 3)) AS engagement_rows,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS buyers,
       count(DISTINCT item_id) AS items,
       count(DISTINCT seller_id) AS sellers
FROM user_log WHERE time_stamp = '1111'
"""

def _funnel_sql(key: str) -> str:
    return f"""
SELECT {key},
       count(*) FILTER (WHERE action_type = 0) AS clicks,
       count(*) FILTER (WHERE action_type = 1) AS carts,
       count(*) FILTER (WHERE action_type = 2) AS purchases,
       count(*) FILTER (WHERE action_type = 3) AS favorites,
       count(DISTINCT user_id) FILTER (WHERE action_type = 2) AS buyers
FROM user_log WHERE time_stamp = '1111' GROUP BY {key}
"""


SELLER_SALE_DAY_FUNNEL_SQL = _funnel_sql("seller_id")
BRAND_SALE_DAY_FUNNEL_SQL = _funnel_sql("brand_id")

DAILY_ACTION_COUNTS_SQL = "SELECT time_stamp, action_type, count(*) AS n FROM user_log GROUP BY ALL"


def _young_share_sql(key: str) -> str:
    return f"""
SELECT {key}, n_all, n_young, n_young / n_all AS young_share FROM (
  SELECT {key}, count(*) AS n_all,
         count(*) FILTER (WHERE user_id NOT IN (
           SELECT user_id FROM user_info WHERE age_range IS NULL OR age_range NOT IN (1, 2, 3))) AS n_young
  FROM user_log WHERE time_stamp = '1111' AND action_type IN (1, 2, 3) GROUP BY {key})
"""


YOUNG_ENGAGEMENT_SHARE_BY_SELLER_SQL = _young_share_sql("seller_id")
CATEGORY_YOUNG_ENGAGEMENT_SHARE_SQL = _young_share_sql("cat_id")

def _young_buyers_sql(key: str) -> str:
    return f"""
SELECT {key}, count(DISTINCT user_id) AS young_buyers FROM user_log
WHERE time_stamp = '1111' AND action_type = 2
  AND user_id NOT IN (SELECT user_id FROM user_info WHERE age_range IS NULL OR age_range NOT IN (1, 2, 3))
GROUP BY {key}
"""


YOUNG_BUYERS_BY_CATEGORY_SQL = _young_buyers_sql("cat_id")
YOUNG_BUYERS_BY_BRAND_SQL = _young_buyers_sql("brand_id")

SELLER_REPEAT_RATE_SQL = """
SELECT merchant_id, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (WHERE label = 1) AS repeat_buyers,
       count(DISTINCT user_id) FILTER (WHERE label = 1) / count(DISTINCT user_id) AS repeat_rate
FROM train_pairs GROUP BY merchant_id
"""

SALE_DAY_LIFT_BY_SELLER_SQL = """
WITH days AS (
  SELECT count(DISTINCT d) AS n FROM (SELECT CASE WHEN length(time_stamp) < 4 THEN lpad(time_stamp, 4, '0') ELSE time_stamp END AS d FROM user_log)
  WHERE regexp_full_match(d, '(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])') AND d <> '1111'),
per_seller AS (
  SELECT seller_id,
         count(*) FILTER (WHERE d = '1111') AS sale_day_rows,
         count(*) FILTER (WHERE d <> '1111') AS other_rows
  FROM (SELECT seller_id, CASE WHEN length(time_stamp) < 4 THEN lpad(time_stamp, 4, '0') ELSE time_stamp END AS d FROM user_log WHERE action_type IN (1, 2, 3))
  WHERE regexp_full_match(d, '(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])')
  GROUP BY seller_id)
SELECT seller_id, sale_day_rows, other_rows / days.n AS baseline_daily_rows,
       CASE WHEN other_rows > 0 THEN sale_day_rows / (other_rows / days.n) END AS lift
FROM per_seller, days
"""
