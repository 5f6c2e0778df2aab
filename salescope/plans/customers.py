"""What customers buy together, how they come back, and how they differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.codes import SALE_DAY
from salescope.operators import baskets, competitors, gender, history, loyalty, recommendations, segments
from salescope.plans.common import materialize, run_dir
from salescope.sources import tables
from salescope.sources.workspace import parquet_stage


def items_bought_together(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item, the k other items that most of its buyers also bought, on any day."""
    bought = baskets.purchased_items(tables.user_log(spark, data_dir))
    return baskets.bought_together(materialize(bought, f"{run_dir(spark, 'items_bought_together')}/bought"), k)


def _daily_activity(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    return materialize(loyalty.daily_activity(tables.user_log(spark, data_dir)), f"{run_dir(spark, job)}/daily")


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """All users of the log in five groups of similar activity."""
    named = loyalty.log_activity(tables.user_log(spark, data_dir)).toDF("user_id", "logs", "merchants", "days", "purchases")
    return segments.segmented_users(materialize(named, f"{run_dir(spark, 'user_segments')}/users"))


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New buyers of a merchant by month, and how many of them buy there again in each later month."""
    return loyalty.purchase_cohorts(tables.user_log(spark, data_dir))


def presale_interest_conversion(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Per seller, the items that users carted or favourited before the sale and then bought on the sale day."""
    return loyalty.interest_conversion(tables.user_log(spark, data_dir), day)


def pair_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every labelled and template pair, how active its user is and how well its merchant keeps buyers."""
    pairs = tables.train_pairs(spark, data_dir).select("user_id", "merchant_id").unionByName(
        tables.test_pairs(spark, data_dir).select("user_id", "merchant_id")
    )
    return loyalty.pair_context(pairs, _daily_activity(spark, data_dir, "pair_context_features"))


def monthly_training_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each month's buyers of each merchant, their history until then, and whether they bought again the next month."""
    folder = run_dir(spark, "monthly_training_pairs", out_dir)
    log = tables.user_log(spark, data_dir)
    return history.monthly_pairs(parquet_stage(spark, f"{folder}/monthly", lambda: history.monthly_activity(log)), history.latest_month(log))


def sales_lost_to_competitors(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """For each seller, the competitors from whom its interested users bought the same kind of goods on the sale day."""
    interest = competitors.interest_and_sales(tables.user_log(spark, data_dir), day)
    return competitors.lost_to_competitors(materialize(interest, f"{run_dir(spark, 'sales_lost_to_competitors')}/interest"), k)


def merchant_recommendations(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = 10) -> DataFrame:
    """For every user, the k merchants they have not bought from yet but most likely will on ``day``."""
    folder = run_dir(spark, "merchant_recommendations")
    visits = materialize(recommendations.visited_merchants(tables.user_log(spark, data_dir), day), f"{folder}/visits")
    return recommendations.filled_up(materialize(recommendations.similar_merchants(visits, k), f"{folder}/similar"), visits, k)


def unknown_gender_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every user of the log with the known and the predicted gender.

    The share of known users predicted right is written next to the result, as ``accuracy``.
    """
    folder = run_dir(spark, "unknown_gender_predictions", out_dir)
    known = gender.known_genders(tables.user_info(spark, data_dir))
    users = parquet_stage(
        spark, f"{folder}/users", lambda: gender.user_categories(tables.user_log(spark, data_dir)).join(known, "user_id", "left")
    )
    result = parquet_stage(spark, f"{folder}/predictions", lambda: gender.predicted_genders(users))
    right = (F.col("known_gender") == F.col("predicted_gender")).cast("double")
    parquet_stage(spark, f"{folder}/accuracy", lambda: result.agg(F.count("known_gender").alias("users"), F.avg(right).alias("accuracy")))
    return result


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT user_id, item_id FROM user_log WHERE action_type = 2 AND item_id IS NOT NULL),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS both_buyers
  FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY both_buyers DESC, other_item_id) AS rank FROM pairs)
SELECT item_id, rank, other_item_id, both_buyers, both_buyers / n AS share
FROM ranked JOIN buyers USING (item_id) WHERE rank <= 10
"""

_FULL_DAY = "CASE WHEN regexp_full_match(time_stamp, '[0-9]{3}') THEN '0' || time_stamp ELSE time_stamp END"

REPEAT_PURCHASE_COHORTS_SQL = f"""
WITH days AS (SELECT user_id, seller_id, {_FULL_DAY} AS day FROM user_log WHERE action_type = 2),
months AS (
  SELECT DISTINCT user_id, seller_id, CAST(day[1:2] AS INTEGER) AS month FROM days
  WHERE regexp_full_match(day, '(0[1-9]|1[0-2])[0-9][0-9]')),
cohorts AS (SELECT *, min(month) OVER (PARTITION BY user_id, seller_id) AS cohort_month FROM months),
counts AS (SELECT cohort_month, month, count(*) AS pairs FROM cohorts GROUP BY ALL)
SELECT cohort_month, month, pairs, max(pairs) OVER (PARTITION BY cohort_month) AS cohort_size,
       pairs / max(pairs) OVER (PARTITION BY cohort_month) AS share
FROM counts
"""

PRESALE_INTEREST_CONVERSION_SQL = f"""
WITH days AS (SELECT *, {_FULL_DAY} AS day FROM user_log WHERE item_id IS NOT NULL),
interest AS (
  SELECT DISTINCT seller_id, user_id, item_id FROM days
  WHERE action_type IN (1, 3) AND regexp_full_match(day, '[0-9]{{4}}') AND day BETWEEN '0101' AND '1110'),
sold AS (SELECT DISTINCT seller_id, user_id, item_id, 1 AS sold FROM user_log WHERE time_stamp = '1111' AND action_type = 2)
SELECT seller_id, count(*) AS interested, count(sold) AS converted, count(sold) / count(*) AS rate
FROM interest LEFT JOIN sold USING (seller_id, user_id, item_id) GROUP BY seller_id
"""

PAIR_CONTEXT_FEATURES_SQL = f"""
WITH log AS (SELECT *, {_FULL_DAY} AS day, action_type IS NOT DISTINCT FROM 2 AS bought FROM user_log),
pairs AS (SELECT user_id, merchant_id FROM train_pairs UNION SELECT user_id, merchant_id FROM test_pairs),
users AS (
  SELECT user_id, count(*) AS logs, count(DISTINCT seller_id) AS merchants, count(DISTINCT day) AS days,
         count(*) FILTER (WHERE bought) AS purchases
  FROM log GROUP BY user_id),
customers AS (
  SELECT seller_id, user_id, count(*) AS logs, bool_or(bought) AS buyer, count(DISTINCT day) FILTER (WHERE bought) AS days
  FROM log GROUP BY seller_id, user_id),
merchants AS (
  SELECT seller_id AS merchant_id, CAST(sum(logs) AS BIGINT) AS logs, count(*) AS users, count(*) FILTER (WHERE buyer) AS buyers,
         count(*) FILTER (WHERE days >= 2) AS repeat_buyers
  FROM customers GROUP BY seller_id)
SELECT p.user_id, p.merchant_id, coalesce(u.logs, 0), coalesce(u.merchants, 0), coalesce(u.days, 0), coalesce(u.purchases, 0),
       coalesce(m.logs, 0), coalesce(m.users, 0), coalesce(m.buyers, 0), coalesce(m.repeat_buyers, 0)
FROM pairs p LEFT JOIN users u USING (user_id) LEFT JOIN merchants m USING (merchant_id)
"""

MONTHLY_TRAINING_PAIRS_SQL = f"""
WITH log AS (
  SELECT user_id, seller_id AS merchant_id, item_id, cat_id, action_type, day, CAST(day[1:2] AS INTEGER) AS month
  FROM (SELECT *, {_FULL_DAY} AS day FROM user_log) WHERE regexp_full_match(day, '(0[1-9]|1[0-2])[0-9][0-9]')),
bought AS (SELECT DISTINCT month, user_id, merchant_id FROM log WHERE action_type = 2)
SELECT b.month, b.user_id, b.merchant_id,
       CAST((b.month + 1, b.user_id, b.merchant_id) IN (SELECT (month, user_id, merchant_id) FROM bought) AS INTEGER) AS label,
       count(*) AS logs, count(DISTINCT item_id) + CAST(bool_or(item_id IS NULL) AS INTEGER) AS items,
       count(DISTINCT cat_id) + CAST(bool_or(cat_id IS NULL) AS INTEGER) AS categories, count(DISTINCT day) AS browse,
       count(*) FILTER (WHERE action_type = 0) AS clicks, count(*) FILTER (WHERE action_type = 1) AS carts,
       count(*) FILTER (WHERE action_type = 2) AS purchase, count(*) FILTER (WHERE action_type = 3) AS favorite
FROM bought b JOIN log l ON l.user_id = b.user_id AND l.merchant_id = b.merchant_id AND l.month <= b.month
WHERE b.month < (SELECT max(month) FROM log) GROUP BY b.month, b.user_id, b.merchant_id
"""

SALES_LOST_TO_COMPETITORS_SQL = f"""
WITH days AS (SELECT *, {_FULL_DAY} AS day FROM user_log WHERE cat_id IS NOT NULL),
interest AS (
  SELECT DISTINCT user_id, cat_id, seller_id FROM days WHERE regexp_full_match(day, '[0-9]{{4}}') AND day BETWEEN '0101' AND '1111'),
sold AS (SELECT DISTINCT user_id, cat_id, seller_id FROM days WHERE time_stamp = '1111' AND action_type = 2),
losses AS (
  SELECT DISTINCT i.user_id, i.seller_id, s.seller_id AS competitor_id
  FROM (SELECT * FROM interest EXCEPT SELECT * FROM sold) i JOIN sold s USING (user_id, cat_id)),
users AS (SELECT seller_id, count(DISTINCT user_id) AS users FROM losses GROUP BY seller_id),
counts AS (SELECT seller_id, competitor_id, count(*) AS lost_users FROM losses GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY lost_users DESC, competitor_id) AS rank FROM counts)
SELECT seller_id, rank, competitor_id, lost_users, lost_users / users FROM ranked JOIN users USING (seller_id) WHERE rank <= 10
"""
