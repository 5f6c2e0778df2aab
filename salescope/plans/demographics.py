"""Who bought on the sale day, and how the buyers split by gender and age.

A buyer is a user with at least one purchase row on the day. Profiles are matched
with a semi-join, so a buyer with several purchases adds their profile rows once;
a buyer whose profile rows disagree counts once under each of their values. Shares
are taken over the known values in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.codes import SALE_DAY
from salescope.operators import demographics
from salescope.plans.common import materialize, run_dir
from salescope.sources import sinks, tables


def sale_day_buyers(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Distinct users with a purchase on the day."""
    return demographics.sale_day_buyers(tables.user_log(spark, data_dir), day)


def sale_day_non_buyers(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Distinct log users without a purchase on the day."""
    return demographics.sale_day_non_buyers(tables.user_log(spark, data_dir), day)


def buyer_profiles(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """The profile rows of the day's buyers, unchanged."""
    log = tables.user_log(spark, data_dir)
    return demographics.buyer_profiles(tables.user_info(spark, data_dir), demographics.sale_day_buyers(log, day))


def _with_segments(spark, result, segment, n, job, out_dir):
    folder = run_dir(spark, job, out_dir)
    stored = materialize(result, f"{folder}/table")
    sinks.write_segment_counts(stored, segment, n, f"{folder}/segments")
    return stored


def buyers_by_gender(spark: SparkSession, data_dir: str, day: str = SALE_DAY,
                     out_dir: str | None = None) -> DataFrame:
    """Buyers per known gender with shares; one output folder per gender holds its count."""
    result = demographics.buyers_by_gender(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), day)
    return _with_segments(spark, result, "gender", "buyers", "buyers_by_gender", out_dir)


def buyers_by_age_range(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Buyers per age code 1..8 with shares."""
    return demographics.buyers_by_age_range(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), day)


def buyers_by_age_band(spark: SparkSession, data_dir: str, day: str = SALE_DAY,
                       out_dir: str | None = None) -> DataFrame:
    """Buyers per age band (50 and over merged) with shares; one folder per band."""
    result = demographics.buyers_by_age_band(tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), day)
    return _with_segments(spark, result, "age_band", "buyers", "buyers_by_age_band", out_dir)


def buyers_by_gender_and_age_band(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Buyers per (known gender, age band) with shares."""
    return demographics.buyers_by_gender_and_age_band(
        tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), day
    )


def profiles_without_non_buyers_by_gender(spark: SparkSession, data_dir: str, day: str = SALE_DAY) -> DataFrame:
    """Gender split of buyers plus profiled users without any log row."""
    return demographics.profiles_without_non_buyers_by_gender(
        tables.user_log(spark, data_dir), tables.user_info(spark, data_dir), day
    )


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.

BUYERS_SQL = "SELECT DISTINCT user_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2"

SALE_DAY_BUYERS_SQL = BUYERS_SQL

SALE_DAY_NON_BUYERS_SQL = f"SELECT DISTINCT user_id FROM user_log WHERE user_id NOT IN ({BUYERS_SQL})"

BUYER_PROFILES_SQL = f"SELECT user_id, age_range, gender FROM user_info WHERE user_id IN ({BUYERS_SQL})"


def _split_sql(segment_expr: str, segment: str, where: str) -> str:
    return f"""
SELECT {segment}, buyers, buyers / sum(buyers) OVER () AS share FROM (
  SELECT {segment}, count(DISTINCT user_id) AS buyers FROM (
    SELECT user_id, CAST({segment_expr} AS INTEGER) AS {segment} FROM user_info
    WHERE user_id IN ({BUYERS_SQL}))
  WHERE {where} GROUP BY {segment})
"""


_BAND = "CASE WHEN age_range BETWEEN 1 AND 6 THEN age_range WHEN age_range IN (7, 8) THEN 7 END"

BUYERS_BY_GENDER_SQL = _split_sql("gender", "gender", "gender IN (0, 1)")
BUYERS_BY_AGE_RANGE_SQL = _split_sql("age_range", "age_range", "age_range BETWEEN 1 AND 8")
BUYERS_BY_AGE_BAND_SQL = _split_sql(_BAND, "age_band", "age_band IS NOT NULL")

BUYERS_BY_GENDER_AND_AGE_BAND_SQL = f"""
SELECT gender, age_band, buyers, buyers / sum(buyers) OVER () AS share FROM (
  SELECT gender, age_band, count(DISTINCT user_id) AS buyers FROM (
    SELECT user_id, gender, CAST({_BAND} AS INTEGER) AS age_band FROM user_info
    WHERE user_id IN ({BUYERS_SQL}))
  WHERE gender IN (0, 1) AND age_band IS NOT NULL GROUP BY gender, age_band)
"""

PROFILES_WITHOUT_NON_BUYERS_BY_GENDER_SQL = f"""
SELECT gender, count(DISTINCT user_id) AS users FROM user_info
WHERE gender IN (0, 1) AND user_id NOT IN ({SALE_DAY_NON_BUYERS_SQL})
GROUP BY gender
"""
