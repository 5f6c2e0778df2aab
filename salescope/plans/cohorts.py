"""Exclusion cohorts: who is not known to be young, raw exclusion lists, and their use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import cohorts, quality
from salescope.plans.common import run_dir
from salescope.sources import sinks, tables
from salescope.sources.log_lines import read_text_lines


def non_young_users(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Users with any profile row whose age is unknown or not young, written one id per line."""
    ids = cohorts.non_young_users(tables.user_info(spark, data_dir))
    path = f"{run_dir(spark, 'non_young_users', out_dir)}/ids"
    sinks.write_id_list(ids, "user_id", path)
    return load_exclusion_files(spark, [path])


def load_exclusion_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One clean id set from one or more raw exclusion text files or folders."""
    return cohorts.exclusion_ids(read_text_lines(spark, paths), column="value")


def load_exclusion_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean id set of the received exclusion list."""
    return cohorts.exclusion_ids(tables.excluded_users(spark, data_dir))


def young_user_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row, repeats kept, except those of users on the exclusion list."""
    ids = cohorts.exclusion_ids(tables.excluded_users(spark, data_dir))
    return cohorts.exclude_users_broadcast(tables.user_log(spark, data_dir), ids)


def exclusion_list_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stale or missing entries of the received exclusion list against the profiles."""
    listed = cohorts.exclusion_ids(tables.excluded_users(spark, data_dir))
    return quality.exclusion_list_check(listed, tables.user_info(spark, data_dir))


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.

_CLEAN_IDS = r"""
SELECT DISTINCT TRY_CAST(v AS BIGINT) AS user_id FROM (
  SELECT regexp_replace(replace(user_id, ',', ''), '^\s+|\s+$', '', 'g') AS v FROM excluded_users)
WHERE regexp_matches(v, '^-?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL
"""

NON_YOUNG_USERS_SQL = "SELECT DISTINCT user_id FROM user_info WHERE age_range IS NULL OR age_range NOT IN (1, 2, 3)"

LOAD_EXCLUSION_LIST_SQL = _CLEAN_IDS

YOUNG_USER_LOG_SQL = f"SELECT * FROM user_log WHERE user_id NOT IN ({_CLEAN_IDS})"

EXCLUSION_LIST_CHECK_SQL = f"""
WITH listed AS ({_CLEAN_IDS}),
     per_user AS (SELECT user_id, bool_or(age_range IS NULL OR age_range NOT IN (1, 2, 3)) AS not_young
                  FROM user_info GROUP BY user_id)
SELECT user_id, issue FROM (
  SELECT coalesce(l.user_id, p.user_id) AS user_id,
         CASE WHEN l.user_id IS NOT NULL AND p.user_id IS NULL THEN 'no_profile'
              WHEN l.user_id IS NOT NULL AND NOT p.not_young THEN 'young'
              WHEN l.user_id IS NULL AND p.not_young THEN 'missing' END AS issue
  FROM listed l FULL OUTER JOIN per_user p ON l.user_id = p.user_id)
WHERE issue IS NOT NULL
"""
