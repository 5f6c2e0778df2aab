"""Validation reports on the log, the profiles and the raw log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.operators import quality
from salescope.plans.common import run_dir
from salescope.sources import tables
from salescope.sources.log_lines import split_delivery


def log_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log column: rows, nulls, out-of-domain values and duplicate rows."""
    return quality.log_quality_report(tables.user_log(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with several profile rows, flagging those whose copies disagree."""
    return quality.profile_conflicts(tables.user_info(spark, data_dir))


def parse_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed log rows of the raw delivery lines; rejected lines are written to a quarantine."""
    accepted, _ = split_delivery(spark, tables.log_lines(spark, data_dir), f"{run_dir(spark, 'parse_log_lines', out_dir)}/split")
    return accepted


def quarantine_log_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw delivery lines that cannot become log rows, with the reason."""
    _, rejected = split_delivery(spark, tables.log_lines(spark, data_dir), f"{run_dir(spark, 'quarantine_log_lines', out_dir)}/split")
    return rejected


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.

_DAY = "'^(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])$'"


def _quality_row(c: str, invalid: str) -> str:
    return (
        f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({invalid})) AS invalid, "
        f"(SELECT count(*) FROM user_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_log)) AS duplicate_rows "
        f"FROM user_log"
    )


LOG_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [_quality_row(c, f"{c} < 1") for c in ("user_id", "item_id", "cat_id", "seller_id", "brand_id")]
    + [_quality_row("time_stamp", f"NOT regexp_full_match(time_stamp, {_DAY})"),
       _quality_row("action_type", "action_type NOT IN (0, 1, 2, 3)")]
)

PROFILE_CONFLICTS_SQL = """
SELECT user_id, count(*) AS n_rows,
       count(DISTINCT coalesce(CAST(age_range AS VARCHAR), '<null>') || '/' || coalesce(CAST(gender AS VARCHAR), '<null>')) AS n_profiles,
       count(DISTINCT coalesce(CAST(age_range AS VARCHAR), '<null>') || '/' || coalesce(CAST(gender AS VARCHAR), '<null>')) > 1 AS conflicting
FROM user_info GROUP BY user_id HAVING count(*) > 1
"""

# The line rules of the parser, stated over the raw lines in DuckDB.
_LINES = r"""
WITH body AS (
  SELECT value, regexp_replace(regexp_replace(value, '^' || chr(65279), ''), '\r+$', '') AS b FROM log_lines),
kept AS (
  SELECT value, b FROM body
  WHERE b <> '' AND regexp_replace(b, '^\s+|\s+$', '', 'g') <> 'user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type'),
split AS (SELECT value, string_split(b, ',') AS f FROM kept),
fields AS (
  SELECT value, len(f) AS nf,
         list_transform(f, lambda x: regexp_replace(x, '^[ \t]+|[ \t]+$', '', 'g')) AS t FROM split),
typed AS (
  SELECT value, nf,
         CASE WHEN regexp_full_match(t[1], '-?[0-9]+') THEN TRY_CAST(t[1] AS BIGINT) END AS user_id,
         CASE WHEN regexp_full_match(t[2], '-?[0-9]+') THEN TRY_CAST(t[2] AS BIGINT) END AS item_id,
         CASE WHEN regexp_full_match(t[3], '-?[0-9]+') THEN TRY_CAST(t[3] AS BIGINT) END AS cat_id,
         CASE WHEN regexp_full_match(t[4], '-?[0-9]+') THEN TRY_CAST(t[4] AS BIGINT) END AS seller_id,
         CASE WHEN regexp_full_match(t[5], '-?[0-9]+') THEN TRY_CAST(t[5] AS BIGINT) END AS brand_id,
         CASE WHEN t[6] <> '' THEN t[6] END AS time_stamp,
         CASE WHEN regexp_full_match(t[7], '-?[0-9]+') THEN TRY_CAST(t[7] AS INTEGER) END AS action_type
  FROM fields)
"""

PARSE_LOG_LINES_SQL = _LINES + """
SELECT user_id, item_id, cat_id, seller_id, brand_id, time_stamp, action_type FROM typed
WHERE nf = 7 AND user_id IS NOT NULL AND seller_id IS NOT NULL
"""

QUARANTINE_LOG_LINES_SQL = _LINES + """
SELECT value, CASE WHEN nf <> 7 THEN 'field_count' ELSE 'missing_key' END AS reason FROM typed
WHERE nf <> 7 OR user_id IS NULL OR seller_id IS NULL
"""
