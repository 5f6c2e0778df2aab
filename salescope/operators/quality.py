"""Data-quality checks of the log, the profiles and the exclusion list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import filters
from salescope.sources.schemas import LOG_COLUMNS

# A valid day is four ASCII digits MMDD, month 01 to 12 and day 01 to 31.
DAY_PATTERN = r"^(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])\z"

_ID_COLUMNS = ("user_id", "item_id", "cat_id", "seller_id", "brand_id")


def invalid_value(column: str):
    """True for a non-null value outside the column's documented domain."""
    c = F.col(column)
    if column == "action_type":
        return ~c.isin(*codes.ACTION_CODES)
    if column == "time_stamp":
        return ~c.rlike(DAY_PATTERN)
    return c < 1


def log_quality_report(log: DataFrame) -> DataFrame:
    """Per log column: rows, nulls, out-of-domain values and the table's duplicate rows.

    The log is grouped once by all of its columns (repeats collapse map-side into a
    count), and every statistic is a weighted sum over those groups, so one shuffle
    of at most the distinct rows serves the whole report.
    """
    groups = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    aggs = [F.sum(m).alias("rows"), F.sum(m - 1).alias("duplicate_rows")]
    for c in LOG_COLUMNS:
        aggs.append(F.sum(F.when(F.col(c).isNull(), m).otherwise(0)).alias(f"{c}__nulls"))
        aggs.append(F.sum(F.when(F.col(c).isNotNull() & invalid_value(c), m).otherwise(0)).alias(f"{c}__invalid"))
    totals = groups.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__nulls`, `{c}__invalid`" for c in LOG_COLUMNS)
    return totals.selectExpr(
        f"stack({len(LOG_COLUMNS)}, {stack_args}) AS (column_name, nulls, invalid)",
        "rows",
        "duplicate_rows",
    ).select(
        "column_name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.col("invalid"), F.lit(0)).cast("long").alias("invalid"),
        F.coalesce(F.col("duplicate_rows"), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def profile_conflicts(info: DataFrame) -> DataFrame:
    """Users with several profile rows, their number of distinct profiles and a conflict flag."""
    per_user = info.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("age_range", "gender")).alias("n_profiles"),
    )
    return per_user.where(F.col("n_rows") > 1).withColumn("conflicting", F.col("n_profiles") > 1)


def exclusion_list_check(listed: DataFrame, info: DataFrame) -> DataFrame:
    """Compares a received exclusion list with the profiles.

    ``no_profile``: listed but absent from the profiles; ``young``: listed while every
    profile row is young; ``missing``: not known to be young but not listed.
    """
    per_user = info.groupBy("user_id").agg(F.bool_or(codes.is_not_young()).alias("not_young"))
    marked = listed.select("user_id").withColumn("listed", F.lit(True))
    both = marked.join(per_user, "user_id", "full_outer")
    listed_col = F.coalesce(F.col("listed"), F.lit(False))
    issue = (
        F.when(listed_col & F.col("not_young").isNull(), F.lit("no_profile"))
        .when(listed_col & ~F.col("not_young"), F.lit("young"))
        .when(~listed_col & F.col("not_young"), F.lit("missing"))
    )
    return both.select("user_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def repeat_rate_by_profile(train: DataFrame, info: DataFrame) -> DataFrame:
    """Share of labelled rows with label 1 per known gender and age band of the user."""
    combos = (
        filters.with_age_band(filters.filter_known_gender(info))
        .where(F.col("age_band").isNotNull())
        .select("user_id", "gender", "age_band")
        .distinct()
    )
    joined = train.select("user_id", "label").join(combos, "user_id", "inner")
    out = joined.groupBy("gender", "age_band").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("label") == 1).alias("positives"),
    )
    return out.withColumn("rate", F.col("positives") / F.col("pairs"))


def daily_action_counts(log: DataFrame) -> DataFrame:
    """Rows per (day, action), null values forming their own groups."""
    return log.groupBy("time_stamp", "action_type").agg(F.count(F.lit(1)).alias("n"))
