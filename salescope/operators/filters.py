"""Row filters and recodings of the log and profile tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes


def filter_day(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Rows of one day, compared as stored text ('511' never matches '0511')."""
    return log.where(codes.is_day(day))


def filter_engagement(log: DataFrame, actions=codes.ENGAGEMENT_ACTIONS) -> DataFrame:
    """Rows whose action is one of ``actions`` (cart, purchase, favourite by default)."""
    return log.where(codes.is_engagement(actions))


def filter_non_click(log: DataFrame) -> DataFrame:
    """Rows of any action other than a click, unknown codes included, nulls left out."""
    return log.where(codes.is_non_click())


def filter_action(log: DataFrame, action: int = codes.PURCHASE) -> DataFrame:
    return log.where(codes.is_action(action))


def filter_known_gender(info: DataFrame) -> DataFrame:
    return info.where(codes.is_known_gender())


def filter_known_age(info: DataFrame) -> DataFrame:
    return info.where(codes.is_known_age())


def with_age_band(info: DataFrame) -> DataFrame:
    """Adds ``age_band``: codes 1..6 keep their value, 7 and 8 become 7, others null."""
    return info.withColumn("age_band", codes.age_band())


def project_columns(df: DataFrame, keep=None, drop=None) -> DataFrame:
    """Selects (and orders) ``keep`` columns, then drops ``drop`` columns."""
    out = df.select(*keep) if keep else df
    return out.drop(*drop) if drop else out


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed(mapping)


def impute_profiles(info: DataFrame) -> DataFrame:
    """Null age becomes 0 and null gender 2; every other value is kept as it is."""
    return info.fillna({"age_range": codes.UNKNOWN_AGE, "gender": codes.UNKNOWN_GENDER})


def zero_fill(df: DataFrame, columns) -> DataFrame:
    """Counts that are missing after a left join become 0."""
    return df.fillna(0, subset=list(columns))


def engagement_rows(log: DataFrame, day: str = codes.SALE_DAY, actions=codes.ENGAGEMENT_ACTIONS) -> DataFrame:
    """Engagement rows of one day: the input of every sale-day ranking."""
    return filter_engagement(filter_day(log, day), actions)


def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())
