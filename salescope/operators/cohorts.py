"""User cohorts: the users not known to be young, exclusion lists, and excluding them.

Exclusion is always a left anti-join on ``user_id`` so repeated log rows survive and
users without a profile are kept. A list is broadcast only after its row count has
been checked against a bound; larger lists take the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.functions.parsing import clean_id_line, parse_long

# Largest id list that is shipped whole to every executor (8 bytes an id: 16 MB raw).
DEFAULT_BROADCAST_ROWS = 2_000_000


def non_young_users(info: DataFrame, young=codes.YOUNG_AGE_CODES) -> DataFrame:
    """Distinct users with any profile row whose age is null or not a young code."""
    age = F.col("age_range")
    return info.where(age.isNull() | ~age.isin(*young)).select("user_id").distinct()


def exclusion_ids(*raw_lists: DataFrame, column: str = "user_id") -> DataFrame:
    """One clean, distinct id set from one or more raw exclusion lists.

    Every comma is removed from a line and white space (carriage returns included)
    trimmed; a line that is then an optional minus and digits within bigint range
    names one user; blank lines, headers and junk name nobody.
    """
    ids = None
    for raw in raw_lists:
        # A raw list has one text column: ``column`` when present (tables), else its only one (text files).
        source = column if column in raw.columns else raw.columns[0]
        part = raw.select(parse_long(clean_id_line(F.col(source))).alias("user_id"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("user_id").isNotNull()).distinct()


def exclude_users(log: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of users not in ``ids`` (left anti-join; Spark picks the join strategy)."""
    return log.join(ids.select("user_id"), "user_id", "left_anti")


def exclude_users_broadcast(log: DataFrame, ids: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Like :func:`exclude_users`, shipping the list to every executor when it is small.

    The list's row count is checked first; above ``max_rows`` the shuffle join runs.
    """
    ids = ids.select("user_id")
    if ids.count() <= max_rows:
        return log.join(F.broadcast(ids), "user_id", "left_anti")
    return log.join(ids, "user_id", "left_anti")
