"""Counting and top-k rankings.

Counts are one ``groupBy`` with map-side partial aggregation, so a hot key (one
seller with a tenth of the log) reaches the shuffle as one partial row per task.
Top-k is ``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject``: each task
keeps only its best k rows, so only k rows per task ever meet in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators import filters
from salescope.operators.cohorts import DEFAULT_BROADCAST_ROWS


def count_by_key(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Rows per key value (a null key forms its own group)."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(counts: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Global order: count descending, then the key ascending to break ties."""
    return counts.orderBy(F.desc(n), F.asc(key))


def rank_rows(top: DataFrame, key: str, n: str = "n") -> DataFrame:
    """Numbers already-cut rows 1, 2, 3 ... by count descending then key; ties get distinct numbers.

    Meant for the k rows left after a top-k cut, which sit in one partition.
    """
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(n), F.asc(key))).cast("int").alias("rank"), F.col(key), F.col(n)
    )


def preview(df: DataFrame, order, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a bounded top-n, never a full sort to one task)."""
    order = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*order).limit(n)


def top_k(counts: DataFrame, key: str, k: int = 100, n: str = "n") -> DataFrame:
    """The first ``k`` keys by count, numbered 1..k; a tie at the cut is broken by key.

    ``rank`` is computed over the k kept rows only, which already sit in one
    partition after the bounded top-k step.
    """
    kept = counts.orderBy(F.desc(n), F.asc(key)).limit(k)
    return rank_rows(kept, key, n)


def top_k_per_group(counts: DataFrame, group: str, key: str, k: int = 100, n: str = "n") -> DataFrame:
    """For every ``group`` value, its first ``k`` keys by count, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial per-task group limit before
    the shuffle, so even a busy group ships at most k rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(n), F.asc(key))
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select(group, "rank", key, n)
    )


def rank_engagement(
    log: DataFrame,
    key: str,
    day: str = codes.SALE_DAY,
    k: int = 100,
    actions=codes.ENGAGEMENT_ACTIONS,
) -> DataFrame:
    """Top ``k`` values of ``key`` by engagement rows of ``day``; null keys are left out."""
    rows = filters.not_null(filters.engagement_rows(log, day, actions), key)
    return top_k(count_by_key(rows, key), key, k)


def rank_non_click(log: DataFrame, key: str, day: str = codes.SALE_DAY, k: int = 100) -> DataFrame:
    """Top ``k`` values of ``key`` by non-click rows of ``day`` (unknown codes count)."""
    rows = filters.not_null(filters.filter_non_click(filters.filter_day(log, day)), key)
    return top_k(count_by_key(rows, key), key, k)


def user_key_counts(rows: DataFrame, key: str) -> DataFrame:
    """Rows per (user, key): the pre-aggregate that is shuffled before a user join.

    A hot user collapses to one row per key here, so the user-keyed join that
    follows never sees that user's raw rows.
    """
    return rows.groupBy("user_id", key).agg(F.count(F.lit(1)).alias("n"))


def rank_excluding(
    rows: DataFrame,
    key: str,
    excluded: DataFrame,
    k: int = 100,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Top ``k`` keys by the rows of users not in ``excluded`` (repeats count).

    The excluded set is counted first. Within ``max_broadcast_rows`` it is shipped
    to every task and the rows are dropped map-side before one partial-aggregated
    count per key. Beyond it the rows are pre-aggregated per (user, key), matched
    to the excluded users by a shuffle join, and the unmatched counts summed per
    key, so neither a hot user nor a hot key brings its raw rows into one task.
    The match is a left join with a marker rather than an anti-join, because the
    optimizer would move an anti-join on a grouping column below the aggregation
    and shuffle the raw rows for it.
    """
    ids = excluded.select("user_id")
    if ids.count() <= max_broadcast_rows:
        kept = rows.join(F.broadcast(ids), "user_id", "left_anti")
        return top_k(count_by_key(kept, key), key, k)
    per_user = user_key_counts(rows, key)
    marked = ids.withColumn("_excluded", F.lit(True))
    kept = per_user.join(marked, "user_id", "left").where(F.col("_excluded").isNull())
    counts = kept.groupBy(key).agg(F.sum("n").alias("n"))
    return top_k(counts, key, k)
