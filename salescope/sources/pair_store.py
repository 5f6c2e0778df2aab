"""Stored history counts of all (user, merchant) pairs, which deliveries of log rows bring up to date.

Layout::

    <store>/<number>/<delivery>/values/    the rows of each pair, counted, and the items, categories and days new to it
    <store>/<number>/<delivery>/counts/    what the delivery adds to the counts of its pairs
    <store>/<number>/<delivery>/_APPLIED   written last; without it the delivery does not count

Row counts add up. Distinct values add up too, as each value is stored by the delivery that
brought it first. So a delivery reads the stored values but never the log, and writes only
about its own pairs. A pair's values are kept together in one row, so the log is shuffled once.
``<number>`` says how many deliveries were applied before: a stopped one resumes its finished
steps only if no other has been applied since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators.features import PAIR_KEYS, pair_action_count, pair_log_count
from salescope.sources.schemas import ACTION_FEATURES, COUNT_FEATURES
from salescope.sources.workspace import finished_copy, list_subfolders, parquet_stage, path_exists, write_marker

# The log column whose distinct values each count is about.
VALUE_COLUMNS = {"items": "item_id", "categories": "cat_id", "browse": "time_stamp"}


def pair_values(log: DataFrame) -> DataFrame:
    """The row counts of each pair and its distinct values, a missing value being one of them."""
    actions = zip(ACTION_FEATURES, (codes.CLICK, codes.CART, codes.PURCHASE, codes.FAVORITE))

    def distinct(column: str):
        value = F.col(column)
        missing = F.when(F.bool_or(value.isNull()), F.array(F.lit(None)))
        return F.concat(F.collect_set(value), F.coalesce(missing, F.array()))

    return log.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(
        pair_log_count(), *(pair_action_count(code, name) for name, code in actions), *(distinct(column).alias(name) for name, column in VALUE_COLUMNS.items())
    )


def new_to_pairs(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """``delivered`` without the values that ``stored`` has for the same pair, in one row or several."""
    # The stored rows are only matched with the delivery's, never dealt out or sorted for a small one.
    matched = stored.select(*PAIR_KEYS, *VALUE_COLUMNS).join(delivered.select(*PAIR_KEYS), PAIR_KEYS, "left_semi")
    known = matched.groupBy(*PAIR_KEYS).agg(*(F.flatten(F.collect_list(name)).alias(f"known_{name}") for name in VALUE_COLUMNS))
    new = {name: F.array_except(name, F.coalesce(f"known_{name}", F.array())) for name in VALUE_COLUMNS}
    return delivered.join(known, PAIR_KEYS, "left").withColumns(new).select(*delivered.columns)


def added_counts(values: DataFrame) -> DataFrame:
    """What a delivery adds to each pair's counts, from its row counts and the values new to the pair."""
    return values.withColumns({name: F.size(name).cast("long") for name in VALUE_COLUMNS}).select(*PAIR_KEYS, *COUNT_FEATURES)


class PairStatsStore:
    """The stored counts. One delivery is applied at a time; its name stands for its rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def applied(self) -> dict[str, str]:
        """The folder of each delivery that has been applied."""
        folders = {
            delivery: f"{self.path}/{number}/{delivery}"
            for number in list_subfolders(self.spark, self.path) for delivery in list_subfolders(self.spark, f"{self.path}/{number}")
        }
        return {delivery: folder for delivery, folder in folders.items() if path_exists(self.spark, f"{folder}/_APPLIED")}

    def _read(self, folders: list[str], part: str) -> DataFrame:
        return self.spark.read.parquet(*(finished_copy(self.spark, f"{folder}/{part}") for folder in folders))

    def apply(self, log: DataFrame, delivery: str) -> bool:
        """Adds log rows to the counts; returns False, reading nothing, if the delivery is in them already."""
        applied = self.applied()
        if delivery in applied:
            return False
        folder = f"{self.path}/{len(applied):06d}/{delivery}"

        def new_values() -> DataFrame:
            if not applied:
                return pair_values(log)
            delivered = parquet_stage(self.spark, f"{folder}/delivered", lambda: pair_values(log))
            return new_to_pairs(delivered, self._read(list(applied.values()), "values"))

        values = parquet_stage(self.spark, f"{folder}/values", new_values)
        parquet_stage(self.spark, f"{folder}/counts", lambda: added_counts(values))
        write_marker(self.spark, f"{folder}/_APPLIED")
        return True

    def read(self) -> DataFrame:
        """The counts of every pair after all applied deliveries."""
        added = self._read(list(self.applied().values()), "counts")
        return added.groupBy(*PAIR_KEYS).agg(*(F.sum(name).alias(name) for name in COUNT_FEATURES))
