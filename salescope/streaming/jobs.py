"""Streaming jobs over the activity log and raw log lines.

Each ``start_*`` function starts one query on a source path and an output folder
and returns the running query; each ``read_*`` function reads the query's current
result from the output folder. Restarting a query on the same output folder resumes
from its checkpoint. No watermark closes a day: late rows always update their day.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.functions import codes
from salescope.functions.codes import SALE_DAY
from salescope.operators import filters
from salescope.operators.demographics import with_share
from salescope.operators.ranking import top_k
from salescope.sources.log_lines import ACCEPTED, classify_log_lines
from salescope.sources.schemas import LOG_COLUMNS, USER_LOG
from salescope.sources.workspace import checkpoint_root
from salescope.streaming.common import (
    DEFAULT_COMPACT_EVERY,
    batch_ids,
    batch_path,
    line_stream,
    log_stream,
    latest_values,
    read_batch,
    read_batches,
    write_batch,
    write_changes,
)

ITEM_COUNTS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType())])
RANKING = T.StructType(
    [T.StructField("rank", T.IntegerType()), T.StructField("item_id", T.LongType()), T.StructField("n", T.LongType())]
)
QUARANTINE = T.StructType([T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])
DAY_ACTION_COUNTS = T.StructType(
    [
        T.StructField("time_stamp", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
        T.StructField("n", T.LongType()),
    ]
)
GENDER_SPLIT = T.StructType(
    [T.StructField("gender", T.IntegerType()), T.StructField("buyers", T.LongType()), T.StructField("share", T.DoubleType())]
)


def _start(df: DataFrame, out_dir: str, mode: str, handler, once: bool) -> StreamingQuery:
    writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(handler)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def item_engagement_updates(log: DataFrame, day: str = SALE_DAY) -> DataFrame:
    """Running engagement rows per item on the day (null items left out)."""
    rows = filters.not_null(filters.engagement_rows(log, day), "item_id")
    return rows.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))


def start_item_engagement(spark: SparkSession, source: str, out_dir: str, day: str = SALE_DAY,
                          once: bool = True, max_files_per_trigger: int | None = None,
                          compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keeps per-item engagement counts of the day; each batch writes the items it changed."""
    counts = item_engagement_updates(log_stream(spark, source, max_files_per_trigger), day)

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_changes(spark, updates, f"{out_dir}/counts", batch_id, ["item_id"], ITEM_COUNTS, compact_every)

    return _start(counts, out_dir, "update", handle, once)


def read_item_engagement(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_values(spark, f"{out_dir}/counts", ["item_id"], ITEM_COUNTS)


def start_top_items(spark: SparkSession, source: str, out_dir: str, day: str = SALE_DAY, k: int = 100,
                    once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Publishes the day's top-k items after every batch.

    Counts only grow, so an item outside the previous top k whose count did not
    change cannot enter it: the new ranking is the top k of the previous ranking
    and the batch's changed items, an exact result from O(k + changes) rows.
    """
    counts = item_engagement_updates(log_stream(spark, source, max_files_per_trigger), day)
    folder = f"{out_dir}/rankings"

    def handle(updates: DataFrame, batch_id: int) -> None:
        earlier = [b for b in batch_ids(spark, folder) if b < batch_id]
        candidates = updates.select("item_id", "n")
        if earlier:
            previous = read_batch(spark, folder, earlier[-1], RANKING).select("item_id", "n")
            candidates = previous.unionByName(candidates)
        current = candidates.groupBy("item_id").agg(F.max("n").alias("n"))
        write_batch(top_k(current, "item_id", k), folder, batch_id)

    return _start(counts, out_dir, "update", handle, once)


def read_top_items(spark: SparkSession, out_dir: str) -> DataFrame:
    folder = f"{out_dir}/rankings"
    ids = batch_ids(spark, folder)
    if not ids:
        return spark.createDataFrame([], RANKING)
    return read_batch(spark, folder, ids[-1], RANKING)


def start_daily_action_counts(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                              max_files_per_trigger: int | None = None,
                              compact_every: int = DEFAULT_COMPACT_EVERY) -> StreamingQuery:
    """Keeps rows per (day, action); a late row updates its own day whenever it arrives."""
    counts = log_stream(spark, source, max_files_per_trigger).groupBy("time_stamp", "action_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    keys = ["time_stamp", "action_type"]

    def handle(updates: DataFrame, batch_id: int) -> None:
        write_changes(spark, updates, f"{out_dir}/counts", batch_id, keys, DAY_ACTION_COUNTS, compact_every)

    return _start(counts, out_dir, "update", handle, once)


def read_daily_action_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_values(spark, f"{out_dir}/counts", ["time_stamp", "action_type"], DAY_ACTION_COUNTS)


def start_buyers_by_gender(spark: SparkSession, source: str, info: DataFrame, out_dir: str,
                           day: str = SALE_DAY, once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Live gender split of the day's buyers against the static profile table.

    Purchases are matched to known-gender profile rows and deduplicated per
    (buyer, gender) in the query state, so a buyer counts once per known gender
    however many purchases arrive, in whichever batch.
    """
    purchases = filters.filter_action(filters.filter_day(log_stream(spark, source, max_files_per_trigger), day),
                                      codes.PURCHASE)
    # The static side is derived once when the query starts, not in every micro-batch.
    checkpoint_root(spark)
    genders = filters.filter_known_gender(info).select("user_id", "gender").distinct().checkpoint(eager=True)
    pairs = purchases.select("user_id").join(genders, "user_id", "inner").dropDuplicates(["user_id", "gender"])
    counts = pairs.groupBy("gender").agg(F.count(F.lit(1)).alias("buyers"))

    def handle(result: DataFrame, batch_id: int) -> None:
        write_batch(with_share(result, "buyers").select("gender", "buyers", "share"), f"{out_dir}/split", batch_id)

    return _start(counts, out_dir, "complete", handle, once)


def read_buyers_by_gender(spark: SparkSession, out_dir: str) -> DataFrame:
    folder = f"{out_dir}/split"
    ids = batch_ids(spark, folder)
    if not ids:
        return spark.createDataFrame([], GENDER_SPLIT)
    return read_batch(spark, folder, ids[-1], GENDER_SPLIT)


def start_log_line_ingest(spark: SparkSession, source: str, out_dir: str, once: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Parses raw lines as they arrive: good rows to the log table, bad lines to a quarantine."""
    lines = line_stream(spark, source, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_log_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        accepted = classified.where(F.col("outcome") == ACCEPTED).select(*LOG_COLUMNS)
        # Day folders inside each batch, so readers of the appended log prune by day.
        accepted.write.mode("overwrite").partitionBy("time_stamp").parquet(batch_path(f"{out_dir}/log", batch_id))
        write_batch(
            classified.where(F.col("outcome") != ACCEPTED).select("value", F.col("outcome").alias("reason")),
            f"{out_dir}/quarantine",
            batch_id,
        )
        classified.unpersist()

    return _start(lines, out_dir, "append", handle, once)


def read_ingested_log(spark: SparkSession, out_dir: str) -> DataFrame:
    ids = batch_ids(spark, f"{out_dir}/log")
    if not ids:
        return spark.createDataFrame([], USER_LOG)
    return read_batches(spark, f"{out_dir}/log", USER_LOG, ids).select(*LOG_COLUMNS)


def read_ingest_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    ids = batch_ids(spark, f"{out_dir}/quarantine")
    if not ids:
        return spark.createDataFrame([], QUARANTINE)
    return read_batches(spark, f"{out_dir}/quarantine", QUARANTINE, ids).select("value", "reason")
