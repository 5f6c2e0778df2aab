"""The streaming jobs run over a stored table until it is consumed, then read back.

Each job streams the table's files with an ``availableNow`` trigger into a run
folder and returns the result as it stands after the whole table has arrived.
Pointing a job at the same ``out_dir`` again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.codes import SALE_DAY
from salescope.plans.common import run_dir
from salescope.sources import tables
from salescope.streaming import jobs
from salescope.streaming.common import run_available


def streaming_item_engagement(spark: SparkSession, data_dir: str, day: str = SALE_DAY,
                              out_dir: str | None = None) -> DataFrame:
    """Running sale-day engagement counts per item, fed by the streamed log."""
    folder = run_dir(spark, "streaming_item_engagement", out_dir)
    run_available(jobs.start_item_engagement(spark, tables.table_path(data_dir, "user_log"), folder, day))
    return jobs.read_item_engagement(spark, folder)


def streaming_top_items(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = 100,
                        out_dir: str | None = None) -> DataFrame:
    """The sale-day top-k item ranking as published after the last batch."""
    folder = run_dir(spark, "streaming_top_items", out_dir)
    run_available(jobs.start_top_items(spark, tables.table_path(data_dir, "user_log"), folder, day, k))
    return jobs.read_top_items(spark, folder)


def streaming_daily_action_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per (day, action) maintained from the streamed log."""
    folder = run_dir(spark, "streaming_daily_action_counts", out_dir)
    run_available(jobs.start_daily_action_counts(spark, tables.table_path(data_dir, "user_log"), folder))
    return jobs.read_daily_action_counts(spark, folder)


def streaming_buyers_by_gender(spark: SparkSession, data_dir: str, day: str = SALE_DAY,
                               out_dir: str | None = None) -> DataFrame:
    """Live gender split of sale-day buyers, joined to the static profile table."""
    folder = run_dir(spark, "streaming_buyers_by_gender", out_dir)
    info = tables.user_info(spark, data_dir)
    run_available(jobs.start_buyers_by_gender(spark, tables.table_path(data_dir, "user_log"), info, folder, day))
    return jobs.read_buyers_by_gender(spark, folder)


def streaming_log_line_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw lines parsed as they arrive; returns the appended log rows."""
    folder = run_dir(spark, "streaming_log_line_ingest", out_dir)
    run_available(jobs.start_log_line_ingest(spark, tables.table_path(data_dir, "log_lines"), folder))
    return jobs.read_ingested_log(spark, folder)
