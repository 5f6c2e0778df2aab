"""Streaming jobs end equal to their batch versions, across batches, late rows and restarts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from salescope.plans import activity, demographics, quality, rankings
from salescope.streaming import jobs
from salescope.streaming.common import run_available
from tests.conftest import normalize


def split_table(source: str, folder: str, parts: int) -> list[str]:
    """Copies a table into ``parts`` files in row order (the last rows arrive last)."""
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


@pytest.fixture
def arriving_log(sf001, scratch):
    """The log split in order into files; the first half lands before the stream starts."""
    staged = split_table(f"{sf001}/user_log.parquet", f"{scratch}/staged", 6)
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(paths):
        for p in paths:
            os.link(p, f"{landing}/{os.path.basename(p)}")

    land(staged[:3])
    return landing, staged[3:], land


def test_item_counts_and_ranking_survive_restart(spark, sf001, scratch, arriving_log):
    landing, rest, land = arriving_log
    out_counts, out_top = f"{scratch}/counts", f"{scratch}/top"
    run_available(jobs.start_item_engagement(spark, landing, out_counts, max_files_per_trigger=1))
    run_available(jobs.start_top_items(spark, landing, out_top, max_files_per_trigger=1))
    land(rest)
    run_available(jobs.start_item_engagement(spark, landing, out_counts, max_files_per_trigger=1))
    run_available(jobs.start_top_items(spark, landing, out_top, max_files_per_trigger=1))
    want_counts = normalize(r for r in rankings.item_engagement_counts(spark, sf001).collect() if r["item_id"] is not None)
    assert normalize(jobs.read_item_engagement(spark, out_counts).collect()) == want_counts
    assert normalize(jobs.read_top_items(spark, out_top).collect()) == normalize(
        rankings.top_items_sale_day(spark, sf001).collect()
    )


def test_daily_counts_and_gender_split_survive_restart(spark, sf001, scratch, arriving_log):
    landing, rest, land = arriving_log
    info = spark.read.parquet(f"{sf001}/user_info.parquet")
    out_days, out_gender = f"{scratch}/days", f"{scratch}/gender"
    run_available(jobs.start_daily_action_counts(spark, landing, out_days, max_files_per_trigger=2))
    run_available(jobs.start_buyers_by_gender(spark, landing, info, out_gender, max_files_per_trigger=2))
    land(rest)
    run_available(jobs.start_daily_action_counts(spark, landing, out_days, max_files_per_trigger=2))
    run_available(jobs.start_buyers_by_gender(spark, landing, info, out_gender, max_files_per_trigger=2))
    assert normalize(jobs.read_daily_action_counts(spark, out_days).collect()) == normalize(
        activity.daily_action_counts(spark, sf001).collect()
    )
    assert normalize(jobs.read_buyers_by_gender(spark, out_gender).collect()) == normalize(
        demographics.buyers_by_gender(spark, sf001).collect()
    )


def test_line_ingest_writes_each_line_once(spark, sf001, scratch):
    staged = split_table(f"{sf001}/log_lines.parquet", f"{scratch}/staged_lines", 4)
    landing = f"{scratch}/lines"
    os.makedirs(landing)
    out = f"{scratch}/ingest"
    for p in staged[:2]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run_available(jobs.start_log_line_ingest(spark, landing, out, max_files_per_trigger=1))
    run_available(jobs.start_log_line_ingest(spark, landing, out, max_files_per_trigger=1))
    for p in staged[2:]:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    run_available(jobs.start_log_line_ingest(spark, landing, out, max_files_per_trigger=1))
    assert normalize(jobs.read_ingested_log(spark, out).collect()) == normalize(
        quality.parse_log_lines(spark, sf001).collect()
    )
    assert normalize(jobs.read_ingest_quarantine(spark, out).collect()) == normalize(
        quality.quarantine_log_lines(spark, sf001).collect()
    )


def test_snapshots_bound_what_readers_scan(spark, sf001, scratch):
    staged = split_table(f"{sf001}/user_log.parquet", f"{scratch}/staged", 7)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for p in staged:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    out = f"{scratch}/days"
    run_available(jobs.start_daily_action_counts(spark, landing, out, max_files_per_trigger=1, compact_every=3))
    snapshots = sorted(os.listdir(f"{out}/counts/snapshots"))
    assert snapshots == ["batch_id=3", "batch_id=6"]
    assert normalize(jobs.read_daily_action_counts(spark, out).collect()) == normalize(
        activity.daily_action_counts(spark, sf001).collect()
    )


def test_ranking_is_published_after_every_batch(spark, sf001, scratch):
    staged = split_table(f"{sf001}/user_log.parquet", f"{scratch}/staged", 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for p in staged:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    out = f"{scratch}/top"
    run_available(jobs.start_top_items(spark, landing, out, max_files_per_trigger=1))
    published = sorted(os.listdir(f"{out}/rankings"))
    assert published == ["batch_id=0", "batch_id=1", "batch_id=2"]
    sizes = []
    for b in range(3):
        ranks = sorted(r["rank"] for r in jobs.read_batch(spark, f"{out}/rankings", b, jobs.RANKING).collect())
        assert ranks == list(range(1, len(ranks) + 1))
        sizes.append(len(ranks))
    assert sizes == sorted(sizes) and 0 < sizes[-1] <= 100


def test_continuous_trigger_processes_arriving_files(spark, sf001, scratch):
    staged = split_table(f"{sf001}/user_log.parquet", f"{scratch}/staged", 2)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    os.link(staged[0], f"{landing}/{os.path.basename(staged[0])}")
    out = f"{scratch}/days"
    query = jobs.start_daily_action_counts(spark, landing, out, once=False)
    try:
        query.processAllAvailable()
        os.link(staged[1], f"{landing}/{os.path.basename(staged[1])}")
        query.processAllAvailable()
    finally:
        query.stop()
    assert normalize(jobs.read_daily_action_counts(spark, out).collect()) == normalize(
        activity.daily_action_counts(spark, sf001).collect()
    )
