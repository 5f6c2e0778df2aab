"""Jobs stopped part-way resume without losing or doubling anything."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException

from salescope.plans import features, rankings
from salescope.sources import workspace
from salescope.streaming import common, jobs
from salescope.streaming.common import run_available
from tests.conftest import normalize
from tests.test_streaming import split_table


def test_stream_batch_that_fails_is_replayed_once(spark, sf001, scratch, monkeypatch):
    staged = split_table(f"{sf001}/user_log.parquet", f"{scratch}/staged", 4)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for p in staged:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    out = f"{scratch}/counts"
    real_write = common.write_batch
    state = {"failed": False}

    def flaky_write(df, folder, batch_id):
        real_write(df, folder, batch_id)
        if batch_id == 2 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped after writing batch 2, before it was committed")

    monkeypatch.setattr(common, "write_batch", flaky_write)
    with pytest.raises(StreamingQueryException):
        run_available(jobs.start_item_engagement(spark, landing, out, max_files_per_trigger=1))
    monkeypatch.setattr(common, "write_batch", real_write)
    run_available(jobs.start_item_engagement(spark, landing, out, max_files_per_trigger=1))
    want = normalize(r for r in rankings.item_engagement_counts(spark, sf001).collect() if r["item_id"] is not None)
    assert normalize(jobs.read_item_engagement(spark, out).collect()) == want


def test_stopped_staged_build_resumes_at_the_first_unfinished_stage(spark, odd_dir, scratch, monkeypatch):
    real_stage = features.parquet_stage

    def stop_at_stage3(spark_, path, build, schema=None):
        if path.endswith("stage3_categories"):
            raise RuntimeError("stopped before stage 3")
        return real_stage(spark_, path, build, schema)

    monkeypatch.setattr(features, "parquet_stage", stop_at_stage3)
    with pytest.raises(RuntimeError):
        features.staged_feature_build(spark, odd_dir, out_dir=scratch)
    monkeypatch.setattr(features, "parquet_stage", real_stage)
    finished = {name: os.path.getmtime(f"{scratch}/{name}/_SUCCESS")
                for name in ("stage0_history", "stage1_profile_logs", "stage2_items")}
    assert not workspace.is_complete(spark, f"{scratch}/stage3_categories")
    result = features.staged_feature_build(spark, odd_dir, out_dir=scratch)
    assert {name: os.path.getmtime(f"{scratch}/{name}/_SUCCESS") for name in finished} == finished
    assert normalize(result.collect()) == normalize(features.train_feature_table(spark, odd_dir).collect())


def test_stage_retries_beside_an_unfinished_copy(spark, scratch):
    # A stopped earlier attempt left files but no commit marker.
    unfinished = f"{scratch}/stage"
    os.makedirs(unfinished)
    with open(f"{unfinished}/part-00000-leftover.parquet", "wb") as f:
        f.write(b"not finished")
    df = workspace.parquet_stage(spark, unfinished, lambda: spark.range(5))
    assert sorted(r["id"] for r in df.collect()) == [0, 1, 2, 3, 4]
    assert os.path.exists(f"{unfinished}/part-00000-leftover.parquet")
    again = workspace.parquet_stage(spark, unfinished, lambda: spark.range(99))
    assert again.count() == 5


@pytest.mark.parametrize("stop_at", ["half-written", "finished"])
def test_counts_survive_a_stop_at_a_snapshot(spark, sf0001, scratch, monkeypatch, stop_at):
    staged = split_table(f"{sf0001}/user_log.parquet", f"{scratch}/staged", 5)
    landing, out = f"{scratch}/landing", f"{scratch}/counts"
    os.makedirs(landing)
    for p in staged:
        os.link(p, f"{landing}/{os.path.basename(p)}")
    real_write = common.write_batch
    state = {"stopped": False}

    def stopping_write(df, folder, batch_id):
        if folder.endswith("snapshots") and batch_id == 2 and not state["stopped"]:
            state["stopped"] = True
            if stop_at == "finished":
                real_write(df, folder, batch_id)
            else:
                os.makedirs(common.batch_path(folder, batch_id))
            raise RuntimeError("stopped at the snapshot")
        real_write(df, folder, batch_id)

    def run():
        run_available(jobs.start_daily_action_counts(spark, landing, out, max_files_per_trigger=1, compact_every=2))

    monkeypatch.setattr(common, "write_batch", stopping_write)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    log = spark.read.parquet(f"{sf0001}/user_log.parquet")
    assert normalize(jobs.read_daily_action_counts(spark, out).collect()) == normalize(
        log.groupBy("time_stamp", "action_type").count().collect()
    )


def test_readers_see_the_last_finished_batch(spark, scratch):
    folder = f"{scratch}/rankings"
    common.write_batch(spark.createDataFrame([(1, 7, 3)], jobs.RANKING), folder, 0)
    os.makedirs(f"{folder}/batch_id=1/_temporary")
    assert [tuple(r) for r in jobs.read_top_items(spark, scratch).collect()] == [(1, 7, 3)]
