"""Jobs read the tables they use and no others, and models learn from each labelled row once."""

from __future__ import annotations

import os

import pytest

from salescope.operators.features import one_row_per_label, restrict_to_pairs
from salescope.plans import activity, features, models
from salescope.sources import sinks, tables


@pytest.mark.parametrize("job", [features.train_feature_table, models.validation_accuracy, models.feature_importances])
def test_labelled_jobs_need_no_template(spark, odd_dir, job, tmp_path):
    data = str(tmp_path)
    for name in ("user_log", "user_info", "train_pairs"):
        os.symlink(f"{odd_dir}/{name}.parquet", f"{data}/{name}.parquet")
    assert job(spark, data).count() > 0


def test_scoring_features_need_no_labels(spark, odd_dir, tmp_path):
    for name in ("user_log", "user_info", "test_pairs"):
        os.symlink(f"{odd_dir}/{name}.parquet", f"{tmp_path}/{name}.parquet")
    assert features.scoring_feature_table(spark, str(tmp_path)).count() > 0


def test_one_training_row_per_labelled_row(spark, odd_dir):
    pairs = tables.train_pairs(spark, odd_dir)
    labelled = features.train_feature_table(spark, odd_dir)
    assert labelled.count() > pairs.count()
    assert one_row_per_label(pairs, labelled).count() == pairs.count()


def test_the_log_is_trimmed_without_broadcasting(spark, odd_dir):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        trimmed = restrict_to_pairs(tables.user_log(spark, odd_dir), tables.train_pairs(spark, odd_dir))
        plan = trimmed._jdf.queryExecution().executedPlan().toString()
        assert "LeftSemi" in plan and "Broadcast" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_longer_text_is_no_sale_day(spark):
    days = spark.createDataFrame([("511",), ("1111",), ("11115",), ("1111 x",), (None,)], "time_stamp string")
    assert [r[0] for r in days.select(activity.normalized_day()).collect()] == ["0511", "1111", "11115", "1111 x", None]


def test_one_file_outputs_are_in_order(spark, scratch):
    rows = spark.range(2000).selectExpr("1999 - id as row_id", "id as user_id").repartition(7)
    sinks.write_indexed_csv(rows, "row_id", f"{scratch}/file")
    (part,) = [name for name in os.listdir(f"{scratch}/file") if name.endswith(".csv")]
    with open(f"{scratch}/file/{part}") as lines:
        header, *data = lines.read().splitlines()
    assert header.endswith(",user_id") and [line.split(",")[0] for line in data] == [str(i) for i in range(2000)]
