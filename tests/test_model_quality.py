"""Held-out quality of the repeat-buyer models and balance of the split, at the 0.1 scale."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from salescope.operators import model as ml
from salescope.plans import features, models
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return f"{data_root()}/sf0.1"


def auc(scored):
    return BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )


def test_split_shares(spark, sf01):
    split = features.train_valid_split(spark, sf01)
    rows = split.count()
    assert rows >= 1000
    train_share = split.where(F.col("split") == "train").count() / rows
    assert abs(train_share - 0.8) <= 0.03
    for r in features.label_balance_by_split(spark, sf01).groupBy("label").pivot("split").sum("n").collect():
        assert abs(r["train"] / (r["train"] + r["valid"]) - 0.8) <= 0.05


def test_forest_beats_chance_and_majority_bar(spark, sf01):
    valid = models.positive_class_probability(spark, sf01)
    counts = {r["label"]: r["count"] for r in valid.groupBy("label").count().collect()}
    assert min(counts.values()) >= 100
    assert auc(valid) >= 0.55
    acc = models.validation_accuracy(spark, sf01).first()
    majority = max(counts.values()) / sum(counts.values())
    assert acc["n_valid"] == sum(counts.values())
    assert acc["accuracy"] >= majority - 0.02


def test_logistic_regression_beats_chance(spark, sf01):
    run = models.fit_run(spark, sf01, "logistic", job="logistic_quality")
    assert auc(ml.score_validation(run.model, run.valid, run.valid_rows)) >= 0.55
