"""Classifiers, splits, score export and the submission file."""

from __future__ import annotations

import glob
import random

import pytest
from pyspark.sql import functions as F

from salescope.operators import model as ml
from salescope.operators import submission as sub
from salescope.plans import features, models


def planted(spark, n=600, seed=3):
    """Made-up pairs whose label follows the purchase count, with noise."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        purchase = rnd.randint(0, 6)
        label = 1 if purchase >= 4 else 0
        if rnd.random() < 0.05:
            label = 1 - label
        logs = purchase + rnd.randint(0, 10)
        rows.append((i, 1000 + i % 13, label, rnd.randint(0, 8), rnd.randint(0, 2), logs,
                     rnd.randint(1, max(1, logs)), 1, 1, 0, 0, purchase, 0))
    return spark.createDataFrame(
        rows,
        "user_id long, merchant_id long, label int, age_range int, gender int, logs long, items long, "
        "categories long, browse long, clicks long, carts long, purchase long, favorite long",
    )


def test_split_is_stable_and_keeps_pairs_together(spark):
    df = planted(spark, 2000)
    a = {(r["user_id"], r["merchant_id"]): r["split"] for r in ml.with_split(df.repartition(7)).collect()}
    b = {(r["user_id"], r["merchant_id"]): r["split"] for r in ml.with_split(df.repartition(2)).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert abs(share - 0.8) <= 0.03
    twice = df.unionByName(df)
    per_pair = ml.with_split(twice).groupBy("user_id", "merchant_id").agg(F.count_distinct("split").alias("k"))
    assert per_pair.where("k > 1").count() == 0


@pytest.mark.parametrize("name", ["forest", "logistic", "bayes"])
def test_classifiers_learn_a_planted_signal(spark, name):
    df = planted(spark)
    train, valid = ml.split_train_valid(df)
    estimator = ml.random_forest(num_trees=20) if name == "forest" else ml.CLASSIFIERS[name]()
    fitted = ml.fit(train, estimator, "core")
    scored = ml.score_pairs(fitted, valid, "core")
    rows = scored.collect()
    assert all(0.0 <= r["prob"] <= 1.0 for r in rows)
    assert {"user_id", "merchant_id", "label"} <= set(scored.columns)
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    auc = BinaryClassificationEvaluator(rawPredictionCol="prob", labelCol="label").evaluate(
        scored.withColumn("label", F.col("label").cast("double"))
    )
    assert auc >= 0.75


def test_forest_takes_many_equal_rows_together(spark, monkeypatch):
    monkeypatch.setattr(ml, "FOREST_ROWS", 300)
    df = planted(spark, 400).crossJoin(spark.range(20).select())
    together = ml.equal_rows_together(df)
    columns = ["label", *ml.preset_columns("core")]
    weights = {tuple(r)[:-1]: r["n"] for r in together.groupBy(*columns).agg(F.sum("weight").alias("n")).collect()}
    counts = {tuple(r)[:-1]: r["count"] for r in df.groupBy(*columns).count().collect()}
    assert weights == pytest.approx(counts)
    assert together.count() <= 300 + len(counts)
    seen = []
    fit = ml.RandomForestClassifier._fit
    monkeypatch.setattr(ml.RandomForestClassifier, "_fit", lambda self, rows: seen.append(rows.count()) or fit(self, rows))
    scored = ml.score_pairs(ml.fit(df, ml.random_forest(num_trees=20)), df)
    assert seen == [together.count()]
    means = {r["label"]: r["p"] for r in scored.groupBy("label").agg(F.avg("prob").alias("p")).collect()}
    assert means[1] > means[0] + 0.5


def test_forest_importances_sum_to_one(spark):
    fitted = ml.fit(planted(spark), ml.random_forest(num_trees=20), "core")
    imps = ml.feature_importances(fitted, "core")
    assert [name for _, name, _ in imps] == ["logs", "items", "categories", "purchase"]
    assert abs(sum(v for _, _, v in imps) - 1.0) < 1e-9
    assert max(imps, key=lambda t: t[2])[1] == "purchase"


def test_naive_bayes_is_deterministic(spark):
    df = planted(spark)
    train, valid = ml.split_train_valid(df)
    a = ml.score_pairs(ml.fit(train, ml.naive_bayes()), valid).orderBy("user_id").collect()
    b = ml.score_pairs(ml.fit(train.repartition(3), ml.naive_bayes()), valid).orderBy("user_id").collect()
    assert all(abs(x["prob"] - y["prob"]) < 1e-9 for x, y in zip(a, b))


def test_feature_arrays_fill_defaults(spark):
    df = spark.createDataFrame(
        [(1, 2, 0, None, None, None, None, None, None, 0, 0, 0, 0)],
        "user_id long, merchant_id long, label int, age_range int, gender int, logs long, items long, "
        "categories long, browse long, clicks long, carts long, purchase long, favorite long",
    )
    row = ml.feature_array(df, "all").first()
    assert row["features"] == [0.0, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_submission_restores_template_order(spark, scratch):
    template = spark.createDataFrame(
        [(10 + 3 * i, i % 50, 7, None) for i in range(500)], "line_no long, user_id long, merchant_id long, prob double"
    )
    scores = spark.createDataFrame(
        [(i % 50, 7, (i % 50) / 100.0) for i in range(500)], "user_id long, merchant_id long, prob double"
    ).repartition(5)
    path = f"{scratch}/submission"
    sub.write_submission(sub.align_scores(template, scores), path)
    lines = open(glob.glob(f"{path}/part-*.csv")[0]).read().splitlines()
    assert lines[0] == '"",user_id,merchant_id,prob' or lines[0] == ",user_id,merchant_id,prob"
    body = [line.split(",") for line in lines[1:]]
    assert len(body) == 500
    assert [int(b[0]) for b in body] == list(range(500))
    assert [int(b[1]) for b in body] == [i % 50 for i in range(500)]
    checks = {r["check_name"]: r["passed"] for r in sub.submission_checks(spark, path, template).collect()}
    assert checks == {"row_count": True, "order": True, "prob_present": True, "prob_range": True}


def test_model_jobs_keep_one_row_per_template_line(spark, odd_dir):
    scores = models.naive_bayes_scores(spark, odd_dir)
    lines = spark.read.parquet(f"{odd_dir}/test_pairs.parquet").count()
    assert scores.count() == lines
    assert scores.select("line_no").distinct().count() == lines
    assert scores.where((F.col("prob") < 0) | (F.col("prob") > 1)).count() == 0


def test_feature_vectors_follow_preset(spark, sf0001):
    vectors = features.feature_vectors(spark, sf0001, "behavior")
    table = features.train_feature_table(spark, sf0001)
    assert vectors.count() == table.count()
    assert all(len(r["features"]) == 7 for r in vectors.collect())


def test_split_keeps_both_sides_for_few_pairs(spark):
    for n in range(2, 12):
        df = spark.createDataFrame([(i, 5, 0) for i in range(n)], "user_id long, merchant_id long, label int")
        sides = {r["split"] for r in ml.with_split(df).collect()}
        assert sides == {"train", "valid"}, n
    one = spark.createDataFrame([(1, 5, 0), (1, 5, 0)], "user_id long, merchant_id long, label int")
    assert len({r["split"] for r in ml.with_split(one).collect()}) == 1


def test_probability_clamp_keeps_order(spark):
    df = spark.createDataFrame([(0.0,), (1e-20,), (0.3,), (1.0,)], "prob double")
    got = [r["prob"] for r in df.select(ml.strictly_inside_unit("prob").alias("prob")).collect()]
    assert all(0.0 < p < 1.0 for p in got)
    assert got == sorted(got)


def test_separate_jobs_fit_the_same_forest(spark, sf0001):
    scores = {r["line_no"]: r["prob"] for r in models.repeat_buyer_scores(spark, sf0001).collect()}
    vectors = models.test_probability_vectors(spark, sf0001).collect()
    assert {r["line_no"]: r["prob_1"] for r in vectors} == scores
    assert all(abs(r["prob_0"] + r["prob_1"] - 1.0) < 1e-9 for r in vectors)
    assert all(r["prediction"] == int(r["prob_1"] > r["prob_0"]) for r in vectors)


def test_validation_rows_are_matched_without_the_driver(spark):
    rows = spark.createDataFrame([(i, i % 3, i % 2, i % 7, 1, 1, i % 2) for i in range(40)], "user_id long, merchant_id long, label int, logs long, items long, categories long, purchase long")
    scored = ml.score_validation(ml.fit(rows, ml.naive_bayes()), rows, rows)
    assert scored.count() == scored.where("prob IS NOT NULL").count() == 40
    assert "BroadcastExchange" not in scored._jdf.queryExecution().executedPlan().toString()
