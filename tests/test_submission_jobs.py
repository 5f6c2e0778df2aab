"""The submission jobs against the template, and checks that must report damaged files."""

from __future__ import annotations

import csv
import glob
import math

import numpy as np
import pytest

from salescope.operators import submission as sub
from salescope.plans import models
from salescope.sources import tables


def file_lines(folder: str) -> list[list[str]]:
    (path,) = glob.glob(f"{folder}/part-*.csv")
    with open(path) as lines:
        return list(csv.reader(lines))


def test_submission_file_has_the_template_order_and_the_forest_scores(spark, sf0001, scratch):
    models.submission_file(spark, sf0001, scratch)
    scores = {r.line_no: r.prob for r in models.repeat_buyer_scores(spark, sf0001).collect()}
    template = tables.test_pairs(spark, sf0001).orderBy("line_no").collect()
    header, *lines = file_lines(f"{scratch}/submission")
    assert header == ["", "user_id", "merchant_id", "prob"] and len(lines) == len(template)
    for k, (line, row) in enumerate(zip(lines, template)):
        assert [int(v) for v in line[:3]] == [k, row.user_id, row.merchant_id]
        assert abs(float(line[3]) - scores[row.line_no]) < 1e-12
    preview = models.submission_preview(spark, sf0001).orderBy("row_id").collect()
    assert [(r.row_id, r.user_id, r.merchant_id) for r in preview] == [tuple(int(v) for v in line[:3]) for line in lines[:5]]
    assert all(r.passed and r.failures == 0 for r in models.submission_check(spark, sf0001).collect())


# Files damaged on purpose: what is done to the good lines, and the failures of each check.
DAMAGE = {
    "missing row": (lambda rows: rows[:7] + rows[8:], {"row_count": 1, "order": 13, "prob_present": 0, "prob_range": 0}),
    "swapped rows": (lambda rows: [*rows[:3], rows[4], rows[3], *rows[5:]], {"row_count": 0, "order": 2, "prob_present": 0, "prob_range": 0}),
    "null score": (lambda rows: [*rows[:-1], (*rows[-1][:3], "")], {"row_count": 0, "order": 0, "prob_present": 1, "prob_range": 0}),
    "scores out of range": (lambda rows: [(*rows[0][:3], 1.01), (*rows[1][:3], -0.5), *rows[2:]], {"row_count": 0, "order": 0, "prob_present": 0, "prob_range": 2}),
}


@pytest.mark.parametrize("damage", DAMAGE)
def test_checks_report_damaged_files(spark, scratch, damage):
    template = spark.createDataFrame([(100 + 2 * i, i, 7) for i in range(20)], "line_no long, user_id long, merchant_id long")
    change, expected = DAMAGE[damage]
    with open(f"{scratch}/submission.csv", "w") as out:
        csv.writer(out, lineterminator="\n").writerows([("", "user_id", "merchant_id", "prob"), *change([(i, i, 7, i / 20) for i in range(20)])])
    checks = sub.submission_checks(spark, f"{scratch}/submission.csv", template).collect()
    assert {r.check_name: r.failures for r in checks} == expected
    assert all(r.passed == (r.failures == 0) for r in checks)


def test_comparison_agrees_with_the_single_accuracy_job(spark, sf001):
    rows = {(r.model, r.preset): r for r in models.model_comparison(spark, sf001).collect()}
    assert set(rows) == {(m, p) for m in ("forest", "logistic", "bayes") for p in ("core", "behavior", "all")}
    single = models.validation_accuracy(spark, sf001).first()
    assert rows["forest", "core"].n_valid == single.n_valid and abs(rows["forest", "core"].accuracy - single.accuracy) < 1e-9


def test_logistic_scores_follow_one_linear_rule(spark, sf001, scratch):
    scores = {r.line_no: r.prob for r in models.logistic_regression_scores(spark, sf001, scratch).collect()}
    features = spark.read.option("header", True).csv(f"{scratch}/features/test_features").dropDuplicates(["line_no"]).collect()
    assert set(scores) == {int(r.line_no) for r in features} and all(0 < p < 1 for p in scores.values())
    columns = np.array([[1.0, *(float(r[name] or 0) for name in ("logs", "items", "categories", "purchase"))] for r in features])
    odds = np.array([math.log(scores[int(r.line_no)] / (1 - scores[int(r.line_no)])) for r in features])
    weights = np.linalg.lstsq(columns, odds, rcond=None)[0]
    assert np.allclose(columns @ weights, odds, atol=1e-6) and np.abs(weights[1:]).max() > 1e-3
