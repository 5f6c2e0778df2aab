"""The files each job publishes exist and have the promised format."""

from __future__ import annotations

import csv
import glob
import os

from salescope.plans import cohorts, features, models, quality, rankings


def lines_of(folder, pattern="part-*"):
    out = []
    for path in sorted(glob.glob(f"{folder}/{pattern}")):
        with open(path) as f:
            out.extend(f.read().splitlines())
    return out


def test_non_young_list_is_one_id_per_line(spark, sf0001, scratch):
    ids = {r["user_id"] for r in cohorts.non_young_users(spark, sf0001, out_dir=scratch).collect()}
    lines = lines_of(f"{scratch}/ids")
    assert all(line.lstrip("-").isdigit() for line in lines)
    assert {int(line) for line in lines} == ids and len(lines) == len(ids)


def test_imputed_profiles_and_features_are_headed_csv(spark, sf0001, scratch):
    features.train_feature_table(spark, sf0001, out_dir=scratch)
    assert lines_of(f"{scratch}/profiles", "part-*.csv")[0] == "user_id,age_range,gender"
    rows = list(csv.reader(lines_of(f"{scratch}/train_features", "part-*.csv")))
    assert rows[0][:3] == ["user_id", "merchant_id", "label"] and len(rows[0]) == 13
    assert os.path.exists(f"{scratch}/pair_stats/_SUCCESS")


def test_scores_come_with_accuracy_and_importances(spark, sf0001, scratch):
    scores = models.repeat_buyer_scores(spark, sf0001, out_dir=scratch)
    assert lines_of(f"{scratch}/scores", "part-*.csv")[0] == "line_no,user_id,merchant_id,prob"
    accuracy = list(csv.DictReader(lines_of(f"{scratch}/accuracy", "part-*.csv")))
    assert len(accuracy) == 1 and 0.0 <= float(accuracy[0]["accuracy"]) <= 1.0
    importances = list(csv.DictReader(lines_of(f"{scratch}/importances", "part-*.csv")))
    assert [r["feature"] for r in importances] == ["logs", "items", "categories", "purchase"]
    assert scores.count() == spark.read.parquet(f"{sf0001}/test_pairs.parquet").count()


def test_line_parsing_leaves_a_quarantine(spark, odd_dir, scratch):
    quality.parse_log_lines(spark, odd_dir, out_dir=scratch)
    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/split/outcome=*"))
    assert "outcome=accepted" in folders and "outcome=field_count" in folders


def test_young_seller_rankings_publish_text(spark, sf0001, scratch):
    top = rankings.top_young_sellers_sale_day(spark, sf0001, out_dir=f"{scratch}/a")
    assert lines_of(f"{scratch}/a/text") == [
        f"{r['rank']}:{r['seller_id']},\t{r['n']}" for r in top.orderBy("rank").collect()
    ]
    top = rankings.top_young_sellers_non_click(spark, sf0001, out_dir=f"{scratch}/b")
    assert lines_of(f"{scratch}/b/text") == [f"({r['seller_id']},{r['n']})" for r in top.orderBy("rank").collect()]
