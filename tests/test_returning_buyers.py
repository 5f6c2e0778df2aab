"""Backtests, scored deliveries, lost sales and predicted genders, against plain versions on small rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from salescope.operators import competitors, evaluation, gender, history
from salescope.plans import customers, models
from salescope.plans.quality import PARSE_LOG_LINES_SQL
from salescope.sources import tables
from tests.conftest import duck_for, normalize


def test_lost_sales_do_not_depend_on_how_sellers_are_dealt(spark):
    draw = random.Random(2)
    # One user looks at very many sellers of one category.
    seen = {(0, 1, seller) for seller in range(90)} | {(draw.randrange(1, 40), draw.randrange(4), draw.randrange(20)) for _ in range(500)}
    rows = [(*key, draw.random() < 0.2) for key in sorted(seen)]
    interest = spark.createDataFrame(rows, "user_id long, cat_id int, seller_id long, bought boolean")
    lost = {(u, s, other) for u, c, s, bought in rows if not bought for v, d, other, sold in rows if sold and (u, c) == (v, d)}
    expected = []
    for seller in {s for _, s, _ in lost}:
        users = {}
        for user, own, other in lost:
            if own == seller:
                users.setdefault(other, set()).add(user)
        every = len(set().union(*users.values()))
        ranked = sorted((-len(own), other) for other, own in users.items())[:10]
        expected += [(seller, i + 1, other, -n, round(-n / every, 6)) for i, (n, other) in enumerate(ranked)]
    for block in (3, 256):
        assert normalize(competitors.lost_to_competitors(interest, 10, block).collect()) == sorted(expected, key=repr)


def test_area_under_the_curve_of_each_group(spark):
    draw = random.Random(7)
    rows = [(g, int(draw.random() < 0.3), draw.randrange(12) / 12) for g in (1, 2) for _ in range(150)] + [(3, 0, 0.5)]
    areas = {r.month: r for r in evaluation.roc_area_by_group(spark.createDataFrame(rows, "month int, label int, prob double"), "month").collect()}
    for month in (1, 2):
        ones, zeros = ([p for g, label, p in rows if g == month and label == wanted] for wanted in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in ones for b in zeros)
        assert abs(areas[month].area - wins / len(ones) / len(zeros)) < 1e-9 and areas[month].rows == 150
    assert areas[3].area is None and areas[3].positives == 0


def test_a_backtest_sees_nothing_of_later_months(spark, sf001, scratch):
    pairs = customers.monthly_training_pairs(spark, sf001)
    full = models.repeat_buyer_backtest(spark, sf001, out_dir=f"{scratch}/full")
    first = pairs.agg(F.min("month")).first()[0]
    keys = ["month", "user_id", "merchant_id", "label"]
    assert normalize(full.select(keys).collect()) == normalize(pairs.where(F.col("month") > first).select(keys).collect())
    same = full.join(pairs, keys).groupBy("month", "logs", "items", "categories", "purchase").agg(F.count_distinct("prob").alias("n"))
    assert same.where("n > 1").count() == 0 and full.where("prob NOT BETWEEN 0 AND 1").count() == 0
    # Cut off after July, the log leads to the same scores for June.
    tables.user_log(spark, sf001).where("lpad(time_stamp, 4, '0') < '0801'").write.parquet(f"{scratch}/cut/user_log.parquet")
    cut = models.repeat_buyer_backtest(spark, f"{scratch}/cut", out_dir=f"{scratch}/short")
    june = normalize(cut.collect())
    assert june and june == normalize(full.where("month = 6").collect())


def test_a_delivery_is_scored_by_the_stored_model(spark, sf001, scratch):
    scores = models.score_new_purchases(spark, sf001, f"{scratch}/run")
    buyers = duck_for(sf001).sql(f"SELECT DISTINCT user_id, seller_id FROM ({PARSE_LOG_LINES_SQL}) WHERE action_type = 2").fetchall()
    assert normalize(scores.select("user_id", "merchant_id").collect()) == sorted(buyers, key=repr)
    assert scores.where("purchase < 1 OR prob IS NULL OR prob NOT BETWEEN 0 AND 1").count() == 0
    assert scores.groupBy("logs", "items", "categories", "purchase").agg(F.count_distinct("prob").alias("n")).where("n > 1").count() == 0
    # A stored model is loaded, never fitted again.
    assert models.stored_model(spark, f"{scratch}/run/model", lambda: 1 / 0).stages
    assert normalize(models.score_new_purchases(spark, sf001, f"{scratch}/run").collect()) == normalize(scores.collect())


def right(users):
    return gender.predicted_genders(users).agg(F.avg((F.col("known_gender") == F.col("predicted_gender")).cast("double"))).first()[0]


def test_genders_from_separate_and_from_shared_categories(spark, sf001):
    draw = random.Random(1)
    schema = "user_id long, categories array<string>, known_gender int"
    rows = [(i, [str(2 * draw.randrange(40) + i % 2) for _ in range(draw.randrange(1, 4))], i % 2) for i in range(400)]
    assert right(spark.createDataFrame(rows, schema)) >= 0.9
    unknown = gender.predicted_genders(spark.createDataFrame([(i, c, None) for i, c, _ in rows[:9]], schema))
    assert unknown.where("prob IS NULL AND predicted_gender IS NULL").count() == 9
    one = gender.predicted_genders(spark.createDataFrame([(1, ["5"], 1), (2, [], None), (3, ["6"], 1)], schema))
    assert one.where("prob BETWEEN 0 AND 1").count() == 3
    result = customers.unknown_gender_predictions(spark, sf001)
    assert result.count() == tables.user_log(spark, sf001).select("user_id").distinct().count()
    known = result.where("known_gender IS NOT NULL").agg(
        F.avg("known_gender").alias("ones"), F.avg((F.col("known_gender") == F.col("predicted_gender")).cast("double")).alias("right")
    ).first()
    assert known.right >= max(known.ones, 1 - known.ones) - 0.03


def test_histories_are_collected_of_buying_pairs_only(spark):
    # Made-up log rows: user 1 only looks at seller 7 and buys from 8; the last month has no purchase.
    rows = [(1, 10, 5, 7, 3, "0601", 0), (1, 11, 5, 8, 3, "0602", 0), (1, 11, 5, 8, 3, "0703", 2), (2, 12, 5, 8, 3, "0804", 0)]
    log = spark.createDataFrame(rows, "user_id long, item_id long, cat_id long, seller_id long, brand_id long, time_stamp string, action_type int")
    monthly = history.monthly_activity(log)
    assert {(r.month, r.user_id, r.merchant_id) for r in monthly.collect()} == {(6, 1, 8), (7, 1, 8)}
    bought = history.monthly_pairs(monthly, history.latest_month(log)).collect()
    assert [(r.month, r.user_id, r.merchant_id, r.label, r.logs, r.items, r.purchase) for r in bought] == [(7, 1, 8, 0, 2, 1, 1)]
