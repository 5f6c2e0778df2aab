"""Laws that hold between the jobs whatever the data."""

from __future__ import annotations

from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators import demographics, features, model
from salescope.sources import tables
from tests.conftest import normalize


def test_buyer_profiles_are_within_profiles_without_non_buyers(spark, odd_dir):
    log, info = tables.user_log(spark, odd_dir), tables.user_info(spark, odd_dir)
    buyers = demographics.buyer_profiles(info, demographics.sale_day_buyers(log))
    wider = demographics.profiles_minus_non_buyers(info, log)
    assert buyers.exceptAll(wider).count() == 0
    assert wider.count() >= buyers.count()


def test_buyers_and_non_buyers_partition_the_log_users(spark, odd_dir):
    log = tables.user_log(spark, odd_dir)
    buyers = {r[0] for r in demographics.sale_day_buyers(log).collect()}
    non_buyers = {r[0] for r in demographics.sale_day_non_buyers(log).collect()}
    assert not buyers & non_buyers
    assert buyers | non_buyers == {r[0] for r in log.select("user_id").distinct().collect()}


def test_action_counts_add_up_with_valid_codes(spark, odd_dir):
    log = tables.user_log(spark, odd_dir).where(F.col("action_type").isin(0, 1, 2, 3))
    stats = features.pair_activity_stats(log)
    assert stats.where(F.col("clicks") + F.col("carts") + F.col("purchase") + F.col("favorite") != F.col("logs")).count() == 0


def test_feature_table_keeps_every_labelled_row(spark, odd_dir):
    pairs, log, info = tables.train_pairs(spark, odd_dir), tables.user_log(spark, odd_dir), tables.user_info(spark, odd_dir)
    table = features.train_features(pairs, log, info)
    profiles = features.profile_rows(info).groupBy("user_id").agg(F.count(F.lit(1)).alias("k"))
    expected = pairs.join(profiles, "user_id", "left").agg(F.sum(F.coalesce("k", F.lit(1)))).first()[0]
    assert table.count() == expected
    assert table.select("user_id", "merchant_id", "label").distinct().count() == pairs.distinct().count()


def test_positive_probability_and_accuracy_on_fixed_scores(spark):
    # Made-up scored rows standing in for a fitted model's output.
    scored = spark.createDataFrame(
        [(1, 1, 1, Vectors.dense([0.2, 0.8]), 1.0), (2, 1, 0, Vectors.dense([0.6, 0.4]), 0.0),
         (3, 1, 0, Vectors.dense([0.1, 0.9]), 1.0), (4, 1, 1, Vectors.dense([0.7, 0.3]), 0.0)],
        T.StructType([
            T.StructField("user_id", T.LongType()), T.StructField("merchant_id", T.LongType()),
            T.StructField("label", T.IntegerType()), T.StructField("probability", VectorUDT()),
            T.StructField("prediction", T.DoubleType()),
        ]),
    )
    exported = model.export_scores(scored, ["user_id"], classes=(0, 1))
    assert normalize(exported.collect()) == normalize([(1, 0.2, 0.8), (2, 0.6, 0.4), (3, 0.1, 0.9), (4, 0.7, 0.3)])
    acc = model.accuracy(scored.withColumn("prediction", F.col("prediction").cast("int"))).first()
    assert (acc["n_valid"], acc["accuracy"]) == (4, 0.5)
