"""Approximate summaries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from salescope.operators import sketches
from salescope.plans import approx
from salescope.sources import tables


def test_heavy_hitters_bounds_against_brute_force(spark):
    # Made-up skewed keys: a few heavy values over a long tail, spread over many tasks.
    rows = [(i % 7 if i % 3 == 0 else (i * 7919) % 5000,) for i in range(60_000)]
    df = spark.createDataFrame(rows, "item_id long").repartition(16)
    est = {r["item_id"]: r["n_est"] for r in sketches.heavy_hitters(df, "item_id", 100, 0.01).collect()}
    exact = {r["item_id"]: r["count"] for r in df.groupBy("item_id").count().collect()}
    n = len(rows)
    bound = 0.01 * n
    assert len(est) <= 100
    for key, value in est.items():
        assert exact[key] - bound <= value <= exact[key] + bound
    for key, count in exact.items():
        if count > bound:
            assert key in est


def test_approx_top_items_within_epsilon(spark, sf001):
    got = approx.approx_top_items_sale_day(spark, sf001).collect()
    log = tables.user_log(spark, sf001)
    rows = log.where((F.col("time_stamp") == "1111") & F.col("action_type").isin(1, 2, 3) & F.col("item_id").isNotNull())
    exact = {r["item_id"]: r["count"] for r in rows.groupBy("item_id").count().collect()}
    n = sum(exact.values())
    eps_n = 0.001 * n
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    listed = {r["item_id"]: r["n_est"] for r in got}
    assert len(got) <= 100
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    for item, value in listed.items():
        assert exact[item] - eps_n <= value <= exact[item] + eps_n
        assert exact[item] >= hundredth - 2 * eps_n
    for item, count in exact.items():
        if count > hundredth + 2 * eps_n:
            assert item in listed


def test_approx_distinct_counts_within_error(spark, sf001):
    log = tables.user_log(spark, sf001)
    est = {r["seller_id"]: r["buyers_est"] for r in approx.approx_buyers_per_seller(spark, sf001).collect()}
    buys = log.where((F.col("time_stamp") == "1111") & (F.col("action_type") == 2))
    exact = {r["seller_id"]: r["n"] for r in buys.groupBy("seller_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    close = sum(1 for k in exact if abs(est[k] - exact[k]) <= 0.1 * exact[k])
    assert close >= 0.95 * len(exact)
    assert min(est.values()) >= 1

    est_days = {r["time_stamp"]: r["users_est"] for r in approx.approx_daily_active_users(spark, sf001).collect()}
    exact_days = {
        r["time_stamp"]: r["n"]
        for r in log.where(F.col("time_stamp").isNotNull()).groupBy("time_stamp")
        .agg(F.count_distinct("user_id").alias("n")).collect()
    }
    assert set(est_days) == set(exact_days)
    assert all(abs(est_days[k] - exact_days[k]) <= 0.15 * exact_days[k] for k in exact_days)
    assert sum(1 for k in exact_days if abs(est_days[k] - exact_days[k]) <= 0.05 * exact_days[k]) >= 0.95 * len(exact_days)


def test_pair_activity_quantiles_rank_error(spark, sf001):
    got = {r["p"]: r["value"] for r in approx.approx_pair_activity_quantiles(spark, sf001).collect()}
    log = tables.user_log(spark, sf001)
    values = sorted(r["n"] for r in log.groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("n")).collect())
    pairs = len(values)
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for p, value in got.items():
        target = math.ceil(p * pairs)
        ranks = [i + 1 for i, v in enumerate(values) if v == value]
        assert ranks, value
        assert min(abs(r - target) for r in ranks) <= 0.001 * pairs + 1


def test_repeat_rate_by_history_matches_brute_force_buckets(spark, sf001):
    got = approx.repeat_rate_by_history(spark, sf001).collect()
    edges = sorted({r["up_to_logs"] for r in got if r["up_to_logs"] is not None})
    log = tables.user_log(spark, sf001)
    logs = {(r["user_id"], r["seller_id"]): r["n"]
            for r in log.groupBy("user_id", "seller_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    want = {}
    for r in tables.train_pairs(spark, sf001).collect():
        n = logs.get((r["user_id"], r["merchant_id"]), 0)
        b = sum(1 for e in edges if n > e)
        pairs, pos = want.get(b, (0, 0))
        want[b] = (pairs + 1, pos + (1 if r["label"] == 1 else 0))
    assert {r["bucket"]: (r["pairs"], r["positives"]) for r in got} == want
    assert all(abs(r["rate"] - r["positives"] / r["pairs"]) < 1e-12 for r in got)
