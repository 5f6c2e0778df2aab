"""The physical plans keep the shapes the jobs rely on at scale, and skewed keys stay correct."""

from __future__ import annotations

import random
from collections import Counter

from salescope.operators import cohorts, demographics, features, filters, ranking
from salescope.sources import tables
from tests.conftest import normalize


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, sf001):
    log = tables.user_log(spark, sf001)
    top = ranking.rank_engagement(log, "item_id")
    text = top._jdf.queryExecution().optimizedPlan().toString()
    assert "time_stamp" in text
    physical = plan_text(top)
    assert "PushedFilters: [IsNotNull(time_stamp), EqualTo(time_stamp,1111), In(action_type, [1,2,3])" in physical
    assert "brand_id" not in physical.split("ReadSchema")[1].split("\n")[0]
    assert "TakeOrderedAndProject" in physical


def test_exclusion_join_sits_above_the_user_pre_aggregation(spark, sf001):
    log = tables.user_log(spark, sf001)
    excluded = cohorts.non_young_users(tables.user_info(spark, sf001))
    top = ranking.rank_excluding(filters.engagement_rows(log), "seller_id", excluded, max_broadcast_rows=0)
    plan = top._jdf.queryExecution().executedPlan().toString()
    join_at = plan.find("LeftOuter")
    # The (user, seller) aggregation with its partial count feeds the join from below.
    assert join_at >= 0
    assert "partial_count(1)" in plan[join_at:]


def test_per_day_top_k_limits_each_task_before_the_shuffle(spark, sf001):
    log = tables.user_log(spark, sf001)
    counts = ranking.count_by_key(filters.not_null(filters.filter_engagement(log), "item_id"), ["time_stamp", "item_id"])
    plan = plan_text(ranking.top_k_per_group(counts, "time_stamp", "item_id", 100))
    assert plan.count("WindowGroupLimit") >= 1


def skewed_log(spark, n=30_000, seed=11):
    """Made-up log rows where user 1 holds a third of the rows, seller 1 half, and the pair (1, 1) a sixth."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = 1 if i % 3 == 0 else rnd.randint(2, 2_000)
        seller = 1 if i % 3 == 1 or i % 6 == 0 else rnd.randint(2, 300)
        day = "1111" if rnd.random() < 0.5 else rnd.choice(["0511", "1110", "511"])
        rows.append((user, rnd.randint(1, 5_000), rnd.randint(1, 50), seller, None, day, rnd.choice([0, 1, 2, 3, None])))
    return rows, spark.createDataFrame(
        rows, "user_id long, item_id long, cat_id long, seller_id long, brand_id long, time_stamp string, action_type int"
    ).repartition(12)


def test_hot_keys_give_exact_results(spark):
    rows, log = skewed_log(spark)
    excluded = spark.createDataFrame([(u,) for u in range(2, 2_000, 5)], "user_id long")
    ex = set(range(2, 2_000, 5))

    got = {r["seller_id"]: r["n"] for r in ranking.rank_excluding(filters.engagement_rows(log), "seller_id", excluded, 1000).collect()}
    want = Counter(r[3] for r in rows if r[5] == "1111" and r[6] in (1, 2, 3) and r[0] not in ex)
    assert got == dict(want)

    non_buyers = {r["user_id"] for r in demographics.sale_day_non_buyers(log).collect()}
    buyers = {r[0] for r in rows if r[5] == "1111" and r[6] == 2}
    assert non_buyers == {r[0] for r in rows} - buyers

    stats = {(r["user_id"], r["merchant_id"]): (r["logs"], r["items"], r["browse"], r["purchase"])
             for r in features.pair_activity_stats(log).collect()}
    hot = [r for r in rows if r[0] == 1 and r[3] == 1]
    assert stats[(1, 1)] == (len(hot), len({r[1] for r in hot}), len({r[5] for r in hot}), sum(1 for r in hot if r[6] == 2))


def test_checked_broadcast_falls_back_to_shuffle(spark):
    _, log = skewed_log(spark, 3_000)
    ids = spark.createDataFrame([(1,), (7,)], "user_id long")
    small = cohorts.exclude_users_broadcast(log, ids)
    large = cohorts.exclude_users_broadcast(log, ids, max_rows=1)
    assert "BroadcastExchange" in plan_text(small)
    assert sorted(map(tuple, small.collect()), key=repr) == sorted(map(tuple, large.collect()), key=repr)


def test_small_exclusion_sets_are_dropped_map_side(spark, sf001):
    log = tables.user_log(spark, sf001)
    excluded = cohorts.non_young_users(tables.user_info(spark, sf001))
    plan = plan_text(ranking.rank_excluding(filters.engagement_rows(log), "seller_id", excluded))
    assert "BroadcastExchange" in plan and "LeftAnti" in plan
    # One exchange for the count per seller, one for the distinct excluded ids.
    assert plan.count("Exchange hashpartitioning") == 2


def test_both_exclusion_routes_agree(spark, odd_dir):
    log = tables.user_log(spark, odd_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, odd_dir))
    rows = filters.engagement_rows(log)
    small = normalize(ranking.rank_excluding(rows, "seller_id", excluded, 1000).collect())
    large = normalize(ranking.rank_excluding(rows, "seller_id", excluded, 1000, max_broadcast_rows=0).collect())
    assert small == large
    share_small = normalize(demographics.young_engagement_share(log, excluded).collect())
    share_large = normalize(demographics.young_engagement_share(log, excluded, max_broadcast_rows=0).collect())
    assert share_small == share_large


def test_young_buyer_routes_agree(spark, odd_dir):
    log = tables.user_log(spark, odd_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, odd_dir))
    small = normalize(demographics.young_buyers_by(log, excluded, "cat_id").collect())
    large = normalize(demographics.young_buyers_by(log, excluded, "cat_id", max_broadcast_rows=0).collect())
    assert small == large and small
