"""Ingestion, deliveries, resumable stages and published text files."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from salescope.operators import cohorts
from salescope.plans import features, rankings
from salescope.sources import sinks, tables
from tests.conftest import normalize


def test_resumed_build_reuses_finished_stages(spark, sf0001, scratch):
    first = normalize(features.train_feature_table(spark, sf0001, out_dir=scratch).collect())
    stamp = os.path.getmtime(f"{scratch}/pair_stats/_SUCCESS")
    again = normalize(features.train_feature_table(spark, sf0001, out_dir=scratch).collect())
    assert first == again
    assert os.path.getmtime(f"{scratch}/pair_stats/_SUCCESS") == stamp
    csv_header = open(sorted(glob.glob(f"{scratch}/train_features/part-*.csv"))[0]).readline().strip()
    assert csv_header == "user_id,merchant_id,label,age_range,gender,logs,items,categories,browse,clicks,carts,purchase,favorite"


def test_staged_build_equals_single_pass(spark, odd_dir):
    assert normalize(features.staged_feature_build(spark, odd_dir).collect()) == normalize(
        features.train_feature_table(spark, odd_dir).collect()
    )


def test_ranked_text_lines(spark, sf001, scratch):
    top = rankings.top_items_sale_day(spark, sf001, out_dir=scratch)
    lines = open(glob.glob(f"{scratch}/text/part-*")[0]).read().splitlines()
    want = [f"{r['rank']}:{r['item_id']},\t{r['n']}" for r in top.orderBy("rank").collect()]
    assert lines == want


def test_ranked_text_reader_tolerates_spaces_and_carriage_returns(spark, scratch):
    path = f"{scratch}/ranked.txt"
    with open(path, "w") as f:
        f.write("1:191499,\t2494\r\n2:55,     543\n")
    got = [tuple(r) for r in sinks.read_ranked_text(spark, path, "item_id").collect()]
    assert got == [(1, 191499, 2494), (2, 55, 543)]


def test_pair_text_lines(spark, sf001, scratch):
    top = rankings.top_items_non_click(spark, sf001, out_dir=scratch)
    lines = open(glob.glob(f"{scratch}/text/part-*")[0]).read().splitlines()
    assert lines == [f"({r['item_id']},{r['n']})" for r in top.orderBy("rank").collect()]


def test_broadcast_and_shuffle_exclusion_agree(spark, odd_dir):
    log = tables.user_log(spark, odd_dir)
    ids = cohorts.exclusion_ids(tables.excluded_users(spark, odd_dir))
    small = normalize(cohorts.exclude_users_broadcast(log, ids).collect())
    large = normalize(cohorts.exclude_users_broadcast(log, ids, max_rows=0).collect())
    assert small == large == normalize(cohorts.exclude_users(log, ids).collect())


def test_several_exclusion_lists_form_one_set(spark, scratch):
    # Made-up raw list files: header, trailing commas, CRLF, blank lines and a repeated id.
    a, b = f"{scratch}/a.txt", f"{scratch}/b.txt"
    with open(a, "w") as f:
        f.write("user_id\n11,\r\n 12 \n\n")
    with open(b, "w") as f:
        f.write("12,\n-13\n9223372036854775808\nabc\n")
    from salescope.plans.cohorts import load_exclusion_files

    got = sorted(r["user_id"] for r in load_exclusion_files(spark, [a, b]).collect())
    assert got == [-13, 11, 12]


def test_feature_laws(spark, sf001):
    stats = features.pair_activity_stats(spark, sf001)
    bad = stats.where(
        (F.col("items") < 1) | (F.col("items") > F.col("logs"))
        | (F.col("categories") > F.col("logs")) | (F.col("browse") > F.col("logs"))
        | (F.col("clicks") + F.col("carts") + F.col("purchase") + F.col("favorite") > F.col("logs"))
    )
    assert bad.count() == 0


def test_template_csv_keeps_file_order(spark, scratch):
    import random

    pairs = [(random.Random(5).randint(1, 10**9) + i, (i * 37) % 101) for i in range(3000)]
    path = f"{scratch}/template.csv"
    with open(path, "w") as f:
        f.write("user_id,merchant_id,prob\n")
        for u, m in pairs:
            f.write(f"{u},{m},\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        df = sinks.read_template_csv(spark, path)
        got = sorted((r["line_no"], r["user_id"], r["merchant_id"], r["prob"]) for r in df.collect())
        assert spark.read.csv(path).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == [(i, u, m, None) for i, (u, m) in enumerate(pairs)]


def test_several_exclusion_files_rank_as_one_list(spark, sf001, scratch):
    listed = {r["user_id"] for r in cohorts.exclusion_ids(tables.excluded_users(spark, sf001)).collect()}
    log = tables.user_log(spark, sf001)
    extra_users = [r["user_id"] for r in log.where(F.col("time_stamp") == "1111").select("user_id").distinct().limit(40).collect()]
    # Two made-up extra list files in the raw format: trailing commas, a header and a blank line.
    a, b = f"{scratch}/extra_a.txt", f"{scratch}/extra_b.txt"
    with open(a, "w") as f:
        f.write("user_id\n" + "".join(f"{u},\r\n" for u in extra_users[:20]))
    with open(b, "w") as f:
        f.write("".join(f" {u} \n" for u in extra_users[20:]) + "\n")
    got = rankings.top_young_sellers_from_list(spark, sf001, extra_files=[a, b]).collect()
    excluded = spark.createDataFrame([(u,) for u in listed | set(extra_users)], "user_id long")
    from salescope.operators import filters, ranking

    want = ranking.rank_excluding(filters.engagement_rows(log), "seller_id", excluded).collect()
    assert normalize(got) == normalize(want)
