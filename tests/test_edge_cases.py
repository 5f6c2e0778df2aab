"""Hand-checked results on the small edge-case tables."""

from __future__ import annotations

import pytest

from salescope.plans import cohorts, demographics, features, quality, rankings
from tests.edge import write_edge_tables


@pytest.fixture(scope="module")
def edge_dir(spark):
    import tempfile

    return write_edge_tables(spark, tempfile.mkdtemp(prefix="salescope-edge-"))


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_items_counts_repeats_and_breaks_ties_by_id(spark, edge_dir):
    got = rows(rankings.top_items_sale_day(spark, edge_dir), "rank", "item_id", "n")
    assert got == [(1, 10, 3), (2, 9, 2), (3, 20, 2), (4, 30, 1), (5, 31, 1)]


def test_non_click_ranking_keeps_unknown_action_codes(spark, edge_dir):
    got = rows(rankings.top_items_non_click(spark, edge_dir), "rank", "item_id", "n")
    assert got == [(1, 10, 3), (2, 9, 2), (3, 20, 2), (4, 30, 1), (5, 31, 1), (6, 40, 1)]


def test_non_young_users_include_unknown_ages(spark, edge_dir):
    assert rows(cohorts.non_young_users(spark, edge_dir), "user_id") == [(2,), (3,), (5,), (6,), (9,)]


def test_exclusion_list_cleaning(spark, edge_dir):
    assert rows(cohorts.load_exclusion_list(spark, edge_dir), "user_id") == [(2,), (3,), (5,), (6,), (9,)]


def test_young_seller_ranking_keeps_users_without_profile(spark, edge_dir):
    want = [(1, 7, 2), (2, 8, 1), (3, 9, 1)]
    assert rows(rankings.top_young_sellers_sale_day(spark, edge_dir), "rank", "seller_id", "n") == want
    assert rows(rankings.top_young_sellers_from_list(spark, edge_dir), "rank", "seller_id", "n") == want


def test_buyers_and_non_buyers(spark, edge_dir):
    assert rows(demographics.sale_day_buyers(spark, edge_dir), "user_id") == [(1,), (2,), (3,), (5,), (6,), (8,)]
    assert rows(demographics.sale_day_non_buyers(spark, edge_dir), "user_id") == [(4,), (9,)]


def test_buyers_by_gender_counts_each_buyer_once(spark, edge_dir):
    got = rows(demographics.buyers_by_gender(spark, edge_dir), "gender", "buyers", "share")
    assert [(g, b) for g, b, _ in got] == [(0, 2), (1, 1)]
    assert [round(s, 6) for _, _, s in got] == [round(2 / 3, 6), round(1 / 3, 6)]


def test_double_anti_join_admits_users_without_log_rows(spark, edge_dir):
    got = rows(demographics.profiles_without_non_buyers_by_gender(spark, edge_dir), "gender", "users")
    assert got == [(0, 2), (1, 2)]


def test_age_codes_and_bands(spark, edge_dir):
    assert rows(demographics.buyers_by_age_range(spark, edge_dir), "age_range", "buyers") == [
        (2, 1), (4, 1), (7, 1), (8, 1)
    ]
    assert rows(demographics.buyers_by_age_band(spark, edge_dir), "age_band", "buyers") == [(2, 1), (4, 1), (7, 2)]


def test_segment_folders_hold_bare_counts(spark, edge_dir, scratch):
    demographics.buyers_by_age_band(spark, edge_dir, out_dir=scratch)
    import glob
    import os

    folders = sorted(os.path.basename(p) for p in glob.glob(f"{scratch}/segments/age_band=*"))
    assert folders == ["age_band=2", "age_band=4", "age_band=7"]
    texts = "".join(open(f).read() for f in glob.glob(f"{scratch}/segments/age_band=7/part-*"))
    assert texts.strip() == "2"


def test_train_features_follow_null_rules(spark, edge_dir):
    cols = ["user_id", "merchant_id", "label", "age_range", "gender", "logs", "items", "categories",
            "browse", "clicks", "carts", "purchase", "favorite"]
    got = rows(features.train_feature_table(spark, edge_dir), *cols)
    assert got == [
        (1, 7, 1, 2, 0, 4, 3, 2, 2, 1, 0, 2, 1),
        (4, 8, 0, 3, 1, 2, 1, 1, 2, 0, 0, 1, 1),
        (5, 8, 0, 0, 2, 1, 1, 1, 1, 0, 0, 1, 0),
        (7, 7, 0, 1, 1, None, None, None, None, 0, 0, 0, 0),
        (8, 9, 1, None, None, 1, 1, 1, 1, 0, 0, 1, 0),
    ]


def test_log_lines_parse_and_quarantine(spark, edge_dir):
    parsed = rows(quality.parse_log_lines(spark, edge_dir), "user_id", "item_id", "cat_id", "seller_id",
                  "brand_id", "time_stamp", "action_type")
    assert sorted(parsed, key=repr) == sorted([
        (1, 10, 100, 7, 1, "1111", 2),
        (1, 10, 100, 7, 1, "1111", 2),
        (2, 20, 200, 8, None, "1111", None),
        (6, 30, 300, 9, 3, None, 2),
    ], key=repr)
    rejected = sorted((r["value"], r["reason"]) for r in quality.quarantine_log_lines(spark, edge_dir).collect())
    assert rejected == sorted([
        ("3,20,200,8,2,1111", "field_count"),
        ("4,9,200,8,2,1111,3,extra", "field_count"),
        ("n/a,9,200,8,2,1111,3", "missing_key"),
        ("5,9,200,,2,1111,3", "missing_key"),
    ])
