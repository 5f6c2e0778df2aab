"""Recommended merchants against a plain Python version, separate groups and the sales that followed."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from salescope.operators import recommendations
from salescope.plans import customers
from salescope.sources.schemas import USER_LOG
from tests.conftest import duck_for


def recommended(visits, k=10):
    return recommendations.filled_up(recommendations.similar_merchants(visits, k), visits, k)


def expected_lists(visits, k):
    users, sellers = defaultdict(dict), defaultdict(set)
    for user, seller, bought in visits:
        users[user][seller] = bought
        sellers[seller].add(user)
    popular = sorted(sellers, key=lambda s: (-len(sellers[s]), s))
    lists = {}
    for user, own in users.items():
        scores = Counter()
        for seller in own:
            for other, visitors in sellers.items():
                scores[other] += len(visitors & sellers[seller]) / len(sellers[seller])
        near = sorted((-round(score, 9), s) for s, score in scores.items() if score and not own.get(s))[:k]
        rest = [s for s in popular if not own.get(s) and s not in {s for _, s in near}]
        lists[user] = [s for _, s in near] + rest[:k - len(near)]
    return lists


@pytest.mark.parametrize("sellers", [6, 40])
def test_lists_equal_a_plain_version(spark, sellers):
    draw = random.Random(sellers)
    visits = {(user, draw.randrange(sellers)): draw.random() < 0.4 for user in range(50) for _ in range(draw.randrange(1, 5))}
    # One user bought everywhere, one alone at a merchant of their own.
    visits |= {(90, seller): True for seller in range(sellers)} | {(91, 99): True}
    rows = [(*key, bought) for key, bought in visits.items()]
    lists = defaultdict(dict)
    for row in recommended(spark.createDataFrame(rows, "user_id long, merchant_id long, bought boolean"), 5).collect():
        lists[row.user_id][row.rank] = row
    expected = expected_lists(rows, 5)
    assert set(lists) == {user for user, own in expected.items() if own}
    for user, own in lists.items():
        assert sorted(own) == list(range(1, len(own) + 1))
        assert [own[rank].merchant_id for rank in sorted(own)] == expected[user]
        scores = [own[rank].score for rank in sorted(own)]
        assert scores == sorted(scores, reverse=True)


def test_shared_users_are_counted_without_a_row_for_every_pair(monkeypatch):
    draw = random.Random(3)
    users = [sorted(draw.sample(range(40), draw.randrange(0, 30))) for _ in range(60)]
    batch = pa.RecordBatch.from_arrays([pa.array([[2 * merchant + draw.randrange(2) for merchant in own] for own in users], pa.list_(pa.int32()))], ["visits"])
    monkeypatch.setattr(recommendations, "PAIRS_AT_ONCE", 7)
    for blocks in (1, 3):
        dealt = list(recommendations._in_blocks(iter([batch]), blocks))
        assert sum(map(len, dealt)) == blocks * (blocks + 1) // 2
        links = recommendations._links_of_blocks(iter(dealt), blocks, -(-40 // blocks), 40)
        counted = {(row["merchant"], row["near"]): row["both"] for part in links for row in part.to_pylist()}
        assert counted == Counter((a, b) for own in users for a in own for b in own if a != b)


def test_only_earlier_days_count(spark):
    days = {1: "1110", 2: "511", 3: "1111", 4: None, 5: "1112", 6: "0100", 7: "11a0", 8: ""}
    log = spark.createDataFrame([(1, 1, 1, seller, None, day, None if seller == 1 else 2) for seller, day in days.items()], USER_LOG)
    assert {tuple(row) for row in recommendations.visited_merchants(log).collect()} == {(1, 1, False), (1, 2, True)}
    assert recommended(recommendations.visited_merchants(log.limit(0))).collect() == []


def test_separate_groups_get_their_own_merchants(spark):
    draw = random.Random(8)
    visits = {(user, user % 2 * 1000 + int(60 * draw.random() ** 2)): draw.random() < 0.3 for user in range(400) for _ in range(3)}
    rows = recommended(spark.createDataFrame([(*key, bought) for key, bought in visits.items()], "user_id long, merchant_id long, bought boolean")).collect()
    assert len(rows) == 4000
    assert sum((row.merchant_id >= 1000) == row.user_id % 2 for row in rows) > 0.95 * len(rows)


def test_lists_foresee_sales(spark, sf001):
    lists = {(row.user_id, row.merchant_id) for row in customers.merchant_recommendations(spark, sf001).collect()}
    con = duck_for(sf001)
    sold = set(con.sql("SELECT user_id, seller_id FROM user_log WHERE time_stamp = '1111' AND action_type = 2").fetchall())
    earlier = con.sql("SELECT user_id, seller_id, action_type FROM user_log WHERE lpad(time_stamp, 4, '0') < '1111'").fetchall()
    users, sellers = {row[0] for row in earlier}, {row[1] for row in earlier}
    bought = {row[:2] for row in earlier if row[2] == 2}
    new = {pair for pair in sold - bought if pair[0] in users and pair[1] in sellers}
    assert not lists & bought and len(lists) == 10 * len(users)
    assert len(new & lists) / len(new) > 5 * 10 / len(sellers)
