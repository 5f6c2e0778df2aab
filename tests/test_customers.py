"""Segments, baskets, gain curves, target lists and stored pair counts on small made-up rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, groupby
from pathlib import Path

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from salescope.operators import baskets, evaluation, ordering, segments
from salescope.operators.features import pair_activity_stats
from salescope.plans import customers, models
from salescope.sources import tables
from salescope.sources.pair_store import PairStatsStore
from salescope.sources.schemas import USER_LOG
from tests.conftest import normalize


@pytest.mark.parametrize("block_items", [7, 256])
def test_one_busy_buyer_and_many_others(spark, block_items):
    draw = random.Random(4)
    bought = {(0, item) for item in range(300)} | {(user, draw.randrange(60)) for user in range(1, 90) for _ in range(draw.randrange(1, 9))}
    users, both, buyers = defaultdict(set), Counter(), Counter(item for _, item in bought)
    for user, item in bought:
        users[user].add(item)
    for items in users.values():
        both.update(combinations(sorted(items), 2))
    partners = defaultdict(list)
    for (a, b), n in both.items():
        partners[a].append((-n, b))
        partners[b].append((-n, a))
    expected = {(a, rank + 1, b, -n, round(-n / buyers[a], 6)) for a, own in partners.items() for rank, (n, b) in enumerate(sorted(own)[:10])}
    rows = baskets.bought_together(spark.createDataFrame(sorted(bought), "user_id long, item_id long"), 10, block_items).collect()
    assert set(normalize(rows)) == expected and len(rows) == len(expected)
    if block_items == 7:
        # The busy buyer's pairs are dealt out in many groups, none larger than about two blocks.
        assert baskets.shared_buyers(spark.createDataFrame(sorted(bought), "user_id long, item_id long"), 7).count() == len(both)


def position_check(rows, least_share=0.98):
    """The share of users nearest to their own centre, and the squared distances left of those to the mean."""
    logs = [[math.log1p(r[m]) for m in segments.MEASURES] for r in rows]
    means = [sum(c) / len(rows) for c in zip(*logs)]
    spreads = [math.sqrt(sum((v - m) ** 2 for v in c) / len(rows)) for c, m in zip(zip(*logs), means)]
    places = [[(v - m) / s if s > 1e-9 else 0 for v, m, s in zip(row, means, spreads)] for row in logs]
    members = defaultdict(list)
    for row, place in zip(rows, places):
        members[row.segment].append(place)
    centres = {k: [sum(c) / len(own) for c in zip(*own)] for k, own in members.items()}
    far = {k: [math.dist(p, centres[k]) for p in places] for k in centres}
    near = sum(far[r.segment][i] <= min(d[i] for d in far.values()) + 1e-9 for i, r in enumerate(rows))
    left = sum(far[r.segment][i] ** 2 for i, r in enumerate(rows)) / max(sum(v * v for p in places for v in p), 1e-9)
    assert near >= least_share * len(rows)
    assert len({tuple(r[m] for m in segments.MEASURES): r.segment for r in rows}) == len({(*(r[m] for m in segments.MEASURES), r.segment) for r in rows})
    return len(members), left


def test_users_are_nearest_to_their_own_segment(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        rows = customers.user_segments(spark, folder).collect()
        count, left = position_check(rows)
        log = tables.user_log(spark, folder)
        assert len(rows) == log.select("user_id").distinct().count() and sum(r.logs for r in rows) == log.count()
        assert count == 5 and left <= 0.2


def test_segments_of_few_and_equal_users(spark):
    schema = "user_id long, logs long, purchases long, merchants long, days long"
    for values, expected in [([1] * 9, 1), ([1, 1, 5, 5], 2), ([1, 2, 4, 8, 16], 5), ([1, 1, 1, 2, 40, 900, 901, 10**6], 5)]:
        users = spark.createDataFrame([(i, v, 0, v % 7, 1) for i, v in enumerate(values)], schema)
        assert position_check(segments.segmented_users(users).collect(), 0)[0] == expected
    assert segments.segmented_users(users.limit(0)).count() == 0


def scored(spark, rows):
    return spark.createDataFrame(rows, "user_id long, merchant_id long, label int, prob double").repartition(3)


@pytest.mark.parametrize("n", [4, 10, 137])
def test_gain_curve_and_roc_area_with_ties(spark, n):
    draw = random.Random(n)
    rows = [(draw.randrange(50), draw.randrange(9), draw.randrange(2), draw.randrange(12) / 12) for _ in range(n - 2)]
    rows += [(7, 7, 1, 0.5), (7, 7, 1, 0.5)]
    ordered = evaluation.best_first(scored(spark, rows))
    in_order, start, bands, found = sorted(rows, key=lambda r: (-r[3], r[0], r[1])), 0, [], 0
    positives = sum(r[2] for r in rows)
    for band in range(min(n, 10)):
        part = in_order[start : start + n // 10 + (band < n % 10)]
        start, found = start + len(part), found + sum(r[2] for r in part)
        bands.append((band + 1, len(part), sum(r[2] for r in part), part[-1][3], found / positives))
    # Copies of a pair may carry different labels here, so only its position among others is fixed.
    got = [tuple(r) for r in evaluation.gain_curve(ordered).orderBy("band").collect()]
    assert [(g[0], g[1], g[3]) for g in got] == [(b[0], b[1], b[3]) for b in bands] and got[-1][4] == 1
    if len({r[:2] + (r[3],) for r in rows}) == len(rows) - 1:
        assert normalize(got) == normalize(bands)
    wins = [(p[3] > q[3]) + (p[3] == q[3]) / 2 for p in rows if p[2] for q in rows if not q[2]]
    area = evaluation.roc_area(ordered).first()
    assert (area.rows, area.positives) == (n, positives) and (area.area is None if not wins else abs(area.area - sum(wins) / len(wins)) < 1e-9)


def test_gain_curve_without_positives(spark):
    ordered = evaluation.best_first(scored(spark, [(i, 1, 0, 0.1) for i in range(3)]))
    assert [r.captured for r in evaluation.gain_curve(ordered).collect()] == [None] * 3 and evaluation.roc_area(ordered).first().area is None


def test_running_totals_of_a_huge_group(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 10)
    rows = [(1, i, (i * 7 % 50) / 50) for i in range(400)] + [(2, 5, 0.5), (3, 1, 0.25), (3, 2, 0.75)]
    df = spark.createDataFrame(rows, "merchant_id long, user_id long, prob double").repartition(4)
    got = ordering.with_running_totals(df, "merchant_id", [(-F.col("prob")).alias("prob"), F.col("user_id")], "prob", "rank", "total").collect()
    expected = []
    for _, own in groupby(sorted(rows, key=lambda r: (r[0], -r[2], r[1])), key=lambda r: r[0]):
        total = 0.0
        for rank, row in enumerate(own, 1):
            total += row[2]
            expected.append((*row, rank, total))
    assert normalize(got) == normalize(expected)


def test_target_list_holds_every_template_pair_with_its_score(spark, sf0001, scratch):
    rows = models.merchant_target_list(spark, sf0001, scratch).collect()
    scores = {(r.merchant_id, r.user_id): r.prob for r in models.repeat_buyer_scores(spark, sf0001, scratch).collect()}
    assert {(r.merchant_id, r.user_id): r.prob for r in rows} == scores and len(rows) == len(scores)
    for _, own in groupby(sorted(rows, key=lambda r: (r.merchant_id, r["rank"])), key=lambda r: r.merchant_id):
        own = list(own)
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.prob, r.user_id)) and abs(own[-1].expected_returns - sum(r.prob for r in own)) < 1e-9


def test_gain_curve_job_covers_all_validation_rows(spark, sf001, scratch):
    curve = models.repeat_buyer_gain_curve(spark, sf001, scratch).orderBy("band").collect()
    validation = spark.read.parquet(f"{scratch}/validation")
    area = spark.read.option("header", True).csv(f"{scratch}/roc_area").first()
    assert sum(r.pairs for r in curve) == validation.count() == int(area.rows) and curve[-1].captured == 1
    assert max(r.pairs for r in curve) - min(r.pairs for r in curve) <= 1 and 0 <= float(area.area) <= 1


def log_rows(seed: int, n: int) -> list[tuple]:
    draw = random.Random(seed)
    pick = lambda *values: draw.choice(values)
    return [(draw.randrange(6), pick(None, 1, 2, 3, 4), pick(None, 1, 2), draw.randrange(3), 1, pick(None, "", "511", "0511", "1111"), pick(None, 0, 1, 2, 3, 4)) for _ in range(n)]


def test_stored_counts_equal_a_full_rebuild_after_repeats_and_stops(spark, scratch, monkeypatch):
    parts = {name: spark.createDataFrame(log_rows(seed, 60 * seed), USER_LOG) for seed, name in enumerate(("base", "second", "third"), 1)}
    store, seen = PairStatsStore(spark, f"{scratch}/store"), None
    for name, rows in parts.items():
        seen = rows if seen is None else seen.unionByName(rows)
        if name == "second":
            # A run that stops before the counts are written leaves its values behind.
            with monkeypatch.context() as broken, pytest.raises(RuntimeError):
                broken.setattr("salescope.sources.pair_store.added_counts", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
                store.apply(parts["third"], "third")
        assert store.apply(rows, name) and not store.apply(rows, name)
        assert normalize(store.read().collect()) == normalize(pair_activity_stats(seen).select(*store.read().columns).collect())


def test_positions_in_cells_keep_every_user_and_the_mean(spark):
    draw = random.Random(5)
    rows = [(i, draw.randrange(1, 300), draw.randrange(20), draw.randrange(1, 9), draw.randrange(1, 9)) for i in range(3000)]
    users = spark.createDataFrame(rows, "user_id long, logs long, purchases long, merchants long, days long")
    points = segments.positions(users).withColumn("users", F.lit(1.0))
    cells = segments.in_cells(points).select("users", vector_to_array("position").alias("place")).collect()
    assert sum(cell.users for cell in cells) == 3000 > len(cells)
    assert all(abs(sum(cell.users * cell.place[i] for cell in cells)) < 1e-6 for i in range(4))


def test_the_values_of_a_stored_pair_are_one_row(spark, scratch):
    store = PairStatsStore(spark, f"{scratch}/store")
    for number, name in enumerate(("base", "second")):
        rows = spark.createDataFrame(log_rows(number + 5, 80), USER_LOG)
        store.apply(rows, name)
        assert spark.read.parquet(f"{scratch}/store/{number:06d}/{name}/values").count() == rows.select("user_id", "seller_id").distinct().count()


def test_tables_are_read_from_raw_files(spark, scratch):
    tables_dir = Path(scratch)
    (tables_dir / "user_log.csv").write_text(",".join(USER_LOG.names) + '\n1,2,,4,,0511,2\n1,2,,4,,"",\n1,2,,4,,,0\n')
    (tables_dir / "excluded_users.txt").write_text("user_id\n5,\r\n\n7")
    log = [tuple(r) for r in tables.user_log(spark, str(tables_dir)).collect()]
    assert log == [(1, 2, None, 4, None, "0511", 2), (1, 2, None, 4, None, "", None), (1, 2, None, 4, None, None, 0)]
    assert [r.user_id for r in tables.excluded_users(spark, str(tables_dir)).collect()] == ["user_id", "5,\r", "", "7"]
