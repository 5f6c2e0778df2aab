"""Merchants that a user has not bought from yet, ranked by where similar users go.

A merchant a user has acted at speaks for itself and for the merchants that most of its
users also visit, each with the share of users they have in common.

Shared users are counted in square tables of two blocks of merchants, each filled by one
task, so what is shuffled grows with the visits and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators.ordering import with_row_index
from salescope.operators.ranking import top_k_per_group

# How many others each merchant speaks for.
NEIGHBOURS = 50
# The side of a table of shared users: 64 MB of counts.
BLOCK_MERCHANTS = 4096
# At least so many blocks, as each two of them are one task's work.
BLOCKS = 6
# Pairs of visits counted at once, apart from those of one very busy user.
PAIRS_AT_ONCE = 1 << 21
# Users scored at once.
SCORED_USERS = 256


def visited_merchants(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """The merchants each user acted at before ``day``; ``bought`` tells whether they made a purchase there."""
    full = codes.full_day()
    earlier = log.where(full.rlike(r"^[0-9]{4}\z") & (full >= "0101") & (full < day))
    purchase = F.coalesce(codes.is_action(codes.PURCHASE), F.lit(False))
    return earlier.groupBy("user_id", F.col("seller_id").alias("merchant_id")).agg(F.bool_or(purchase).alias("bought"))


def _visits_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The batch's visits as the places of their users in the batch, and the visits themselves."""
    visits = batch.column("visits")
    return np.repeat(np.arange(len(visits)), visits.value_lengths().to_numpy()), visits.flatten().to_numpy()


def _in_blocks(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """For each two blocks, the merchants that the users of a batch visited in both: visits per user, then merchants."""
    for batch in batches:
        user, visit = _visits_of(batch)
        merchant = visit // 2
        parts = []
        for block in range(blocks):
            own = merchant % blocks == block
            parts.append((np.bincount(user[own], minlength=len(batch)).astype("<u2"), (merchant[own] // blocks).astype("<u2")))
        held = [block for block in range(blocks) if len(parts[block][1])]
        rows = [(a, b, *(part.tobytes() for part in (*parts[a], *parts[b]))) for a in held for b in held if a <= b]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["a", "b", "users_a", "in_a", "users_b", "in_b"])


def _count_shared(counts: np.ndarray, users_a: np.ndarray, in_a: np.ndarray, users_b: np.ndarray, in_b: np.ndarray) -> None:
    """Adds every user's pairs of a merchant in one block and a merchant in the other."""
    partners = np.repeat(users_b, users_a)
    first = np.repeat(np.cumsum(users_b) - users_b, users_a)
    ends = np.cumsum(partners)
    place = np.arange(ends[-1]) + np.repeat(first - ends + partners, partners)
    np.add.at(counts.reshape(-1), np.repeat(in_a.astype(np.int64) * counts.shape[1], partners) + in_b[place], 1)


def _closest(counts: np.ndarray, own: int, other: int, blocks: int, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` merchants of block ``other`` that share most users with each one of block ``own``, ties by number."""
    for start in range(0, len(counts), 256):
        rows = counts[start:start + 256]
        best = np.argsort(-rows, axis=1, kind="stable")[:, :k]
        both = np.take_along_axis(rows, best, axis=1)
        row, column = np.nonzero(both)
        merchant, near = (row + start) * blocks + own, best[row, column] * blocks + other
        yield pa.RecordBatch.from_arrays([pa.array(merchant, pa.int32()), pa.array(near, pa.int32()), pa.array(both[row, column], pa.int32())], ["merchant", "near", "both"])


def _links_of_blocks(batches: Iterator[pa.RecordBatch], blocks: int, size: int, k: int) -> Iterator[pa.RecordBatch]:
    """Counts the shared users of each two blocks, whose rows follow one another, and keeps the closest merchants."""
    def closest(a: int, b: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        if a == b:
            np.fill_diagonal(counts, 0)
        else:
            yield from _closest(counts.T, b, a, blocks, k)
        yield from _closest(counts, a, b, blocks, k)

    current, counts = None, None
    for batch in batches:
        for row in batch.to_pylist():
            if (row["a"], row["b"]) != current:
                if current:
                    yield from closest(*current, counts)
                current, counts = (row["a"], row["b"]), np.zeros((size, size), np.int32)
            users_a, in_a, users_b, in_b = (np.frombuffer(row[name], "<u2") for name in ("users_a", "in_a", "users_b", "in_b"))
            partners = users_a.astype(np.int64) * users_b
            if not partners.any():
                continue
            # Users are taken in runs with a bounded number of pairs.
            cuts = np.flatnonzero(np.diff(np.cumsum(partners) // PAIRS_AT_ONCE)) + 1
            ends_a, ends_b = np.cumsum(users_a, dtype=np.int64), np.cumsum(users_b, dtype=np.int64)
            for low, high in zip([0, *cuts], [*cuts, len(users_a)]):
                part_a, part_b = (slice(ends[low - 1] if low else 0, ends[high - 1]) for ends in (ends_a, ends_b))
                if partners[low:high].any():
                    _count_shared(counts, users_a[low:high].astype(np.int64), in_a[part_a], users_b[low:high].astype(np.int64), in_b[part_b])
    if current:
        yield from closest(*current, counts)


def _visits_by_user(visits: DataFrame, numbers: DataFrame) -> DataFrame:
    """One row per user with all ``visits``: twice the merchant's number, plus 1 where the user bought."""
    visit = (F.col("number") * 2 + F.col("bought").cast("int")).cast("int").alias("visit")
    named = visits.join(numbers.select("merchant_id", "number"), "merchant_id").select("user_id", visit)
    return named.repartition("user_id").groupBy("user_id").agg(F.collect_list("visit").alias("visits"))


def merchant_links(by_user: DataFrame, merchants: int, neighbours: int = NEIGHBOURS) -> DataFrame:
    """For each merchant the ``neighbours`` others that most of its users visit too, as numbers, with the users ``both`` have."""
    blocks = max(BLOCKS, -(-merchants // BLOCK_MERCHANTS))
    size = -(-merchants // blocks)
    dealt = by_user.select("visits").mapInArrow(lambda batches: _in_blocks(batches, blocks), "a long, b long, users_a binary, in_a binary, users_b binary, in_b binary")
    together = dealt.repartition(blocks * (blocks + 1) // 2, "a", "b").sortWithinPartitions("a", "b")
    links = together.mapInArrow(lambda batches: _links_of_blocks(batches, blocks, size, neighbours), "merchant int, near int, both int")
    return top_k_per_group(links, "merchant", "near", neighbours, "both")


def _scored(batch: pa.RecordBatch, ids: np.ndarray, near: np.ndarray, share: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` merchants of each user of the batch."""
    user, visit = _visits_of(batch)
    merchant = visit // 2
    spoken = share[merchant] > 0
    keys = np.concatenate([user << 32 | merchant, np.repeat(user, spoken.sum(axis=1)) << 32 | near[merchant][spoken]])
    shares = np.concatenate([np.ones(len(merchant)), share[merchant][spoken]])
    bought = np.concatenate([visit % 2 == 1, np.zeros(len(keys) - len(visit), bool)])
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    # Rounded, as the order in which shares are added up differs between runs.
    scores = np.round(np.add.reduceat(shares[order], starts), 9)
    open_ones = ~np.logical_or.reduceat(bought[order], starts)
    keys, scores = keys[starts][open_ones], scores[open_ones]
    best = np.lexsort((keys, -scores, keys >> 32))
    owner = keys[best] >> 32
    rank = np.arange(len(owner)) - np.searchsorted(owner, owner) + 1
    kept = rank <= k
    best, owner, rank = best[kept], owner[kept], rank[kept]
    columns = [batch.column("user_id").take(pa.array(owner)), pa.array(rank, pa.int32()), pa.array(ids[keys[best] & 0xFFFFFFFF]), pa.array(scores[best])]
    return pa.RecordBatch.from_arrays(columns, ["user_id", "rank", "merchant_id", "score"])


def similar_merchants(visits: DataFrame, k: int = 10, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Up to ``k`` merchants per user that their visited ones speak for, leaving out those they bought from.

    Every task gets the ``neighbours`` of all merchants, 12 bytes each, whatever the number of users.
    """
    numbers = with_row_index(visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("users")), "merchant_id", "number")
    merchants = numbers.orderBy("number").toArrow()
    ids, users = (merchants.column(name).to_numpy() for name in ("merchant_id", "users"))
    by_user = _visits_by_user(visits, numbers)
    links = merchant_links(by_user, len(ids), neighbours).select("merchant", "rank", "near", "both").toArrow()
    merchant, rank, other, both = (links.column(name).to_numpy() for name in links.column_names)
    near, share = np.zeros((len(ids), neighbours), np.int32), np.zeros((len(ids), neighbours))
    near[merchant, rank - 1], share[merchant, rank - 1] = other, both / users[merchant]
    known = visits.sparkSession.sparkContext.broadcast((ids, near, share))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SCORED_USERS):
                yield _scored(batch.slice(start, SCORED_USERS), *known.value, k)

    return by_user.mapInArrow(score, "user_id long, rank int, merchant_id long, score double")


def filled_up(listed: DataFrame, visits: DataFrame, k: int = 10) -> DataFrame:
    """``listed`` with every shorter list filled up to ``k`` by the most visited merchants of all.

    Their scores are 0 and below. A user gets fewer than ``k`` only where no other merchant is left.
    """
    sizes = listed.groupBy("user_id").agg(F.count(F.lit(1)).alias("listed"))
    users = visits.groupBy("user_id").agg(F.count_if("bought").alias("bought"))
    short = users.join(sizes, "user_id", "left").where(F.coalesce("listed", F.lit(0)) < k)
    popularity = visits.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("users"))
    popular = with_row_index(popularity.select("merchant_id", F.struct(-F.col("users"), "merchant_id").alias("order")), "order", "place")
    # Of the first k + bought places, at most those bought from and those listed already are taken.
    places = short.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bought") + (k - 1))).alias("place"))
    offered = places.join(popular, "place").select("user_id", "merchant_id", (-F.col("place")).cast("double").alias("score"))
    taken = listed.select("user_id", "merchant_id").unionByName(visits.where("bought").select("user_id", "merchant_id"))
    more = offered.join(taken, ["user_id", "merchant_id"], "left_anti")
    return top_k_per_group(listed.select("user_id", "merchant_id", "score").unionByName(more), "user_id", "merchant_id", k, "score")
