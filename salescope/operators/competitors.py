"""Sales that went to another seller of the same kind of goods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators.ranking import top_k_per_group

_PLACE = ["user_id", "cat_id"]
# The sellers that lost one user in one category are matched in groups of about this many.
BLOCK_SELLERS = 256


def interest_and_sales(log: DataFrame, day: str = codes.SALE_DAY) -> DataFrame:
    """Sellers at which a user showed interest in a category up to ``day``; ``bought`` tells who made a sale on it."""
    full = codes.full_day()
    seen = log.where(F.col("cat_id").isNotNull() & full.rlike(r"^[0-9]{4}\z") & (full >= "0101") & (full <= day))
    sale = codes.is_day(day) & codes.is_action(codes.PURCHASE)
    return seen.groupBy(*_PLACE, "seller_id").agg(F.bool_or(F.coalesce(sale, F.lit(False))).alias("bought"))


def lost_to_competitors(interest: DataFrame, k: int = 10, block_sellers: int = BLOCK_SELLERS) -> DataFrame:
    """Per seller, the ``k`` competitors that most of its interested users bought from instead.

    ``interest`` is the result of :func:`interest_and_sales`. Where one user looked at very many
    sellers, these are dealt over several groups, and the few that made a sale go to each.
    """
    sold = interest.where("bought").select(*_PLACE, F.col("seller_id").alias("competitor_id"))
    lost = interest.where("NOT bought").join(sold.select(*_PLACE), _PLACE, "left_semi").select(*_PLACE, "seller_id")
    busy = lost.groupBy(*_PLACE).agg(F.ceil(F.count(F.lit(1)) / block_sellers).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    dealt = lost.join(busy, _PLACE, "left").withColumn("block", F.pmod(F.xxhash64("seller_id"), blocks)).drop("blocks")
    offered = sold.join(busy, _PLACE, "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks")
    # A user lost to the same competitor in several categories counts once.
    losses = dealt.join(offered, [*_PLACE, "block"]).select("seller_id", "competitor_id", "user_id").distinct()
    counts = losses.groupBy("seller_id", "competitor_id").agg(F.count(F.lit(1)).alias("lost_users"))
    users = lost.select("seller_id", "user_id").distinct().groupBy("seller_id").agg(F.count(F.lit(1)).alias("users"))
    top = top_k_per_group(counts, "seller_id", "competitor_id", k, "lost_users")
    return top.join(users, "seller_id").select("seller_id", "rank", "competitor_id", "lost_users", (F.col("lost_users") / F.col("users")).alias("share"))
