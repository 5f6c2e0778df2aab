"""Items that the same users bought.

Every user's items are paired within blocks of a fixed size, each in a group of its own, so
the pairs of one very busy buyer are made and counted by many tasks. Pairs are counted once,
for the smaller id, before they are turned round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions import codes
from salescope.operators.ranking import top_k_per_group

BLOCK_ITEMS = 256


def purchased_items(log: DataFrame) -> DataFrame:
    """The distinct ``(user_id, item_id)`` of all purchases of known items."""
    return log.where(codes.is_action(codes.PURCHASE) & F.col("item_id").isNotNull()).select("user_id", "item_id").distinct()


def shared_buyers(bought: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(item_id, other_item_id, both_buyers)`` with ``item_id`` the smaller, from distinct purchases."""
    busy = bought.groupBy("user_id").agg(F.count(F.lit(1)).alias("items")).where(F.col("items") > block_items)
    blocks = busy.select("user_id", F.ceil(F.col("items") / block_items).alias("blocks"))
    rows = bought.join(blocks, "user_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("item_id"), F.col("blocks")))
    # Each block meets itself and every later one.
    first = rows.select("user_id", F.col("own").alias("block"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("later"), F.col("item_id").alias("a"))
    second = rows.select("user_id", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("block"), F.col("own").alias("later"), F.col("item_id").alias("b"))
    once = (F.col("block") < F.col("later")) | (F.col("a") < F.col("b"))
    pairs = first.join(second, ["user_id", "block", "later"]).where(once)
    return pairs.groupBy(F.least("a", "b").alias("item_id"), F.greatest("a", "b").alias("other_item_id")).agg(F.count(F.lit(1)).alias("both_buyers"))


def bought_together(bought: DataFrame, k: int = 10, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """For every item the ``k`` others that most of its buyers bought too, ties by id."""
    pairs = shared_buyers(bought, block_items)
    # One expression turns each counted pair round, so that the pairs are made only once.
    both = F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))
    top = top_k_per_group(pairs.select("both_buyers", F.inline(both)), "item_id", "other_item_id", k, "both_buyers")
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers"))
    return top.join(buyers, "item_id").select("item_id", "rank", "other_item_id", "both_buyers", (F.col("both_buyers") / F.col("buyers")).alias("share"))
