"""Dense 0-based row positions in a given order, without a single-partition window.

The rows are range-partitioned and sorted by the order column, then checkpointed to
the reliable checkpoint folder so the partitioning stays fixed. Each partition's row
count is gathered (one small row per partition), turned into starting offsets, and
every row's position is its partition's offset plus its index within the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.sources.workspace import checkpoint_root


def with_row_index(df: DataFrame, order: str, name: str = "row_id") -> DataFrame:
    """Adds ``name``: the row's 0-based position when rows are sorted by ``order``.

    Ties in ``order`` get distinct consecutive positions in an unspecified order.
    ``order`` should be (nearly) unique, like a line number: rows sharing one value
    fall into one range partition.
    """
    checkpoint_root(df.sparkSession)
    n_parts = max(df.rdd.getNumPartitions(), 1)
    sorted_df = df.repartitionByRange(n_parts, F.col(order)).sortWithinPartitions(order)
    fixed = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    # monotonically_increasing_id = partition index << 33 | index within the partition.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_start"),
    ).fillna(0, subset=["_start"])
    # One row per partition: a size bound that does not grow with the data.
    return (
        fixed.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, F.col("_start") + local)
        .drop("_pid", "_mid", "_start")
    )


def with_read_position(df: DataFrame, name: str = "line_no") -> DataFrame:
    """Adds ``name``: each row's 0-based position in the order it was read.

    For a single file Spark reads its splits in file order, so the positions are
    the file's line order (header excluded).
    """
    tagged = df.withColumn("_read", F.monotonically_increasing_id())
    return with_row_index(tagged, "_read", name=name).drop("_read")


BLOCK_ROWS = 4096


def with_running_totals(df: DataFrame, group: str, order: list[Column], value: str, rank: str, total: str) -> DataFrame:
    """Numbers each group's rows from 1 as ``rank`` and sums ``value`` up to each row as ``total``.

    No task holds a whole group: rows are summed in blocks of the global order, and a
    window over one row per group and block carries the sums on. ``order`` should tell the
    rows of a group apart.
    """
    indexed = with_row_index(df.withColumn("_order", F.struct(F.col(group), *order)), "_order", "_row").drop("_order")
    blocks = indexed.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    keys = [group, "_block"]
    sums = blocks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(
        *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")
    )
    within = Window.partitionBy(*keys).orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    return (
        blocks.withColumn("_count", F.count(F.lit(1)).over(within)).withColumn("_total", F.sum(value).over(within))
        .join(before, keys)
        .select(*df.columns, (F.col("_count") + F.col("_rows_before")).cast("int").alias(rank), (F.col("_total") + F.col("_sum_before")).alias(total))
    )
