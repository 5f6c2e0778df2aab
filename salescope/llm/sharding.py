"""A shuffled, sharded copy of a corpus in two passes.

The first pass scatters the rows by seeded hashes: a row's id alone picks its shard, and
each shard is spread over buckets that fit in memory. The second pass shuffles every bucket
(Fisher-Yates, seeded) and writes it. Buckets follow each other within their shard, so the
shard as a whole is in random order without ever being in one place.

A row goes to the shard whose hash with its id is largest. One more shard therefore takes
rows only into itself, and all other rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.llm.tables import corpus_table, saved

SHARDS = 16
SEED = 17
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = SEED) -> Column:
    """The shard of a key, from 0; rows without a key share one."""
    draws = F.array(*(F.xxhash64(F.lit(seed), key, F.lit(shard)) for shard in range(shards)))
    return (F.array_position(draws, F.array_max(draws)) - 1).cast("int")


def shuffled_shards(documents: DataFrame, shards: int = SHARDS, seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Writes ``documents`` in shuffled order: ``shard``, its place there as ``slot``, and ``row``.

    ``row`` holds all columns unchanged, whatever their names. Slots of a shard run from 0
    without gaps. Repeated rows and null texts are rows like any other.
    """
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 1
    total = documents.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    key = F.col("doc_id")
    spread = F.xxhash64(F.lit(seed + 1), key, F.col("text"))
    scattered = documents.select(
        shard_of(key, shards, seed).alias("shard"),
        F.pmod(spread, F.lit(buckets)).alias("bucket"),
        F.struct(key.alias("key"), spread.alias("spread"), F.struct("*").alias("row")).alias("item"),
    )
    # A task gets about four buckets, however many there are, as it may hold all of them at once.
    parts = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), shards * buckets // 4 + 1)
    # Sorted items and buckets make the seeded shuffle repeatable when a task runs again.
    filled = (
        scattered.repartition(parts, "shard", "bucket")
        .groupBy("shard", "bucket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .sortWithinPartitions("shard", "bucket")
    )
    shuffled = filled.select("shard", "bucket", F.posexplode(F.shuffle("items", seed)).alias("place", "item"))
    written = saved(shuffled.select("shard", "bucket", "place", "item.row"), "shards")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written.groupBy("shard", "bucket").agg(F.count("*").alias("rows"))
    starts = saved(counts.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")), "bucket-starts")
    return written.join(starts, ["shard", "bucket"]).select("shard", (F.col("start") + F.col("place")).alias("slot"), "row")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document of the corpus lies in its shuffled shards, read from what was written."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return shuffled_shards(corpus_table(spark, data_dir, "documents")).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("row.doc_id"), SHARDS + 1).alias("grown_shard"),
    )
