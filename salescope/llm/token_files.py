"""Document lengths in flat files of token ids that have no index.

The files hold little-endian 16-bit ids, and an identifier ends every document. Blocks of a
file are searched at the same time; a document that spans blocks starts after the last
separator of any earlier block, which a running scan over the blocks carries forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.files import open_file
from salescope.llm.tables import saved
from salescope.llm.tokens import END_OF_DOCUMENT, ID_TYPE

BLOCK_TOKENS = 1 << 22

_BLOCK_SCHEMA = "path string, block long, ends array<long>, scanned_to long"


def find_separators(files: DataFrame, separator: int = END_OF_DOCUMENT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per block of ``files(path, bytes)``: where in the file its separators are."""
    width = np.dtype(ID_TYPE).itemsize

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                start = block * block_tokens
                with open_file(path) as file:
                    file.seek(start * width)
                    ids = np.frombuffer(file.read(block_tokens * width), ID_TYPE)
                ends = np.flatnonzero(ids == separator) + start
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path]), pa.array([block], pa.int64()), pa.array([ends], pa.list_(pa.int64())), pa.array([start + len(ids)], pa.int64())],
                    names=["path", "block", "ends", "scanned_to"],
                )

    last_block = F.ceil(F.col("bytes") / (width * block_tokens)).cast("long") - 1
    blocks = files.where("bytes > 0").select("path", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("block"))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return blocks.repartition(parts).mapInArrow(scan, _BLOCK_SCHEMA)


def document_lengths(files: DataFrame, separator: int = END_OF_DOCUMENT, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(path, ordinal, start, n_tokens, ended)`` for every document, in file order from 0.

    The separator is not counted. Two separators in a row enclose a document without tokens;
    tokens after the last separator are a document that has not ended. Empty files have none.
    """
    blocks = saved(find_separators(files, separator, block_tokens), "separators")
    # The scan over the blocks of a file carries three numbers for each; their separators stay where they are.
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy("path")
    scan = blocks.select("path", "block", F.try_element_at("ends", F.lit(-1)).alias("last"), F.size("ends").alias("found"), "scanned_to").select(
        "path", "block",
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"),
        F.coalesce(F.sum("found").over(earlier), F.lit(0)).alias("first"),
        F.max("scanned_to").over(everywhere).alias("tokens"),
    )
    blocks = blocks.join(saved(scan, "block-starts"), ["path", "block"])
    last_end = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("before"))
    unfinished = (F.col("scanned_to") == F.col("tokens")) & (last_end < F.col("tokens") - 1)
    ended = F.size("ends")
    ends = F.when(unfinished, F.concat("ends", F.array("tokens"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("before"), "ends")
    return (
        blocks.select("path", "first", ended.alias("found"), starts.alias("starts"), F.posexplode(ends).alias("place", "end"))
        .withColumn("start", F.get("starts", "place") + 1)
        .select("path", (F.col("first") + F.col("place")).alias("ordinal"), "start",
                (F.col("end") - F.col("start")).alias("n_tokens"), (F.col("place") < F.col("found")).alias("ended"))
    )
