"""Token ids of texts from a rank file, for jobs that store or count them."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from salescope.llm.byte_bpe import SPLIT_PATTERN, read_ranks, vocabulary_path

# The first id after the vocabulary, free for the end of a document.
END_OF_DOCUMENT = 50_256
ID_TYPE = "<u2"
# The split pattern as the tokenizer libraries write it.
PLAIN_SPLIT_PATTERN = SPLIT_PATTERN.replace(r"\p{White_Space}", r"\s").replace(r"\P{White_Space}", r"\S")


@lru_cache(maxsize=2)
def _encoding(vocabulary: tuple[tuple[bytes, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=PLAIN_SPLIT_PATTERN, mergeable_ranks=dict(vocabulary), special_tokens={})


def short_token_ids(spark: SparkSession, text: str | Column, vocabulary: str | None = None) -> Column:
    """Token ids as bytes of little-endian 16-bit integers; a null text has none."""
    ranks = read_ranks(vocabulary or vocabulary_path())
    if max(ranks.values()) >= END_OF_DOCUMENT:
        raise ValueError("the vocabulary leaves no 16-bit id for the end of a document")
    shared = spark.sparkContext.broadcast(tuple(ranks.items()))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        encoding = _encoding(shared.value)
        return texts.fillna("").map(lambda text: np.array(encoding.encode_ordinary(text), ID_TYPE).tobytes())

    return encode(text)
