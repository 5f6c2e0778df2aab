"""Text line formats of the published rankings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_line(rank: str = "rank", key: str = "key", n: str = "n") -> Column:
    """``rank:key,<TAB>n``, the line format of the ranking text files."""
    return F.format_string("%d:%d,\t%d", F.col(rank), F.col(key), F.col(n))


def pair_line(key: str = "key", n: str = "n") -> Column:
    """``(key,n)``, the tuple format of the in-memory ranking variants."""
    return F.format_string("(%d,%d)", F.col(key), F.col(n))
