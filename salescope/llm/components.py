"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round moves every node onto its smallest neighbour and keeps only the links
    between different nodes, so stars and copies vanish in the first round and the link
    table shrinks until none is left. Rounds are written to the shared folder; repeated
    links and links of a node to itself change nothing.
    """
    def between(table: DataFrame) -> DataFrame:
        a, b = F.least("a", "b"), F.greatest("a", "b")
        return table.where("a <> b").select(a.alias("a"), b.alias("b")).distinct()

    edges = saved(between(links), "links")
    placed = None
    while edges.take(1):
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("near")).unionAll(edges.select("b", "a"))
        moves = saved(both.groupBy("node").agg(F.least("node", F.min("near")).alias("to")), "moves")
        if placed is None:
            placed = moves.select("node", F.col("to").alias("component"))
        else:
            onward = moves.select(F.col("node").alias("component"), "to")
            placed = placed.join(onward, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            placed = saved(placed, "placed")
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = saved(between(edges), "links")
    return placed if placed is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
