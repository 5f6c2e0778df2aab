"""A Merkle tree over a table: one digest for all rows, and a witness that proves each row.

Rows become leaves, in order, of one tree per language; the trees' roots are the leaves of a
last tree. A node is the digest of its two children, or of one where no other is left.

A task appends leaves one by one. Full subtrees of equal size that stand side by side are
joined at once: the leaves of each get the other's root as the next step of their witness. A
task holds one aligned block of a tree. The blocks' roots are appended to the next tables in
the same way until each tree has one root, and the steps above a block are added to its
leaves. So no tree has to fit in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.llm.tables import saved
from salescope.operators.ordering import with_row_index

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 12

# A witness step names the sibling's side and digest; a node without a sibling has an empty step.
LEFT, RIGHT, ALONE = "<", ">", ""


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest(**changed: Column) -> Column:
    """The digest of a row's fields, each with its length in bytes; ``changed`` replaces fields."""
    def written(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(written, FIELDS)), 256)


class OpenTree:
    """Leaves appended in order, with the witness of each as far as its subtree has grown."""

    def __init__(self):
        self.witnesses: list[list[str]] = []
        # Root, first leaf and level of each subtree that waits for its right neighbour.
        self._open: list[tuple[str, int, int]] = []

    def _extend(self, first: int, last: int, step: str) -> None:
        for witness in self.witnesses[first:last]:
            witness.append(step)

    def _join(self, left: tuple[str, int, int], right: tuple[str, int, int]) -> tuple[str, int, int]:
        self._extend(left[1], right[1], RIGHT + right[0])
        self._extend(right[1], len(self.witnesses), LEFT + left[0])
        return _digest(left[0] + right[0]), left[1], left[2] + 1

    def append(self, node: str) -> None:
        new = (node, len(self.witnesses), 0)
        self.witnesses.append([])
        while self._open and self._open[-1][2] == new[2]:
            new = self._join(self._open.pop(), new)
        self._open.append(new)

    def close(self, levels: int | None = None) -> str:
        """The root, ``levels`` above the leaves, or where one node is left if that is None."""
        root, first, level = self._open.pop()
        while self._open or (levels is not None and level < levels):
            if self._open and self._open[-1][2] == level:
                root, first, level = self._join(self._open.pop(), (root, first, level))
            else:
                self._extend(first, len(self.witnesses), ALONE)
                root, level = _digest(root), level + 1
        return root


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Appends sorted nodes block by block and adds each block's ``root`` and every node's ``steps``."""
    def closed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        tree = OpenTree()
        for node in block.column("node").to_pylist():
            tree.append(node)
        root = tree.close(block.column("levels")[0].as_py())
        steps = pa.array(tree.witnesses, pa.list_(pa.string()))
        return pa.RecordBatch.from_arrays(
            [*block.columns, steps, pa.array([root] * len(block))], names=[*block.schema.names, "steps", "root"]
        )

    parts, current = [], None
    for batch in batches:
        start = 0
        for at, key in enumerate(zip(batch.column("tree").to_pylist(), batch.column("block").to_pylist())):
            if key != current:
                if at > start:
                    parts.append(batch.slice(start, at - start))
                if parts:
                    yield closed(parts)
                parts, current, start = [], key, at
        if start < len(batch):
            parts.append(batch.slice(start))
    if parts:
        yield closed(parts)


def _rooted(nodes: DataFrame, block_levels: int) -> DataFrame:
    """``nodes(tree, place, size, node, row)`` with all ``steps`` up to the ``root`` of their tree.

    Places run from 0 to ``size - 1`` in every tree.
    """
    full = 1 << block_levels
    # Where the tree goes on above the block, the block's root stands at the block's full height.
    levels = F.when(F.col("size") > full, F.lit(block_levels))
    dealt = nodes.select("*", F.floor(F.col("place") / full).alias("block"), levels.alias("levels"))
    dealt = dealt.repartition("tree", "block").sortWithinPartitions("tree", "place")
    schema = T.StructType([*dealt.schema.fields, T.StructField("steps", T.ArrayType(T.StringType())), T.StructField("root", T.StringType())])
    blocks = saved(dealt.mapInArrow(_grow, schema), "tree-blocks").drop("levels")
    if not blocks.where(F.col("size") > full).take(1):
        return blocks.drop("block")
    roots = blocks.where(F.col("place") % full == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / full).alias("size"), F.col("root").alias("node"), F.lit(0).alias("row")
    )
    above = _rooted(roots, block_levels).select("tree", F.col("place").alias("block"), F.col("steps").alias("more"), F.col("root").alias("top"))
    joined = blocks.join(above, ["tree", "block"])
    return joined.select("tree", "place", "size", "node", "row", F.concat("steps", "more").alias("steps"), F.col("top").alias("root"))


def manifest(documents: DataFrame, columns: list[str], block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per row: the named columns as ``row``, its ``leaf`` and ``steps``, its language's ``subroot`` and the ``root``.

    Leaves of a language stand in the order of ``doc_id``; rows that share an id, by their
    digest. Rows without a language have a tree of their own, the first one. Null fields and
    empty ones have different digests. An empty table has no rows and no root.
    """
    lang = F.col("lang").cast("string")
    # The sign keeps a missing language apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("="), lang), F.lit(""))
    leaves = saved(documents.select(F.struct(*columns).alias("row"), F.struct(tree.alias("tree"), "doc_id", leaf_digest().alias("node")).alias("at")), "leaves")
    placed = with_row_index(leaves, "at", "place").select("row", "at.tree", "at.node", "place")
    trees = saved(placed.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("size")), "trees")
    nodes = placed.join(trees, "tree").select("tree", (F.col("place") - F.col("first")).alias("place"), "size", "node", "row")
    rows = _rooted(nodes, block_levels)

    subroots = with_row_index(rows.where("place = 0").select("tree", "root"), "tree", "place")
    top = subroots.select(F.lit("").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("size"), F.col("root").alias("node"), F.col("tree").alias("row"))
    upper = _rooted(top, block_levels).select(F.col("row").alias("tree"), F.col("steps").alias("more"), F.col("root").alias("top"))
    return rows.join(saved(upper, "top-tree"), "tree").select(
        "row", F.col("node").alias("leaf"), F.concat("steps", "more").alias("steps"), F.col("root").alias("subroot"), F.col("top").alias("root")
    )


def folded_root(leaf: str | Column, steps: str | Column) -> Column:
    """The root that a leaf and its witness lead to; any other leaf leads elsewhere."""
    def up(node: Column, step: Column) -> Column:
        sibling = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith(LEFT), F.concat(sibling, node)).otherwise(F.concat(node, sibling)), 256)

    return F.aggregate(steps, leaf if isinstance(leaf, Column) else F.col(leaf), up)


def siblings(steps: str | Column) -> Column:
    """The digests of a witness one after the other, from the leaf to the root."""
    return F.array_join(F.transform(steps, lambda step: F.substring(step, 2, 64)), "")
