"""Documents packed into rows of a fixed number of token ids.

Best fit decreasing: the longest pieces are placed first, each into the fullest row that
still has room, found in a segment tree over the free space of the rows. A document longer
than a row is cut into whole rows and a rest, so no token is lost. Rows are written as NumPy
matrices; the index names the documents of each row, the cumulative lengths of its pieces
and the places where positions start again from zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.files import create_file, open_file
from salescope.llm.tables import corpus_table, saved
from salescope.llm.tokens import END_OF_DOCUMENT, ID_TYPE, short_token_ids
from salescope.sources.workspace import new_run_dir

ROW_TOKENS = 2048
# A task packs pieces of about this many tokens at a time, and writes them as one matrix.
ROUND_TOKENS = 8_000_000

_INDEX_SCHEMA = (
    "matrix string, row int, doc_ids array<long>, doc_offsets array<long>, "
    "cumulative_lengths array<int>, position_resets array<int>"
)


class FreeSpace:
    """Rows by free tokens: a segment tree whose nodes count the rows below them."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free: int) -> None:
        self._rows[free].append(row)
        self._change(free, 1)

    def _change(self, free: int, by: int) -> None:
        node = free + self._leaves
        while node:
            self._count[node] += by
            node >>= 1

    def take_fullest(self, length: int) -> tuple[int, int] | None:
        """Removes and returns the row with the least free space of at least ``length``."""
        node = length + self._leaves
        if not self._count[node]:
            # Up to the first right neighbour that holds rows, then down its left side.
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        free = node - self._leaves
        self._change(free, -1)
        return self._rows[free].pop(), free


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers; items no longer than ``capacity``, longest first."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = space.take_fullest(lengths[item])
        row, free = found or (len(rows), capacity)
        if found is None:
            rows.append([])
        rows[row].append(item)
        space.add(row, free - lengths[item])
    return rows


def _write_round(pieces: list[tuple[int | None, int, np.ndarray]], folder: str, capacity: int) -> pa.RecordBatch:
    packed = best_fit([len(ids) for _, _, ids in pieces], capacity)
    matrix = np.full((len(packed), capacity), END_OF_DOCUMENT, ID_TYPE)
    path, out = create_file(folder, ".npy")
    ends_of_rows = []
    for row, items in enumerate(packed):
        ends = np.cumsum([len(pieces[i][2]) for i in items])
        matrix[row, : ends[-1]] = np.concatenate([pieces[i][2] for i in items])
        ends_of_rows.append(ends.tolist())
    with out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(matrix))
        out.write(matrix)
    return pa.RecordBatch.from_pydict(
        {
            "matrix": [path] * len(packed),
            "row": pa.array(range(len(packed)), pa.int32()),
            "doc_ids": pa.array([[pieces[i][0] for i in items] for items in packed], pa.list_(pa.int64())),
            "doc_offsets": pa.array([[pieces[i][1] for i in items] for items in packed], pa.list_(pa.int64())),
            "cumulative_lengths": pa.array(ends_of_rows, pa.list_(pa.int32())),
            "position_resets": pa.array([[0, *ends[:-1]] for ends in ends_of_rows], pa.list_(pa.int32())),
        }
    )


def write_packed(tokens: DataFrame, folder: str, capacity: int = ROW_TOKENS) -> DataFrame:
    """Packs ``tokens(doc_id, ids)`` into matrices under ``folder``; returns the index, one row each.

    ``doc_offsets`` gives where in its document each piece starts. Documents without tokens
    are in no row; repeated and null ids are packed like any other. The rest of a row after
    its last piece holds the end-of-document id.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size = [], 0
        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.frombuffer(data or b"", ID_TYPE)
                for start in range(0, len(ids), capacity):
                    pieces.append((doc_id, start, ids[start : start + capacity]))
                    size += len(pieces[-1][2])
                    if size >= ROUND_TOKENS:
                        yield _write_round(pieces, folder, capacity)
                        pieces, size = [], 0
        if pieces:
            yield _write_round(pieces, folder, capacity)

    return saved(tokens.select(F.col("doc_id").cast("long"), "ids").mapInArrow(pack, _INDEX_SCHEMA), "packed-index")


def read_packed(index: DataFrame) -> DataFrame:
    """The rows of the index with their ``input_ids`` and ``position_ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, positions, open_path, matrix = [], [], None, None
            for path, row, starts in zip(*(batch.column(name).to_pylist() for name in ("matrix", "row", "position_resets"))):
                if path != open_path:
                    with open_file(path) as file:
                        np.lib.format.read_magic(file)
                        shape, _, kind = np.lib.format.read_array_header_1_0(file)
                        matrix, open_path = np.frombuffer(file.read(), kind).reshape(shape), path
                places = np.arange(matrix.shape[1])
                ids.append(matrix[row].astype(np.int32))
                positions.append((places - np.array(starts)[np.searchsorted(starts, places, "right") - 1]).astype(np.int32))
            columns = [*batch.columns, pa.array(ids, pa.list_(pa.int32())), pa.array(positions, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "input_ids", "position_ids"])

    return index.mapInArrow(read, f"{_INDEX_SCHEMA}, input_ids array<int>, position_ids array<int>")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenises and packs every document of the corpus; returns the index of the written rows."""
    documents = corpus_table(spark, data_dir, "documents")
    tokens = documents.select("doc_id", short_token_ids(spark, F.col("text").cast("string")).alias("ids"))
    return write_packed(tokens, new_run_dir(spark, "packed"))
