"""Dense row positions match a brute-force sort, however the rows are partitioned."""

from __future__ import annotations

import random

from salescope.operators.ordering import with_row_index


def test_row_index_matches_sorted_positions(spark):
    keys = list(range(0, 30_000, 3))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, k * 2) for k in keys], "line_no long, v long").repartition(9)
    got = {r["line_no"]: r["row_id"] for r in with_row_index(df, "line_no").collect()}
    assert got == {k: i for i, k in enumerate(sorted(keys))}


def test_row_index_of_single_and_empty_inputs(spark):
    one = spark.createDataFrame([(5, 1)], "line_no long, v long")
    assert [r["row_id"] for r in with_row_index(one, "line_no").collect()] == [0]
    empty = spark.createDataFrame([], "line_no long, v long")
    assert with_row_index(empty, "line_no").count() == 0
