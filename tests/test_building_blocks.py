"""Small building blocks: field splitting, strict casts, segments, previews, line styles."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F
from salescope.operators import demographics, ranking
from salescope.sources import sinks


def test_segment_count_drops_empty_segments(spark):
    df = spark.createDataFrame([(1,), (2,), (3,)], "x int")
    assert [r["n"] for r in demographics.segment_count(df, F.col("x") > 1).collect()] == [2]
    assert demographics.segment_count(df, F.col("x") > 5).count() == 0


def test_preview_and_rank_rows(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(40)], "key long, n long")
    assert [r["key"] for r in ranking.preview(df, "key", 3).collect()] == [0, 1, 2]
    ranked = ranking.rank_rows(ranking.preview(df, [F.desc("n"), "key"], 4), "key")
    assert [tuple(r) for r in ranked.orderBy("rank").collect()] == [(1, 3, 3), (2, 7, 3), (3, 11, 3), (4, 15, 3)]


def test_space_separated_pair_lines(spark, scratch):
    top = spark.createDataFrame([(1, 5, 9), (2, 3, 4)], "rank int, item_id long, n long")
    sinks.write_pair_text(top, "item_id", f"{scratch}/out", style="space")
    assert open(glob.glob(f"{scratch}/out/part-*")[0]).read().splitlines() == ["5 9", "3 4"]


def test_untyped_csv_reads_strings(spark, scratch):
    df = spark.createDataFrame([(1, None)], "a long, b string")
    sinks.write_csv(df, f"{scratch}/csv", single_file=True)
    row = sinks.read_csv(spark, f"{scratch}/csv").first()
    assert (row["a"], row["b"]) == ("1", None)


def test_inferred_csv_reads_types(spark, scratch):
    path = f"{scratch}/small.csv"
    with open(path, "w") as f:
        f.write("a,b,c\n1,2.5,x\n3,,y\n")
    df = sinks.read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(1, 2.5, "x"), (3, None, "y")]


def test_projection_renaming_and_global_sort(spark):
    from salescope.operators import filters

    df = spark.createDataFrame([(1, 7, 3), (2, 8, 3), (3, 9, 5), (4, 9, None)], "user_id long, seller_id long, n long")
    projected = filters.project_columns(df, keep=["seller_id", "n", "user_id"], drop=["user_id"])
    assert projected.columns == ["seller_id", "n"]
    renamed = filters.rename_columns(df, {"seller_id": "merchant_id", "n": "logs"})
    assert renamed.columns == ["user_id", "merchant_id", "logs"]
    ordered = [r["user_id"] for r in ranking.sort_by_count(df.where(F.col("n").isNotNull()), "user_id").collect()]
    assert ordered == [3, 1, 2]


def test_shape_label_counts_and_means(spark):
    from salescope.operators import profiling

    df = spark.createDataFrame(
        [(1, 7, 1, 2, 0), (2, 7, 0, None, 1), (3, 8, 0, 4, None), (3, 8, 0, 4, None)],
        "user_id long, merchant_id long, label int, age_range int, gender int",
    )
    shape = profiling.table_shape(df, "t", 13).first()
    assert (shape["table_name"], shape["n_rows"], shape["n_cols"]) == ("t", 4, 13)
    counts = {r["label"]: (r["n"], r["share"]) for r in profiling.label_counts(df).collect()}
    assert counts == {0: (3, 0.75), 1: (1, 0.25)}
    means = {r["label"]: (r["n"], r["mean_age_range"], r["mean_gender"])
             for r in profiling.label_means(df, ["age_range", "gender"]).collect()}
    assert means == {0: (3, 4.0, 1.0), 1: (1, 2.0, 0.0)}
