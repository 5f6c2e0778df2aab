"""The sale report: rankings, buyers and feature tables in one run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.plans import demographics, features, rankings
from salescope.plans.common import run_dir


def sale_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All lines of the report: ``report``, the subject's ``key_id``, its ``rank`` if it has one, and ``n``.

    The labelled and the scoring feature table are written below ``out_dir`` in the same run.
    """
    build = features.feature_build(spark, data_dir, f"{run_dir(spark, 'sale_report', out_dir)}/features")
    build.train_features()
    build.test_features()
    no_rank = F.lit(None).cast("int")
    parts = [
        ("top_items", rankings.top_items_sale_day(spark, data_dir), "item_id", F.col("rank"), "n"),
        ("top_young_sellers", rankings.top_young_sellers_from_list(spark, data_dir), "seller_id", F.col("rank"), "n"),
        ("gender", demographics.buyers_by_gender(spark, data_dir), "gender", no_rank, "buyers"),
        ("age_range", demographics.buyers_by_age_range(spark, data_dir), "age_range", no_rank, "buyers"),
    ]
    return reduce(DataFrame.unionByName, (
        rows.select(F.lit(name).alias("report"), F.col(key).cast("long").alias("key_id"), rank.alias("rank"), F.col(n).alias("n"))
        for name, rows, key, rank, n in parts
    ))


# The same result stated in SQL for DuckDB over the tables as views; the tests compare the job with it.
SALE_REPORT_SQL = f"""
SELECT 'top_items' AS report, item_id AS key_id, rank, n FROM ({rankings.TOP_ITEMS_SALE_DAY_SQL})
UNION ALL SELECT 'top_young_sellers', seller_id, rank, n FROM ({rankings.TOP_YOUNG_SELLERS_FROM_LIST_SQL})
UNION ALL SELECT 'gender', gender, NULL, buyers FROM ({demographics.BUYERS_BY_GENDER_SQL})
UNION ALL SELECT 'age_range', age_range, NULL, buyers FROM ({demographics.BUYERS_BY_AGE_RANGE_SQL})
"""
