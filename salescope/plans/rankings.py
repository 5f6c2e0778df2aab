"""Sale-day rankings of items, sellers, categories and brands, and their text files.

Every ranking counts the day's engagement rows (cart, purchase, favourite; repeats
count) per key, orders by count descending then key ascending, keeps the first k
and numbers them 1..k. The published text files hold one line per kept key, best
first, as ``rank:key,<TAB>n`` or ``(key,n)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescope.functions.codes import SALE_DAY
from salescope.operators import cohorts, filters, ranking
from salescope.plans.common import materialize, run_dir
from salescope.sources import sinks, tables
from salescope.sources.log_lines import read_text_lines

TOP_K = 100


def _ranked(spark, data_dir, key, day, k, out_dir, job, text=None, non_click=False):
    log = tables.user_log(spark, data_dir)
    top = ranking.rank_non_click(log, key, day, k) if non_click else ranking.rank_engagement(log, key, day, k)
    folder = run_dir(spark, job, out_dir)
    result = materialize(top, f"{folder}/ranking")
    if text == "ranked":
        sinks.write_ranked_text(result, key, f"{folder}/text")
    elif text == "pairs":
        sinks.write_pair_text(result, key, f"{folder}/text")
    return result


def top_items_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                       out_dir: str | None = None) -> DataFrame:
    """The k items with the most engagement rows of the day, also written as ranked text."""
    return _ranked(spark, data_dir, "item_id", day, k, out_dir, "top_items_sale_day", text="ranked")


def top_sellers_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                         out_dir: str | None = None) -> DataFrame:
    """The k sellers with the most engagement rows of the day from all users."""
    return _ranked(spark, data_dir, "seller_id", day, k, out_dir, "top_sellers_sale_day")


def top_categories_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                            out_dir: str | None = None) -> DataFrame:
    """The k categories with the most engagement rows of the day."""
    return _ranked(spark, data_dir, "cat_id", day, k, out_dir, "top_categories_sale_day")


def top_brands_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                        out_dir: str | None = None) -> DataFrame:
    """The k brands with the most engagement rows of the day (rows without a brand left out)."""
    return _ranked(spark, data_dir, "brand_id", day, k, out_dir, "top_brands_sale_day")


def top_items_non_click(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                        out_dir: str | None = None) -> DataFrame:
    """The k items with the most non-click rows of the day, written as ``(item,n)`` lines."""
    return _ranked(spark, data_dir, "item_id", day, k, out_dir, "top_items_non_click", text="pairs",
                   non_click=True)


def item_engagement_counts(spark: SparkSession, data_dir: str, day: str = SALE_DAY,
                           out_dir: str | None = None) -> DataFrame:
    """Engagement rows of the day for every engaged item (null item included), as a table."""
    log = tables.user_log(spark, data_dir)
    counts = ranking.count_by_key(filters.engagement_rows(log, day), "item_id")
    return materialize(counts, f"{run_dir(spark, 'item_engagement_counts', out_dir)}/counts")


def top_items_per_day(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every stored day text, its k items with the most engagement rows."""
    log = tables.user_log(spark, data_dir)
    rows = filters.not_null(filters.not_null(filters.filter_engagement(log), "time_stamp"), "item_id")
    counts = ranking.count_by_key(rows, ["time_stamp", "item_id"])
    return ranking.top_k_per_group(counts, "time_stamp", "item_id", k)


def top_young_sellers_sale_day(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                               out_dir: str | None = None) -> DataFrame:
    """The k sellers with the most engagement rows from users not known to be over 29.

    Users with any profile row whose age is unknown or not young are excluded;
    users without a profile are kept. Written as ranked text.
    """
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.non_young_users(tables.user_info(spark, data_dir))
    top = ranking.rank_excluding(filters.engagement_rows(log, day), "seller_id", excluded, k)
    folder = run_dir(spark, "top_young_sellers_sale_day", out_dir)
    result = materialize(top, f"{folder}/ranking")
    sinks.write_ranked_text(result, "seller_id", f"{folder}/text")
    return result


def top_young_sellers_from_list(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                                extra_lists: list[DataFrame] | None = None,
                                extra_files: list[str] | None = None,
                                out_dir: str | None = None) -> DataFrame:
    """The seller ranking leaving out the users named in one or more raw exclusion lists.

    The received list table is always used; ``extra_files`` (raw text files, one id
    per line) and ``extra_lists`` (one-column DataFrames) join it as one list.
    """
    log = tables.user_log(spark, data_dir)
    lists = [tables.excluded_users(spark, data_dir)] + list(extra_lists or [])
    if extra_files:
        lists.append(read_text_lines(spark, extra_files))
    excluded = cohorts.exclusion_ids(*lists)
    top = ranking.rank_excluding(filters.engagement_rows(log, day), "seller_id", excluded, k)
    folder = run_dir(spark, "top_young_sellers_from_list", out_dir)
    result = materialize(top, f"{folder}/ranking")
    sinks.write_ranked_text(result, "seller_id", f"{folder}/text")
    return result


def top_young_sellers_non_click(spark: SparkSession, data_dir: str, day: str = SALE_DAY, k: int = TOP_K,
                                out_dir: str | None = None) -> DataFrame:
    """The listed-user seller ranking over every non-click action, written as ``(seller,n)``."""
    log = tables.user_log(spark, data_dir)
    excluded = cohorts.exclusion_ids(tables.excluded_users(spark, data_dir))
    rows = filters.filter_non_click(filters.filter_day(log, day))
    top = ranking.rank_excluding(rows, "seller_id", excluded, k)
    folder = run_dir(spark, "top_young_sellers_non_click", out_dir)
    result = materialize(top, f"{folder}/ranking")
    sinks.write_pair_text(result, "seller_id", f"{folder}/text")
    return result


def ranked_counts_text_roundtrip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publishes the top-items ranking as text and reads the text back into typed rows."""
    folder = run_dir(spark, "ranked_counts_text_roundtrip", out_dir)
    top_items_sale_day(spark, data_dir, out_dir=folder)
    return sinks.read_ranked_text(spark, f"{folder}/text", "item_id")


# Each ranking stated in SQL for DuckDB over the tables as views; the tests compare the jobs with it.

_ENGAGED = "time_stamp = '1111' AND action_type IN (1, 2, 3)"


def _ranking_sql(key: str, where: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INTEGER) AS rank, {key}, n
FROM (SELECT {key}, count(*) AS n FROM user_log WHERE {where} AND {key} IS NOT NULL GROUP BY {key})
QUALIFY rank <= 100
"""


TOP_ITEMS_SALE_DAY_SQL = _ranking_sql("item_id", _ENGAGED)
TOP_SELLERS_SALE_DAY_SQL = _ranking_sql("seller_id", _ENGAGED)
TOP_CATEGORIES_SALE_DAY_SQL = _ranking_sql("cat_id", _ENGAGED)
TOP_BRANDS_SALE_DAY_SQL = _ranking_sql("brand_id", _ENGAGED)
TOP_ITEMS_NON_CLICK_SQL = _ranking_sql("item_id", "time_stamp = '1111' AND action_type <> 0")

ITEM_ENGAGEMENT_COUNTS_SQL = f"SELECT item_id, count(*) AS n FROM user_log WHERE {_ENGAGED} GROUP BY item_id"

TOP_ITEMS_PER_DAY_SQL = """
SELECT time_stamp, CAST(rank AS INTEGER) AS rank, item_id, n FROM (
  SELECT time_stamp, item_id, n,
         row_number() OVER (PARTITION BY time_stamp ORDER BY n DESC, item_id) AS rank
  FROM (SELECT time_stamp, item_id, count(*) AS n FROM user_log
        WHERE action_type IN (1, 2, 3) AND time_stamp IS NOT NULL AND item_id IS NOT NULL
        GROUP BY time_stamp, item_id))
WHERE rank <= 100
"""

NON_YOUNG_USERS_SQL = """
SELECT DISTINCT user_id FROM user_info WHERE age_range IS NULL OR age_range NOT IN (1, 2, 3)
"""

EXCLUSION_IDS_SQL = r"""
SELECT DISTINCT TRY_CAST(v AS BIGINT) AS user_id FROM (
  SELECT regexp_replace(replace(user_id, ',', ''), '^\s+|\s+$', '', 'g') AS v FROM excluded_users)
WHERE regexp_matches(v, '^-?[0-9]+$') AND TRY_CAST(v AS BIGINT) IS NOT NULL
"""

TOP_YOUNG_SELLERS_SALE_DAY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, seller_id) AS INTEGER) AS rank, seller_id, n
FROM (SELECT seller_id, count(*) AS n FROM user_log
      WHERE {_ENGAGED} AND user_id NOT IN ({NON_YOUNG_USERS_SQL})
      GROUP BY seller_id)
QUALIFY rank <= 100
"""

TOP_YOUNG_SELLERS_FROM_LIST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, seller_id) AS INTEGER) AS rank, seller_id, n
FROM (SELECT seller_id, count(*) AS n FROM user_log
      WHERE {_ENGAGED} AND user_id NOT IN ({EXCLUSION_IDS_SQL})
      GROUP BY seller_id)
QUALIFY rank <= 100
"""

TOP_YOUNG_SELLERS_NON_CLICK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, seller_id) AS INTEGER) AS rank, seller_id, n
FROM (SELECT seller_id, count(*) AS n FROM user_log
      WHERE time_stamp = '1111' AND action_type <> 0 AND user_id NOT IN ({EXCLUSION_IDS_SQL})
      GROUP BY seller_id)
QUALIFY rank <= 100
"""

RANKED_COUNTS_TEXT_ROUNDTRIP_SQL = TOP_ITEMS_SALE_DAY_SQL

STREAMED_ITEM_ENGAGEMENT_SQL = ITEM_ENGAGEMENT_COUNTS_SQL + " HAVING item_id IS NOT NULL"
