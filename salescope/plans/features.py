"""The repeat-buyer feature tables, built as resumable stages, and reports on them.

Stages of one build, each written under the build folder and skipped on a rerun
once it has committed:

``profiles``        imputed profile table (CSV with header)
``pair_stats``      history counts of the wanted pairs (Parquet), one log pass
``train_features``  labelled feature table (CSV with header)
``test_features``   scoring feature table (CSV with header)

The feature CSVs are read back with their declared schema, never inferred.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import features, filters, profiling, quality
from salescope.operators.model import feature_array, with_split
from salescope.plans.common import run_dir
from salescope.sources import sinks, tables
from salescope.sources.schemas import ALL_FEATURES, SCORING_FEATURES, TRAIN_FEATURES, USER_INFO
from salescope.sources.workspace import parquet_stage, stage


def _csv_stage(spark: SparkSession, path: str, build, schema) -> DataFrame:
    return stage(spark, path, build, sinks.write_csv, lambda p: sinks.read_csv(spark, p, schema))


class FeatureBuild:
    """One resumable build of the profile, pair-statistics and feature tables."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str, pair_tables: tuple[str, ...] = ("train_pairs", "test_pairs")):
        """``pair_tables`` are the pair tables that the run uses; no other is read."""
        self.spark = spark
        self.pair_tables = pair_tables
        self.data_dir = data_dir
        self.folder = folder.rstrip("/")

    def profiles(self) -> DataFrame:
        """Every profile row with null age set to 0 and null gender set to 2."""
        info = tables.user_info(self.spark, self.data_dir)
        return _csv_stage(self.spark, f"{self.folder}/profiles", lambda: filters.impute_profiles(info), USER_INFO)

    def pair_stats(self) -> DataFrame:
        """History counts of every pair of the run's pair tables."""

        def build() -> DataFrame:
            log = tables.user_log(self.spark, self.data_dir)
            pairs = (tables.read_table(self.spark, self.data_dir, name).select(*features.PAIR_KEYS) for name in self.pair_tables)
            wanted = reduce(DataFrame.unionByName, pairs)
            return features.pair_activity_stats(features.restrict_to_pairs(log, wanted))

        return parquet_stage(self.spark, f"{self.folder}/pair_stats", build)

    def train_features(self) -> DataFrame:
        def build() -> DataFrame:
            pairs = tables.train_pairs(self.spark, self.data_dir).select("user_id", "merchant_id", "label")
            return features.feature_table(pairs, self.profiles().distinct(), self.pair_stats(),
                                          ["user_id", "merchant_id", "label"])

        return _csv_stage(self.spark, f"{self.folder}/train_features", build, TRAIN_FEATURES)

    def test_features(self) -> DataFrame:
        def build() -> DataFrame:
            template = tables.test_pairs(self.spark, self.data_dir).select("line_no", "user_id", "merchant_id")
            return features.feature_table(template, self.profiles().distinct(), self.pair_stats(),
                                          ["line_no", "user_id", "merchant_id"])

        return _csv_stage(self.spark, f"{self.folder}/test_features", build, SCORING_FEATURES)


def feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  pair_tables: tuple[str, ...] = ("train_pairs", "test_pairs")) -> FeatureBuild:
    return FeatureBuild(spark, data_dir, run_dir(spark, "features", out_dir), pair_tables)


def train_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table, as written to its CSV and read back typed."""
    return feature_build(spark, data_dir, out_dir, ("train_pairs",)).train_features()


def scoring_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The scoring feature table, one row per template line and profile, read back typed."""
    return feature_build(spark, data_dir, out_dir, ("test_pairs",)).test_features()


def feature_file_reload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Builds the labelled feature CSV, then reads it back with the declared types."""
    folder = run_dir(spark, "features", out_dir)
    FeatureBuild(spark, data_dir, folder, ("train_pairs",)).train_features()
    return sinks.read_csv(spark, f"{folder}/train_features", TRAIN_FEATURES)


def impute_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profiles with unknown age and gender made explicit, written as CSV with a header."""
    return feature_build(spark, data_dir, out_dir).profiles()


def pair_activity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """History counts for every (user, merchant) pair present in the log."""
    return features.pair_activity_stats(tables.user_log(spark, data_dir))


def pairs_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and template pairs without any log row, whose features are defaults."""
    return features.pairs_without_history(
        tables.train_pairs(spark, data_dir), tables.test_pairs(spark, data_dir), tables.user_log(spark, data_dir)
    )


def staged_feature_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The labelled feature table built in five resumable stages, each persisting a wider table.

    Stage 0 keeps the history rows of the labelled pairs; stage 1 adds the imputed
    profile and ``logs``, stage 2 ``items``, stage 3 ``categories``, stage 4
    ``browse`` (active days) and stage 5 the four action counts. Each stage is
    written as Parquet and skipped when a rerun finds it finished, so a stopped
    build resumes at the first unfinished stage. The result equals the single-pass
    labelled feature table.
    """
    folder = run_dir(spark, "staged_features", out_dir)
    log = tables.user_log(spark, data_dir)
    pairs = tables.train_pairs(spark, data_dir).select("user_id", "merchant_id", "label")
    info = tables.user_info(spark, data_dir)
    keys = features.PAIR_KEYS

    history = parquet_stage(
        spark, f"{folder}/stage0_history",
        lambda: features.restrict_to_pairs(log, pairs)
        .select("user_id", F.col("seller_id").alias("merchant_id"), "item_id", "cat_id", "time_stamp", "action_type"),
    )

    def grouped(*aggs):
        return history.groupBy(*keys).agg(*aggs)

    steps = [
        ("stage1_profile_logs", lambda prev: features.attach_profile(prev, features.profile_rows(info))
            .join(grouped(features.pair_log_count()), keys, "left")),
        ("stage2_items", lambda prev: prev.join(grouped(features.pair_distinct_count("item_id", "items")), keys, "left")),
        ("stage3_categories", lambda prev: prev.join(
            grouped(features.pair_distinct_count("cat_id", "categories")), keys, "left")),
        ("stage4_days", lambda prev: prev.join(
            grouped(features.pair_distinct_count("time_stamp", "browse")), keys, "left")),
        ("stage5_actions", lambda prev: filters.zero_fill(prev.join(grouped(
            features.pair_action_count(0, "clicks"), features.pair_action_count(1, "carts"),
            features.pair_action_count(2, "purchase"), features.pair_action_count(3, "favorite")),
            keys, "left"), ["clicks", "carts", "purchase", "favorite"])),
    ]
    table = pairs
    for name, step in steps:
        table = parquet_stage(spark, f"{folder}/{name}", lambda prev=table, step=step: step(prev))
    return table.select(*[f.name for f in TRAIN_FEATURES.fields])


def feature_vectors(spark: SparkSession, data_dir: str, preset: str = "core") -> DataFrame:
    """The preset's features as one array of doubles per labelled feature row."""
    return feature_array(train_feature_table(spark, data_dir), preset)


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the ten features."""
    return profiling.describe_features(train_feature_table(spark, data_dir), ALL_FEATURES)


def feature_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the labelled ('train') and scoring ('test') feature tables."""
    build = feature_build(spark, data_dir)
    train = build.train_features()
    test = build.test_features()
    return profiling.table_shape(train, "train").unionByName(profiling.table_shape(test, "test"))


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows per label and their share."""
    return profiling.label_counts(tables.train_pairs(spark, data_dir))


def label_feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every feature among repeat buyers and among the others."""
    return profiling.label_means(train_feature_table(spark, data_dir), ALL_FEATURES)


def train_valid_split(spark: SparkSession, data_dir: str, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Each labelled row marked 'train' or 'valid' by a seeded hash of its pair."""
    pairs = tables.train_pairs(spark, data_dir).select("user_id", "merchant_id", "label")
    return with_split(pairs, train_weight, seed)


def label_balance_by_split(spark: SparkSession, data_dir: str, train_weight: float = 0.8, seed: int = 42) -> DataFrame:
    """Rows per (split, label) of the hold-out split."""
    return profiling.label_counts_by(train_valid_split(spark, data_dir, train_weight, seed), "split")


def repeat_rate_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repeat buyers among labelled rows per known gender and age band."""
    return quality.repeat_rate_by_profile(tables.train_pairs(spark, data_dir), tables.user_info(spark, data_dir))


# The same results stated in SQL for DuckDB over the tables as views; the tests compare the jobs with them.


def pair_activity_stats_sql(log: str) -> str:
    return f"""
SELECT user_id, seller_id AS merchant_id, count(*) AS logs,
       count(DISTINCT coalesce(CAST(item_id AS VARCHAR), '<null>')) AS items,
       count(DISTINCT coalesce(CAST(cat_id AS VARCHAR), '<null>')) AS categories,
       count(DISTINCT coalesce(time_stamp, '<null>')) AS browse,
       count(*) FILTER (WHERE action_type = 0) AS clicks,
       count(*) FILTER (WHERE action_type = 1) AS carts,
       count(*) FILTER (WHERE action_type = 2) AS purchase,
       count(*) FILTER (WHERE action_type = 3) AS favorite
FROM {log} GROUP BY user_id, seller_id
"""


PAIR_ACTIVITY_STATS_SQL = pair_activity_stats_sql("user_log")

IMPUTE_PROFILES_SQL = """
SELECT user_id, coalesce(age_range, 0) AS age_range, coalesce(gender, 2) AS gender FROM user_info
"""


def _feature_sql(pairs: str, lead: str) -> str:
    return f"""
WITH stats AS ({PAIR_ACTIVITY_STATS_SQL}),
     profiles AS (SELECT DISTINCT * FROM ({IMPUTE_PROFILES_SQL}))
SELECT {lead}, pr.age_range, pr.gender, s.logs, s.items, s.categories, s.browse,
       coalesce(s.clicks, 0) AS clicks, coalesce(s.carts, 0) AS carts,
       coalesce(s.purchase, 0) AS purchase, coalesce(s.favorite, 0) AS favorite
FROM {pairs} p
LEFT JOIN profiles pr ON p.user_id = pr.user_id
LEFT JOIN stats s ON p.user_id = s.user_id AND p.merchant_id = s.merchant_id
"""


TRAIN_FEATURE_TABLE_SQL = _feature_sql("train_pairs", "p.user_id, p.merchant_id, p.label")
SCORING_FEATURE_TABLE_SQL = _feature_sql("test_pairs", "p.line_no, p.user_id, p.merchant_id")
FEATURE_FILE_RELOAD_SQL = TRAIN_FEATURE_TABLE_SQL
STAGED_FEATURE_BUILD_SQL = TRAIN_FEATURE_TABLE_SQL

PAIRS_WITHOUT_HISTORY_SQL = """
WITH tagged AS (SELECT 'train' AS source, user_id, merchant_id FROM train_pairs
                UNION ALL SELECT 'test', user_id, merchant_id FROM test_pairs)
SELECT source, user_id, merchant_id, count(*) AS rows,
       user_id IN (SELECT user_id FROM user_log) AS has_log_user
FROM tagged t
WHERE NOT EXISTS (SELECT 1 FROM user_log l WHERE l.user_id = t.user_id AND l.seller_id = t.merchant_id)
GROUP BY source, user_id, merchant_id
"""

def _vector_sql(preset_cols):
    defaults = {"age_range": 0, "gender": 2}
    items = ", ".join(f"CAST(coalesce({c}, {defaults.get(c, 0)}) AS DOUBLE)" for c in preset_cols)
    return f"SELECT user_id, merchant_id, label, [{items}] AS features FROM ({TRAIN_FEATURE_TABLE_SQL})"


FEATURE_VECTORS_SQL = _vector_sql(["logs", "items", "categories", "purchase"])

LABEL_BALANCE_SQL = "SELECT label, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM train_pairs GROUP BY label"

FEATURE_TABLE_SHAPE_SQL = f"""
SELECT 'train' AS table_name, (SELECT count(*) FROM ({TRAIN_FEATURE_TABLE_SQL})) AS n_rows, 13 AS n_cols
UNION ALL
SELECT 'test', (SELECT count(*) FROM ({SCORING_FEATURE_TABLE_SQL})), 13
"""

FEATURE_SUMMARY_SQL = "WITH f AS (" + TRAIN_FEATURE_TABLE_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
    f"CAST(min({c}) AS BIGINT) AS min_value, CAST(max({c}) AS BIGINT) AS max_value FROM f"
    for c in ALL_FEATURES
)

LABEL_FEATURE_MEANS_SQL = "WITH f AS (" + TRAIN_FEATURE_TABLE_SQL + ")\nSELECT label, count(*) AS n, " + ", ".join(
    f"avg({c}) AS mean_{c}" for c in ALL_FEATURES
) + " FROM f GROUP BY label"

REPEAT_RATE_BY_PROFILE_SQL = """
WITH combos AS (
  SELECT DISTINCT user_id, gender,
         CASE WHEN age_range BETWEEN 1 AND 6 THEN age_range WHEN age_range IN (7, 8) THEN 7 END AS age_band
  FROM user_info WHERE gender IN (0, 1))
SELECT c.gender, CAST(c.age_band AS INTEGER) AS age_band, count(*) AS pairs,
       count(*) FILTER (WHERE t.label = 1) AS positives,
       count(*) FILTER (WHERE t.label = 1) / count(*) AS rate
FROM train_pairs t JOIN combos c ON t.user_id = c.user_id
WHERE c.age_band IS NOT NULL
GROUP BY c.gender, c.age_band
"""
