"""Declared schemas of every table the jobs read or write.

Tables are always read with these schemas, never inferred: inference would turn the
day text ``0511`` into the number 511 and lose the difference from ``511``.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOG_COLUMNS = ("user_id", "item_id", "cat_id", "seller_id", "brand_id", "time_stamp", "action_type")

USER_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

# Raw lines of an exclusion list, one user id per line as received.
EXCLUDED_USERS = T.StructType([T.StructField("user_id", T.StringType())])

TRAIN_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TEST_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
        T.StructField("line_no", T.LongType()),
    ]
)

LOG_LINES = T.StructType([T.StructField("value", T.StringType())])

COUNT_FEATURES = ("logs", "items", "categories", "browse", "clicks", "carts", "purchase", "favorite")
ACTION_FEATURES = ("clicks", "carts", "purchase", "favorite")
PROFILE_FEATURES = ("age_range", "gender")
ALL_FEATURES = PROFILE_FEATURES + COUNT_FEATURES

_FEATURE_FIELDS = [
    T.StructField("age_range", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
] + [T.StructField(name, T.LongType()) for name in COUNT_FEATURES]

TRAIN_FEATURES = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
    + _FEATURE_FIELDS
)

SCORING_FEATURES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
    ]
    + _FEATURE_FIELDS
)

SCORES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

# The submission file: an unnamed 0-based index, then the pair and its score.
SUBMISSION = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

RANKING_COLUMNS = ("rank", "key", "n")

SCHEMAS = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "excluded_users": EXCLUDED_USERS,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "log_lines": LOG_LINES,
}
