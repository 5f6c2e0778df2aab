"""A hand-made edge-case table set, small enough to check by hand.

The rows are made up for the tests. They hold repeated actions, a tie broken by
id, an unknown action code 4, a null brand, a purchase on another day, a user
without a profile (8), a profile without log rows (7), and profiles with null
age and gender (5).
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from salescope.sources.schemas import SCHEMAS

USER_LOG = [
    (1, 10, 100, 7, 1, "1111", 2),
    (1, 10, 100, 7, 1, "1111", 2),
    (1, 11, 100, 7, 1, "1111", 0),
    (1, 12, 101, 7, None, "0511", 3),
    (2, 10, 100, 7, 1, "1111", 1),
    (2, 20, 200, 8, 2, "1111", 2),
    (3, 20, 200, 8, 2, "1111", 2),
    (4, 9, 200, 8, 2, "1111", 3),
    (4, 9, 200, 8, 2, "1110", 2),
    (5, 9, 200, 8, 2, "1111", 2),
    (6, 30, 300, 9, 3, "1111", 2),
    (8, 31, 300, 9, 3, "1111", 2),
    (9, 11, 100, 7, 1, "1111", 0),
    (9, 40, 300, 9, 3, "1111", 4),
]

USER_INFO = [
    (1, 2, 0),
    (2, 4, 1),
    (3, 7, 0),
    (4, 3, 1),
    (5, None, None),
    (6, 8, 2),
    (7, 1, 1),
    (9, 0, 0),
]

TRAIN_PAIRS = [
    (1, 7, 1),
    (4, 8, 0),
    (5, 8, 0),
    (7, 7, 0),
    (8, 9, 1),
]

TEST_PAIRS = [
    (1, 7, None, 3),
    (9, 7, None, 1),
    (7, 9, None, 2),
    (2, 8, None, 0),
]

# Raw exclusion-list lines as received: header, trailing commas, CR, spaces, blanks, a repeat.
EXCLUDED_USERS = [("user_id",), ("2,",), ("3,\r",), (" 5 ",), ("",), ("6",), ("9,",), ("9",), ("x1",)]

LOG_LINES = [
    ("\ufeffuser_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type",),
    ("1,10,100,7,1,1111,2\r",),
    ("1,10,100,7,1,1111,2",),
    ("2, 20 ,200,8,,1111,n/a",),
    ("user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type",),
    ("",),
    ("3,20,200,8,2,1111",),
    ("4,9,200,8,2,1111,3,extra",),
    ("n/a,9,200,8,2,1111,3",),
    ("5,9,200,,2,1111,3",),
    ("6,30,300,9,3,,2",),
]

ROWS = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "excluded_users": EXCLUDED_USERS,
    "log_lines": LOG_LINES,
}


def write_edge_tables(spark: SparkSession, folder: str) -> str:
    """Writes the edge tables as ``<folder>/<name>.parquet`` single files and returns ``folder``."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(folder, exist_ok=True)
    for name, rows in ROWS.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        table = pa.Table.from_pandas(df.toPandas(), preserve_index=False)
        table = table.cast(pa.schema([(f.name, _arrow_type(f.dataType.simpleString())) for f in SCHEMAS[name].fields]))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def _arrow_type(name: str):
    import pyarrow as pa

    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "double": pa.float64()}[name]
