"""Writers and readers of the text and CSV outputs the jobs publish.

Writers never replace an existing path: writing to one is an error, so a folder
handed in by a caller is never cleared. Jobs write into new folders of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.formatting import pair_line, rank_line
from salescope.operators.ordering import with_read_position


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """UTF-8 CSV with a header; nulls become empty fields. One part file on request."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)


# No text holds this, so that only fields without quotes are missing ones.
NO_TEXT = "\0"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, keep_empty: bool = False) -> DataFrame:
    """Reads a headed CSV with a declared schema (all strings when none is given).

    Empty fields read as null; with ``keep_empty``, those in quotes read as empty text.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("nullValue", NO_TEXT if keep_empty else "")
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads a headed CSV inferring its types; meant for small ad-hoc files only."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def write_lines(rows: DataFrame, line: Column, order: str, path: str) -> None:
    """Writes ``line`` of every row as one text file, sorted by ``order`` in the task that writes it."""
    ordered = rows.repartition(1).sortWithinPartitions(order)
    ordered.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_ranked_text(ranking: DataFrame, key: str, path: str) -> None:
    """Writes a ranking as lines ``rank:key,<TAB>n``, best first, in one file."""
    write_lines(ranking, rank_line("rank", key, "n"), "rank", path)


def write_pair_text(ranking: DataFrame, key: str, path: str, style: str = "tuple") -> None:
    """Writes a ranking best first, in one file, as ``(key,n)`` lines or ``key n`` lines."""
    if style == "tuple":
        line = pair_line(key, "n")
    elif style == "space":
        line = F.format_string("%d %d", F.col(key), F.col("n"))
    else:
        raise ValueError(f"unknown line style {style!r}")
    write_lines(ranking, line, "rank", path)


RANKED_LINE = r"^\s*([0-9]+):\s*(-?[0-9]+),\s*(-?[0-9]+)\s*$"


def read_ranked_text(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Parses ``rank:key,<TAB>n`` lines back into typed (rank, key, n) rows.

    Runs of spaces may stand in place of the tab and lines may end in a carriage
    return; lines that do not match the format are skipped.
    """
    raw = spark.read.text(path)
    parts = [F.regexp_extract("value", RANKED_LINE, i) for i in (1, 2, 3)]
    return (
        raw.where(F.col("value").rlike(RANKED_LINE))
        .select(
            parts[0].cast("int").alias("rank"),
            parts[1].cast("long").alias(key),
            parts[2].cast("long").alias("n"),
        )
    )


def write_segment_counts(counts: DataFrame, segment: str, n: str, path: str) -> None:
    """Writes one folder per segment (``<segment>=<value>``) holding its bare count."""
    (
        counts.select(F.col(segment), F.col(n).cast("string").alias("value"))
        .repartition(F.col(segment))
        .write.mode("errorifexists")
        .partitionBy(segment)
        .text(path)
    )


def write_id_list(ids: DataFrame, column: str, path: str) -> None:
    """Writes a list of ids as text, one id per line, one part file per partition.

    The list can be as large as the user base, so it is written in parallel; the
    readers of id lists take a folder of any number of files.
    """
    ids.select(F.col(column).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_indexed_csv(df: DataFrame, index: str, path: str) -> None:
    """One CSV sorted by ``index``, whose first column is ``index`` written with an empty name.

    One file means one writing task; it also sorts, since only the order within a
    partition is certain to reach the file. The sort spills to disk when rows are many.
    """
    others = [c for c in df.columns if c != index]
    (
        df.select(index, *others)
        .repartition(1)
        .sortWithinPartitions(index)
        .withColumnRenamed(index, "")
        .write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .csv(path)
    )


TEMPLATE = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)


def read_template_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads a scoring template CSV file (user_id, merchant_id, empty prob) with its line order.

    ``line_no`` is the 0-based position of each data line in the file, so the
    submission can be written back in the template's order.
    """
    return with_read_position(read_csv(spark, path, TEMPLATE), "line_no")
