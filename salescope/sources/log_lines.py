"""Typed log rows from raw comma-separated log lines, with a quarantine for bad lines.

Line rules: drop one leading byte-order mark and trailing carriage returns; skip
lines that are then empty or that are the header; split on every comma with no
quoting (blank trailing fields count); reject lines without exactly seven fields.
Each field is trimmed of spaces and tabs; ids and the action code take the field's
value when it is an optional minus sign and digits in range, else null; the day is
the trimmed text, null when blank. Lines without a user or seller id are rejected.

Everything is a JVM-side column expression, so a bad line never fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.parsing import drop_line_marks, parse_int, parse_long, trim_blanks, trim_whitespace
from salescope.sources.schemas import LOG_COLUMNS, USER_LOG

LOG_HEADER = ",".join(LOG_COLUMNS)

ACCEPTED = "accepted"
FIELD_COUNT = "field_count"
MISSING_KEY = "missing_key"

_LONG_FIELDS = ("user_id", "item_id", "cat_id", "seller_id", "brand_id")


def classify_log_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Parses every non-skipped line: the raw ``value``, an ``outcome`` and the typed fields.

    ``outcome`` is ``accepted``, ``field_count`` or ``missing_key``; the typed log
    columns are filled for accepted lines. Skipped lines (empty, header) are dropped.
    """
    body = drop_line_marks(F.col(column))
    kept = lines.select(F.col(column).alias("value"), body.alias("_body")).where(
        (F.col("_body") != "") & (trim_whitespace("_body") != F.lit(LOG_HEADER))
    )
    fields = F.split(F.col("_body"), ",", -1)
    split = kept.select("value", fields.alias("_fields"))
    trimmed = {name: trim_blanks(F.get(F.col("_fields"), i)) for i, name in enumerate(LOG_COLUMNS)}
    typed = {name: parse_long(trimmed[name]) for name in _LONG_FIELDS}
    typed["time_stamp"] = F.when(trimmed["time_stamp"] != "", trimmed["time_stamp"])
    typed["action_type"] = parse_int(trimmed["action_type"])
    seven = F.size("_fields") == 7
    outcome = (
        F.when(~seven, F.lit(FIELD_COUNT))
        .when(typed["user_id"].isNull() | typed["seller_id"].isNull(), F.lit(MISSING_KEY))
        .otherwise(F.lit(ACCEPTED))
    )
    return split.select(
        "value",
        outcome.alias("outcome"),
        *[F.when(seven, typed[name]).alias(name) for name in LOG_COLUMNS],
    )


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The typed log rows of the accepted lines, in the declared log schema."""
    return classified.where(F.col("outcome") == ACCEPTED).select(*LOG_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The rejected lines, unchanged, each with its reason."""
    return classified.where(F.col("outcome") != ACCEPTED).select(
        "value", F.col("outcome").alias("reason")
    )


def parse_log_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Accepted log rows of raw lines (see the module rules)."""
    return accepted_rows(classify_log_lines(lines, column))


def quarantine_log_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Rejected raw lines with their reason (see the module rules)."""
    return rejected_lines(classify_log_lines(lines, column))


def split_delivery(spark: SparkSession, lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parses raw lines once and writes both outcomes to ``path`` in one job.

    Accepted rows land under ``outcome=accepted`` and rejected lines under their
    reason, so the raw lines are read and split a single time however large they
    are. ``path`` must be new. Returns (accepted log rows, quarantine) read back
    from the written copy.
    """
    classified = classify_log_lines(lines)
    slim = classified.select(
        F.when(F.col("outcome") != ACCEPTED, F.col("value")).alias("value"),
        *LOG_COLUMNS,
        "outcome",
    )
    slim.write.mode("errorifexists").partitionBy("outcome").parquet(path)
    stored_schema = T.StructType(
        USER_LOG.fields + [T.StructField("value", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    stored = spark.read.schema(stored_schema).parquet(path)
    accepted = stored.where(F.col("outcome") == ACCEPTED).select(*LOG_COLUMNS)
    quarantine = stored.where(F.col("outcome") != ACCEPTED).select(
        "value", F.col("outcome").alias("reason")
    )
    return accepted, quarantine


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of one or more text files as a ``value`` column.

    ``lineSep`` is a newline, so carriage returns stay in the line for the parser.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.option("lineSep", "\n").text(paths)
