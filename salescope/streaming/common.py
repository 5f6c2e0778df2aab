"""Stream sources, idempotent batch writers and readers of their outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from salescope.sources.schemas import LOG_LINES, USER_LOG
from salescope.sources.workspace import is_complete, is_file, list_subfolders


def watch_path(spark: SparkSession, path: str) -> str:
    """A path a file stream can watch: folders as they are, a single file as a glob.

    File streams watch folders; a single file is watched through a glob that
    matches only that file name.
    """
    if is_file(spark, path):
        trimmed = path.rstrip("/")
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The activity log read as a stream of Parquet files with the declared schema."""
    reader = spark.readStream.schema(USER_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw log lines read as a stream of Parquet files with a ``value`` column."""
    reader = spark.readStream.schema(LOG_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(watch_path(spark, path))


def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Writes one micro-batch's output under ``batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the finished batches under ``folder``, ascending.

    A batch counts once its write has committed: readers see the one before while the
    next is written, and what a stopped run left half-written is never built upon.
    """
    names = [n for n in list_subfolders(spark, folder) if n.startswith("batch_id=")]
    return sorted(int(n.split("=", 1)[1]) for n in names if is_complete(spark, f"{folder.rstrip('/')}/{n}"))


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(batch_path(folder, batch_id))


def with_batch_column(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])


def read_batches(spark: SparkSession, folder: str, schema: T.StructType, ids: list[int]) -> DataFrame:
    """The given batches of ``folder`` with their ``batch_id``."""
    paths = [batch_path(folder, i) for i in ids]
    return spark.read.schema(with_batch_column(schema)).option("basePath", folder).parquet(*paths)


def latest_values(spark: SparkSession, folder: str, keys: list[str], schema: T.StructType,
                  upto: int | None = None) -> DataFrame:
    """Current value of every key from a changelog folder, as of batch ``upto`` (default: last).

    ``<folder>/changes`` holds per batch the new values of the keys it changed and
    ``<folder>/snapshots`` every key's value as of some batches. A key's current
    value is the one from the latest batch that changed it, so only the newest
    snapshot and the changes after it are read.
    """
    values = [f.name for f in schema.fields if f.name not in keys]
    # A snapshot of batch ``upto`` itself may be about to be replaced, so it is no base.
    snapshots = [b for b in batch_ids(spark, f"{folder}/snapshots") if upto is None or b < upto]
    base = snapshots[-1] if snapshots else -1
    changes = [b for b in batch_ids(spark, f"{folder}/changes") if b > base and (upto is None or b <= upto)]
    parts = []
    if snapshots:
        parts.append(read_batch(spark, f"{folder}/snapshots", base, schema).withColumn("batch_id", F.lit(base).cast("long")))
    if changes:
        parts.append(read_batches(spark, f"{folder}/changes", schema, changes))
    if not parts:
        return spark.createDataFrame([], schema)
    stored = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    latest = stored.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# Batches between two snapshots of a changelog.
DEFAULT_COMPACT_EVERY = 50


def write_changes(spark: SparkSession, updates: DataFrame, folder: str, batch_id: int, keys: list[str],
                  schema: T.StructType, compact_every: int = DEFAULT_COMPACT_EVERY) -> None:
    """Writes one batch's changed keys, and every ``compact_every`` batches a snapshot.

    Both writes are keyed by the batch id and deterministic, so a replayed batch
    rewrites the same files.
    """
    write_batch(updates, f"{folder}/changes", batch_id)
    if compact_every and batch_id > 0 and batch_id % compact_every == 0:
        snapshot = latest_values(spark, folder, keys, schema, upto=batch_id)
        write_batch(snapshot, f"{folder}/snapshots", batch_id)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Waits for an ``availableNow`` query to finish and re-raises its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
