"""Where jobs write their outputs, and resumable stages.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``,
so outputs and lineage cuts survive the loss of any executor. Only a local-mode
session without that setting gets a fresh local folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RUNS_FOLDER = "salescope-runs"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only.

    A cluster session must name ``spark.checkpoint.dir``; a local session without
    it gets a new temporary folder, which is then also used for ``checkpoint()``.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current is None and configured:
        sc.setCheckpointDir(configured)
        current = sc.getCheckpointDir()
    if current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for job outputs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="salescope-checkpoints-"))
        current = sc.getCheckpointDir()
    return configured.rstrip("/") if configured else current.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{RUNS_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _fs_path(spark, path)
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` committed (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_marker(spark: SparkSession, path: str) -> None:
    """Creates an empty ``_SUCCESS``-style marker file at ``path``."""
    fs, hadoop_path = _fs_path(spark, path)
    fs.create(hadoop_path, True).close()


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (an empty list if it does not exist)."""
    fs, hadoop_path = _fs_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory())


def finished_copy(spark: SparkSession, path: str) -> str | None:
    """The committed copy of a stage: ``path`` itself or a finished retry beside it."""
    path = path.rstrip("/")
    if is_complete(spark, path):
        return path
    parent, name = path.rsplit("/", 1)
    for sibling in list_subfolders(spark, parent):
        if sibling.startswith(f"{name}.attempt-") and is_complete(spark, f"{parent}/{sibling}"):
            return f"{parent}/{sibling}"
    return None


def stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    write: Callable[[DataFrame, str], None],
    read: Callable[[str], DataFrame],
) -> DataFrame:
    """Runs one resumable stage: write ``build()`` to ``path`` unless a finished copy exists.

    The write commits atomically through Spark's output committer and leaves a
    ``_SUCCESS`` marker; a rerun after a stop finds the marker and reads the stage
    back instead of computing it again. An unfinished copy left by a stopped run is
    never cleared: the new attempt writes to a fresh ``<path>.attempt-<id>`` beside
    it, and whichever copy finished is read. The returned DataFrame always reads the
    written copy, which also cuts the lineage of later stages.
    """
    finished = finished_copy(spark, path)
    if finished is None:
        target = path if not path_exists(spark, path) else f"{path.rstrip('/')}.attempt-{uuid.uuid4().hex[:12]}"
        write(build(), target)
        finished = target
    return read(finished)


def parquet_stage(spark: SparkSession, path: str, build: Callable[[], DataFrame], schema=None) -> DataFrame:
    """A :func:`stage` stored as Parquet."""

    def write(df: DataFrame, p: str) -> None:
        df.write.mode("errorifexists").parquet(p)

    def read(p: str) -> DataFrame:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(p)

    return stage(spark, path, build, write, read)
