"""Checkpoint and file system helpers that keep intermediate results on shared storage to survive executor loss."""

from __future__ import annotations

import gc
import posixpath
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_settings_lock = threading.Lock()
_replaced_values: dict[tuple[SparkSession, str], list[str]] = defaultdict(list)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one if none is set."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if (
        active_dir is None
        or posixpath.normpath(urlsplit(checkpoint_dir).path) not in active_dir
    ):
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(
    spark: SparkSession, job_name: str, out_dir: str | None = None
) -> str:
    """Return `out_dir` if given, otherwise a unique path for the job under the checkpoint directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_checkpoint_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


class RollingCheckpoint:
    """The `current` state of an iterative job. Only the latest checkpoint is retained, which bounds disk usage.

    Executors cache the partitions they read as memory allows, and re-read the rest from the checkpoint files.
    """

    def __init__(self, initial_state: DataFrame) -> None:
        self._save(initial_state)

    def advance(self, next_state: DataFrame) -> None:
        """Checkpoint the next state and delete the previous checkpoint, which can then no longer be read."""
        previous_rdd = self._written
        self._save(next_state)
        previous_rdd.unpersist(False)
        fs, hadoop_path = _get_filesystem_and_path(
            next_state.sparkSession, previous_rdd.getCheckpointFile().get()
        )
        fs.delete(hadoop_path, True)

    def _save(self, state: DataFrame) -> None:
        self.current = materialize(state)
        self._written = self.current._jdf.queryExecution().analyzed().rdd().cache()


def materialize_as_parquet(df: DataFrame, name: str) -> DataFrame:
    """Like `materialize`, but backed by Parquet. Use for wide or large DataFrames that benefit from column pruning."""
    spark = df.sparkSession
    path = resolve_output_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config. If threads overlap, the last to exit restores the original values."""
    with _settings_lock:
        for key, value in values.items():
            _replaced_values[spark, key].append(spark.conf.get(key))
            spark.conf.set(key, value)
    try:
        yield
    finally:
        with _settings_lock:
            for key in values:
                spark.conf.set(key, _replaced_values[spark, key].pop())


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Make Spark delete each query's shuffle files as soon as it finishes, without waiting for garbage collection."""
    return session_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def collect_garbage(spark: SparkSession) -> None:
    """Trigger driver GC to release unused models, broadcasts and shuffle files, which are retained until it runs."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with Spark's default scheme and host, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists, on any Hadoop-compatible file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path
