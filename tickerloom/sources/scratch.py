"""Scratch tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

An intermediate result that is written there outlives any executor, cuts the lineage, and has a
known size, so Spark broadcasts it only if it really is small.
"""

import tempfile
import threading
import uuid
from collections.abc import Hashable, Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tickerloom.sources.files import COMPRESSION, resolve_hadoop_path

T = TypeVar("T")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local mode falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tickerloom-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique subdirectory of the checkpoint directory, deleted on application exit."""
    path = f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and return a scan of it."""
    df.write.parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch table that is deleted on application exit."""
    return store(df, f"{create_scratch_dir(df.sparkSession, 'frame')}/rows")


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a scratch table that is deleted when the ``with`` block exits."""
    scratch_dir = create_scratch_dir(df.sparkSession, "frame")
    try:
        yield store(df, f"{scratch_dir}/rows")
    finally:
        file_system, hadoop_path = resolve_hadoop_path(df.sparkSession, scratch_dir)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


class SharedResultCache:
    """Cache of intermediate results shared by steps that read the same, unchanging inputs.

    The results and their scratch tables are dropped when the last open ``with`` block exits.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self._open_blocks = 0
        self._results = {}
        self._cleanup = ExitStack()

    def __enter__(self) -> None:
        with self._lock:
            self._open_blocks += 1

    def __exit__(self, *_) -> None:
        with self._lock:
            self._open_blocks -= 1
            if not self._open_blocks:
                self._results.clear()
                self._cleanup.close()

    def once(self, key: Hashable, context_manager: AbstractContextManager[T]) -> T:
        """Return the cached result for ``key``, entering ``context_manager`` on a cache miss."""
        with self._lock:
            if key not in self._results:
                self._results[key] = self._cleanup.enter_context(context_manager)
            return self._results[key]
