"""File utilities built on Spark's Hadoop file systems (HDFS, object store, local)."""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Codec for stored and scratch tables. It compresses prices much better than Spark's default.
COMPRESSION = "zstd"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    # Looking up the fully qualified class name takes one JVM call instead of one per package.
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the entry names in ``folder``. The result is empty if the folder does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return (entry.getPath().getName() for entry in entries)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since a catalog resolves relative paths against its own directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def read_json_state(spark: SparkSession, path: str) -> dict:
    """Read a job's small JSON state file. Return ``{}`` if it is missing or partially written."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return {}
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()


def write_json_state(spark: SparkSession, path: str, state: dict) -> None:
    """Write job state for :func:`read_json_state`, with dates and times in ISO 8601 format."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(
            json.dumps(state, default=lambda value: value.isoformat()).encode()
        )
    finally:
        stream.close()
