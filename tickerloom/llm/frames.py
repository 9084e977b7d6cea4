"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
)

from tickerloom.operators.ranking import number_sorted_files
from tickerloom.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_of(column: str = "text") -> Column:
    return coalesce(column, lit(""))


def bytes_of(column: str = "text") -> Column:
    return text_of(column).cast("binary")


def packed(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def with_row_ids(df: DataFrame, *columns: Column, otherwise: Column) -> DataFrame:
    """Return the ``row`` struct, any ``columns``, and a unique id ``place``, stable across reads.

    A plain Parquet scan is numbered in file name order without being copied. Any other DataFrame
    may be nondeterministic, so it is materialized with ``otherwise`` as the row id.
    """
    selected = df.select(struct("*").alias("row"), *columns)
    if not _is_plain_parquet_scan(df):
        return materialize(selected.withColumn("place", otherwise))
    path = col("_metadata.file_path")
    # Sort by path length first so that part-100000 follows part-99999.
    with_paths = selected.withColumns({"name_length": length(path), "file": path})
    numbered = number_sorted_files(with_paths, ["name_length", "file"])
    return numbered.select(*selected.columns, col("rank_no").alias("place"))


def document_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build a non-null join key that sorts by id and distinguishes texts with the same id."""
    return struct(
        col(id_column).alias("doc_id"),
        xxhash64(text_of(text_column)).alias("text_hash"),
    )


def bounded_sample(
    df: DataFrame, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows."""
    row_count = df.count() if row_count is None else row_count
    hash_fraction = shiftrightunsigned(xxhash64(*df.columns), 11) / 2.0**53
    # Without this filter, every task would send its top ``max_rows`` rows to a single partition.
    candidates = df.filter(hash_fraction < 1.5 * max_rows / max(row_count, 1))
    return candidates.orderBy(hash_fraction).limit(max_rows)


def with_exclusive_prefix_sum(
    df: DataFrame, column: str, order: Sequence[Column | str], within: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``column`` over the preceding rows in each group.

    Groups are range-partitioned to support any group size. Each range is summed independently,
    then offset by the totals of the preceding ranges.
    """
    range_key = struct(col(within).alias("group"), spark_partition_id().alias("part"))
    ranged = materialize(
        df.repartitionByRange(within, *order).withColumn("_stretch", range_key)
    )
    group_window = Window.partitionBy("_stretch.group").orderBy("_stretch.part")
    offsets = (
        ranged.groupBy("_stretch")
        .agg(F.sum(column).alias("total"))
        .withColumn("_shift", F.sum("total").over(group_window) - col("total"))
        .drop("total")
    )
    range_window = Window.partitionBy("_stretch").orderBy(*order)
    running_window = range_window.rowsBetween(Window.unboundedPreceding, 0)
    total_before = col("_shift") + F.sum(column).over(running_window) - col(column)
    return ranged.join(offsets, "_stretch").select(
        *df.columns, total_before.alias("total_before")
    )


def materialize_and_release(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a scratch table and clean up its shuffle files immediately."""
    with shuffle_cleanup(df.sparkSession):
        return materialize(df)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete the shuffle files of each job in the ``with`` block as soon as it finishes.

    Otherwise they remain until garbage collection and accumulate over a multi-step job.
    """
    return session_setting(spark, _DROP_SHUFFLE_FILES, "true")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for jobs run inside the ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _is_plain_parquet_scan(df: DataFrame) -> bool:
    """Check whether ``df`` is an untransformed Parquet scan that reads each file once."""
    is_relation = (
        df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"
    )
    if not is_relation or "_metadata" in map(str.lower, df.columns):
        return False
    try:
        metadata = df.select("_metadata").select("_metadata.*")
    except AnalysisException:
        return False
    if "row_index" not in metadata.columns:
        return False
    reads_per_file = metadata.filter(col("row_index") == 0).groupBy("file_path").count()
    return reads_per_file.filter(col("count") > 1).isEmpty()
