"""Distributed row numbering for large DataFrames.

``row_number()`` processes each group, or the whole table if ungrouped, in a single task. Here a
range sort distributes the rows across partitions, and each row's number is its position within its
partition plus the row count of all preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tickerloom.sources.scratch import materialize


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no``, the 1-based row number by ``order_by`` in each ``within`` group."""
    row_location = struct(
        spark_partition_id().alias("part"),
        monotonically_increasing_id().alias("position"),
    )
    sorted_df = materialize(
        df.orderBy(*within, *order_by).withColumn("_place", row_location)
    )
    return _number_rows_across_partitions(sorted_df, col("_place.part"), within)


def number_sorted_files(scan: DataFrame, sort_key: Sequence[str]) -> DataFrame:
    """Add ``rank_no`` to a scan of Parquet files sorted ascending by a unique ``sort_key``."""
    row_location = struct(
        col("_metadata.file_path").alias("part"),
        col("_metadata.row_index").alias("position"),
    )
    return _number_rows_across_partitions(
        scan.withColumn("_place", row_location), struct(*sort_key), within=()
    )


def _number_rows_across_partitions(
    df: DataFrame, sort_key: Column, within: Sequence[str]
) -> DataFrame:
    """Number rows by ``_place``, ordering the partitions by their minimum ``sort_key``."""
    df = df.withColumn("_stretch", struct(col("_place.part").alias("_part"), *within))
    running_window = Window.partitionBy(
        *[f"_stretch.{name}" for name in within]
    ).orderBy("least")
    # One offset per partition and group converts a row's position to its number in the group.
    offsets = (
        df.groupBy("_stretch")
        .agg(
            count("*").alias("size"),
            F.min(sort_key).alias("least"),
            F.max("_place.position").alias("last"),
        )
        .select(
            "_stretch",
            (F.sum("size").over(running_window) - col("last")).alias("_shift"),
        )
    )
    # Without groups, the offsets are no larger than the scan's file list and safe to broadcast.
    return (
        df.join(offsets if within else broadcast(offsets), "_stretch")
        .withColumn("rank_no", col("_place.position") + col("_shift"))
        .drop("_stretch", "_place", "_shift")
    )
