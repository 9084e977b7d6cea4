"""Compare the series in a group pairwise without materializing a row per pair.

Each group is split into blocks of bounded size, and each pair of blocks forms a tile. A task
compares a tile's two blocks using matrix products and returns only the few qualifying pairs. A
very large group just produces more tiles, which are distributed across the cluster.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.operators.series import SeriesBlock

# Expected number of series per block. At this size, a tile's matrices take 18 MB each.
BLOCK_SIZE = 1500


@dataclass(frozen=True)
class Tile:
    """Two blocks from one group, each sorted by key. A diagonal tile pairs a block with itself."""

    left: SeriesBlock
    right: SeriesBlock
    is_diagonal: bool

    def calendar(self) -> np.ndarray:
        return np.union1d(self.left.days, self.right.days)

    def distinct_pairs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return left and right indices where ``mask`` is true, without self or reversed pairs."""
        return np.nonzero(np.triu(mask, 1) if self.is_diagonal else mask)

    def ordered_keys(
        self, left_indices: np.ndarray, right_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the smaller and larger key for each pair of indices."""
        left_keys = self.left.keys[left_indices]
        right_keys = self.right.keys[right_indices]
        return np.minimum(left_keys, right_keys), np.maximum(left_keys, right_keys)


def map_tiles(
    series: DataFrame,
    memberships: DataFrame | None,
    kernel: Callable[[Tile], Mapping],
    schema: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Apply ``kernel`` to tiles that together cover each pair of series in a group exactly once.

    ``memberships`` has distinct rows of ``key`` and ``group``; a series may be in several groups.
    If it is None, all series form one group. That requires a count, so materialize ``series`` first.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(tile_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        _, left_id, right_id = tile_key
        left, right = (
            SeriesBlock.from_arrow(
                table.filter(pc.equal(table["block"], block_id)).sort_by("key")
            )
            for block_id in (left_id, right_id)
        )
        if not (len(left.keys) and len(right.keys)):
            return arrow_schema.empty_table()
        return pa.Table.from_pydict(
            kernel(Tile(left, right, left_id == right_id)), arrow_schema
        )

    if memberships is None:
        num_blocks = lit(math.ceil(series.count() / block_size))
        series_with_groups = series.withColumns(
            {"group": lit("all"), "blocks": num_blocks}
        )
    else:
        group_sizes = memberships.groupBy("group").count().where(col("count") > 1)
        block_counts = group_sizes.select(
            "group", ceil(col("count") / block_size).alias("blocks")
        )
        series_with_groups = series.join(memberships.join(block_counts, "group"), "key")
    return (
        series_with_groups.withColumn("block", pmod(xxhash64("key"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("group", "low", "high")
        .applyInArrow(apply_kernel, schema)
    )
