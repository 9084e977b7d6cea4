"""Pack each time series into one row, for recurrences and linear algebra that SQL cannot express.

A series has at most one value per date, so row size is bounded by the number of dates. Spark
distributes the rows across tasks, and a NumPy kernel processes them in blocks of bounded size.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    explode,
    isnotnull,
    size,
    struct,
    unix_date,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SERIES_PER_BLOCK = 2048


@dataclass(frozen=True)
class SeriesBlock:
    """A batch of series in flat arrays. ``days`` are Unix epoch days, ascending in each series."""

    keys: np.ndarray
    lengths: np.ndarray
    days: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, batch: pa.Table | pa.RecordBatch) -> "SeriesBlock":
        keys = np.array(batch["key"].to_pylist(), dtype=object)
        lengths = np.asarray(pc.list_value_length(batch["days"]))
        days, values = (
            np.asarray(pc.list_flatten(batch[name])) for name in ("days", "values")
        )
        # collect_list does not guarantee order, and sorting here is far cheaper than sort_array.
        order = np.argsort(
            (np.repeat(np.arange(len(keys)), lengths) << 32) + days, kind="stable"
        )
        return cls(keys, lengths, days[order], values[order])

    def on_calendar(self, calendar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a zero-filled series-by-date matrix and a boolean mask of the observed values."""
        mask = np.zeros((len(self.keys), len(calendar)), dtype=bool)
        row_indices = np.repeat(np.arange(len(self.keys)), self.lengths)
        mask[row_indices, np.searchsorted(calendar, self.days)] = True
        return self._filled(mask), mask

    def centred_on_calendar(self, calendar: np.ndarray) -> np.ndarray:
        """Return the :meth:`on_calendar` matrix with each series' observed values mean-centered."""
        values, mask = self.on_calendar(calendar)
        return (values - (values.sum(axis=1) / self.lengths)[:, None]) * mask

    def in_sequence(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a matrix and mask like :meth:`on_calendar`, aligned by position, not by date."""
        mask = np.arange(self.lengths.max(initial=0)) < self.lengths[:, None]
        return self._filled(mask), mask

    def _filled(self, mask: np.ndarray) -> np.ndarray:
        values = np.zeros(mask.shape)
        values[mask] = self.values
        return values


def pack_series(
    df: DataFrame,
    value_col: str = "daily_return_pct",
    key: str = "ticker",
    min_length: int = 1,
) -> DataFrame:
    """Pack each series with at least ``min_length`` values into a ``(key, days, values)`` row."""
    point = struct(
        unix_date("trading_date").alias("days"),
        col(value_col).cast("double").alias("values"),
    )
    return (
        df.groupBy(col(key).alias("key"))
        .agg(collect_list(when(isnotnull(value_col), point)).alias("points"))
        .where(size("points") >= min_length)
        .select("key", "points.days", "points.values")
    )


def has_nonzero_return() -> Column:
    """Check whether a packed return series contains any nonzero value."""
    return exists("values", lambda value: value != 0)


def series_calendar(series: DataFrame) -> np.ndarray:
    """Return the sorted distinct days on which any series has a value."""
    days = series.select(explode("days").alias("day")).distinct().toArrow()["day"]
    return np.sort(np.asarray(days))


def map_series(
    series: DataFrame, kernel: Callable[[SeriesBlock], Mapping], schema: str
) -> DataFrame:
    """Apply ``kernel`` to every block. It must return one column per field of ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            yield pa.RecordBatch.from_pydict(kernel(block), arrow_schema)

    return series.mapInArrow(apply_kernel, schema)


def sum_over_series(
    series: DataFrame, kernel: Callable[[SeriesBlock], np.ndarray]
) -> np.ndarray:
    """Sum the matrices returned by ``kernel`` over all blocks of a non-empty DataFrame.

    The matrix must have a fixed shape, such as dates by dates. Each task sums its own blocks, a
    shuffle by matrix row merges the partial sums, and only the total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(kernel, _iter_blocks(batches)))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict(
                {"row": np.arange(len(total)), "cells": list(total)}
            )

    matrix_rows = (
        series.mapInArrow(sum_partition, "row bigint, cells array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("cells")))).alias(
                "cells"
            )
        )
        .toArrow()
        .sort_by("row")
    )
    return np.asarray(pc.list_flatten(matrix_rows["cells"])).reshape(
        matrix_rows.num_rows, -1
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[SeriesBlock]:
    for batch in batches:
        for start in range(0, batch.num_rows, SERIES_PER_BLOCK):
            yield SeriesBlock.from_arrow(batch.slice(start, SERIES_PER_BLOCK))
