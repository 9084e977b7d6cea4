"""Mergeable, bounded-size sketches configured to meet this library's accuracy guarantees."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, percentile_approx, when, xxhash64

# 2**14 registers give a standard error of about 0.8 percent in 16 KB.
_HLL_BITS = 14
# An approximate quantile of n values has a rank error of at most n / 4000.
_QUANTILE_ACCURACY = 4000


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch does not support decimals and skips empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _HLL_BITS)


def quantiles(value: Column | str, probabilities: float | Sequence[float]) -> Column:
    """Return the group's approximate quantiles at ``probabilities``, without interpolation."""
    return percentile_approx(value, probabilities, _QUANTILE_ACCURACY)
