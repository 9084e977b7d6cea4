"""Single-pass profiling of numeric columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
)

from tickerloom.functions.sketches import distinct_sketch, quantiles


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column: exact counts, min and max, approximate distinct count and median.

    Each task emits only fixed-size sketches, so no input rows are shuffled.
    """

    def profile_column(name: str) -> Column:
        column = col(name)
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("value_count"),
            (count("*") - count(column)).alias("null_count"),
            F.min(column).cast("double").alias("min_value"),
            F.max(column).cast("double").alias("max_value"),
            hll_sketch_estimate(distinct_sketch(column)).alias("approx_distinct"),
            quantiles(column.cast("double"), 0.5).alias("approx_median"),
        )

    return df.agg(array(*map(profile_column, columns)).alias("profiles")).select(
        inline("profiles")
    )
