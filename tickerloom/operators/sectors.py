"""Join returns to the sector map and aggregate them by sector and date.

The map grows with the number of tickers, so there is no broadcast hint. Spark broadcasts it when
it is small enough, and otherwise reuses the returns' existing ticker partitioning for the join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    sqrt,
    try_divide,
    var_pop,
)

SECTOR_KEY = ["sector", "trading_date"]


def members(sectors: DataFrame, group_col: str = "sector") -> DataFrame:
    """Return the distinct non-null pairs of ticker and sector or industry."""
    return sectors.select("ticker", group_col).dropna().distinct()


def attach_sector(
    returns: DataFrame,
    sectors: DataFrame,
    group_cols: Sequence[str] = ("sector", "industry"),
) -> DataFrame:
    """Join returns to each ticker's distinct ``group_cols`` values, dropping unmapped tickers.

    The manually maintained map may contain duplicates. To avoid join fan-out, they are counted
    into the weight column ``map_rows``.
    """
    weighted_sectors = sectors.groupBy("ticker", *group_cols).agg(
        count("*").alias("map_rows")
    )
    return returns.join(weighted_sectors, "ticker")


def direction_counts() -> list[Column]:
    """Return aggregate expressions for the total, advancing and declining row counts."""
    daily_return = col("daily_return_pct")
    return [
        count("*").alias("ticker_count"),
        count_if(daily_return > 0).alias("advancing_count"),
        count_if(daily_return < 0).alias("declining_count"),
    ]


def aggregate_by_weight(sector_returns: DataFrame) -> DataFrame:
    """Aggregate returns with only the sector attached to one row per sector, date and weight.

    Spark has no weighted variance. Weights are equal within each group, so the numerically stable
    built-in variance applies, and :func:`sector_return_stats` then pools the few groups exactly.
    """
    group_stats = sector_returns.groupBy(*SECTOR_KEY, "map_rows").agg(
        *direction_counts(),
        (count("daily_return_pct") * col("map_rows")).alias("weight"),
        avg("daily_return_pct").alias("mean"),
        var_pop("daily_return_pct").alias("variance"),
        F.max("daily_return_pct").alias("best"),
        F.min("daily_return_pct").alias("worst"),
        (count("daily_log_return") * col("map_rows")).alias("log_weight"),
        avg("daily_log_return").alias("log_mean"),
    )
    sector_window = Window.partitionBy(*SECTOR_KEY)
    weighted_sum = F.sum(col("weight") * col("mean")).over(sector_window)
    return group_stats.withColumn(
        "pooled_mean", try_divide(weighted_sum, F.sum("weight").over(sector_window))
    )


def sector_return_stats() -> list[Column]:
    """Return mean, min, max and sample stddev aggregates for :func:`aggregate_by_weight` output."""
    mean_squared_deviation = col("variance") + (col("mean") - col("pooled_mean")) ** 2
    weighted_log_sum = F.sum(col("log_weight") * col("log_mean"))
    variance = try_divide(
        F.sum(col("weight") * mean_squared_deviation), F.sum("weight") - 1
    )
    return [
        F.max("pooled_mean").alias("avg_daily_return_pct"),
        try_divide(weighted_log_sum, F.sum("log_weight")).alias("avg_log_return"),
        F.max("best").alias("best_return_pct"),
        F.min("worst").alias("worst_return_pct"),
        sqrt(variance).alias("return_dispersion"),
    ]


def sector_breadth() -> list[Column]:
    """Return count and breadth aggregates for :func:`aggregate_by_weight` output.

    Zero and null returns count as tickers but not as advancers or decliners. Breadth is rounded
    half up to one decimal using integer arithmetic, so a tie such as 6.25 always rounds correctly.
    """
    breadth_tenths = expr(
        "(2000 * sum(advancing_count * map_rows) + sum(ticker_count)) div (2 * sum(ticker_count))"
    )
    return [
        F.sum("ticker_count").alias("ticker_count"),
        F.sum(col("advancing_count") * col("map_rows")).alias("advancing_count"),
        F.sum(col("declining_count") * col("map_rows")).alias("declining_count"),
        (breadth_tenths / 10).alias("breadth_pct"),
    ]
