"""Approximate aggregations using sketches whose size is independent of the data volume."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    trunc,
)

from tickerloom.functions.dates import between_dates
from tickerloom.functions.sketches import distinct_sketch, quantiles
from tickerloom.operators.sectors import members

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}


def return_quantiles(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and month."""
    return (
        returns.filter(isnotnull("daily_return_pct"))
        .join(members(sectors), "ticker")
        .groupBy("sector", trunc("trading_date", "month").alias("month_start"))
        .agg(
            count("*").alias("return_count"),
            quantiles("daily_return_pct", list(QUANTILES.values())).alias("estimates"),
        )
        .withColumns({name: col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )


def daily_activity(staged: DataFrame) -> DataFrame:
    """Aggregate rows with positive volume into a daily row count and distinct-ticker sketch."""
    return (
        staged.filter(col("volume") > 0)
        .groupBy("trading_date")
        .agg(
            count("*").alias("row_count"),
            distinct_sketch(col("ticker")).alias("tickers"),
        )
    )


def active_tickers_between(activity: DataFrame, start: date, end: date) -> DataFrame:
    """Return the row count and approximate distinct ticker count for ``[start, end)``.

    ``activity`` is the output of :func:`daily_activity`.
    """
    return between_dates(activity, start, end).agg(*_activity_aggregates())


def active_tickers_by_period(activity: DataFrame) -> DataFrame:
    """Roll up row counts and approximate distinct ticker counts by day, month, year and overall.

    ``activity`` is the output of :func:`daily_activity`.
    """
    period_starts = {
        "day": col("trading_date"),
        "month": trunc("trading_date", "month"),
        "year": trunc("trading_date", "year"),
        "all": activity.agg(F.min("trading_date")).scalar(),
    }
    return (
        activity.withColumns(period_starts)
        .unpivot(["row_count", "tickers"], list(period_starts), "level", "period_start")
        .groupBy("level", "period_start")
        .agg(*_activity_aggregates())
    )


def _activity_aggregates() -> list:
    return [
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
    ]
