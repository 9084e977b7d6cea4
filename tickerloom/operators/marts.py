"""Transformations for the four marts. :mod:`tickerloom.plans.marts` writes the results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.functions.prices import price_to_average
from tickerloom.operators import indicators
from tickerloom.operators.sectors import (
    SECTOR_KEY,
    attach_sector,
    sector_breadth,
    sector_return_stats,
    aggregate_by_weight,
)
from tickerloom.operators.staging import OHLCV, deduplicate_bars
from tickerloom.schemas import BAR_KEY


def daily_returns(staged: DataFrame) -> DataFrame:
    """Return each deduplicated bar with its price change, simple return and log return.

    ``daily_return_pct`` is a fraction. Closes are unadjusted, so a split appears as a large loss.
    """
    returns = indicators.close_to_close_returns(deduplicate_bars(staged, OHLCV))
    return returns.select(*schemas.DAILY_RETURNS.names)


def moving_averages(staged: DataFrame) -> DataFrame:
    """Return the 7- and 30-session SMAs and close-to-SMA ratios for each deduplicated bar."""
    return _add_moving_averages(deduplicate_bars(staged)).select(
        *schemas.MOVING_AVERAGES.names
    )


def attach_moving_averages(returns: DataFrame, averages: DataFrame) -> DataFrame:
    """Add ``sma_7`` and ``sma_30``, which are null where ``averages`` has no matching bar.

    ``averages`` has one row per bar. A union and window need only a shuffle by ticker, which later
    windows reuse, whereas a join would need an extra shuffle by ticker and date.
    """
    sma_columns = ["sma_7", "sma_30"]
    bar_window = Window.partitionBy(*BAR_KEY)
    sma_df = averages.select(*BAR_KEY, *sma_columns).dropna(subset=BAR_KEY)
    return (
        returns.withColumn("_is_return", lit(True))
        .unionByName(sma_df, allowMissingColumns=True)
        .repartition("ticker")
        .withColumns({name: F.max(name).over(bar_window) for name in sma_columns})
        .filter("_is_return")
        .drop("_is_return")
    )


def volatility(returns: DataFrame, averages: DataFrame) -> DataFrame:
    """Compute annualized 30- and 7-session volatility and the trend signal for each return row."""
    bars = attach_moving_averages(returns, averages)
    rolling_df = indicators.add_rolling_close_totals(
        indicators.rolling_volatility(bars)
    )
    # The stored averages are rounded, so the signal compares the underlying exact totals.
    signal = when(isnotnull("sma_30"), indicators.trend_signal()).otherwise(0)
    return rolling_df.withColumn("golden_cross_signal", signal).select(
        *schemas.VOLATILITY.names
    )


def sector_performance(returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Compute equal-weight mean return, extremes, dispersion and breadth per sector and date."""
    return (
        aggregate_by_weight(attach_sector(returns, sectors, ["sector"]))
        .groupBy(*SECTOR_KEY)
        .agg(*sector_return_stats(), *sector_breadth())
        .select(*schemas.SECTOR_PERFORMANCE.names)
    )


def ticker_indicators(bars: DataFrame) -> DataFrame:
    """Compute the derived columns of all three ticker marts with one sort and no join.

    Intended for ad hoc queries directly on the bars. Spark prunes any unselected columns.
    """
    returns = indicators.close_to_close_returns(bars)
    rolling_df = indicators.rolling_volatility(_add_moving_averages(returns))
    return rolling_df.withColumn("golden_cross_signal", indicators.trend_signal())


def split_into_marts(
    indicators_df: DataFrame, sectors: DataFrame
) -> dict[str, DataFrame]:
    """Return the four marts by name, using the columns available from :func:`ticker_indicators`."""

    def select_mart_columns(schema: StructType) -> DataFrame:
        return indicators_df.select(
            *[name for name in schema.names if name in indicators_df.columns]
        )

    return {
        "daily_returns": select_mart_columns(schemas.DAILY_RETURNS),
        "moving_averages": select_mart_columns(schemas.MOVING_AVERAGES),
        "volatility": select_mart_columns(schemas.VOLATILITY),
        "sector_performance": sector_performance(indicators_df, sectors),
    }


def _add_moving_averages(bars: DataFrame) -> DataFrame:
    ratios = {
        f"price_to_{sma}": price_to_average(col("close_price"), col(sma))
        for sma in ("sma_7", "sma_30")
    }
    return indicators.simple_moving_average(
        indicators.add_rolling_close_totals(bars)
    ).withColumns(ratios)
