"""Query the four marts from a data folder as lazy DataFrames, without writing any tables."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import marts
from tickerloom.operators.indicators import close_to_close_returns
from tickerloom.schemas import VOLATILITY
from tickerloom.sources.folder import DataFolder


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its price change, simple return and log return."""
    return marts.daily_returns(DataFolder(spark, data_dir).staged())


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's 7- and 30-session moving averages and close-to-average ratios."""
    return marts.moving_averages(DataFolder(spark, data_dir).staged())


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's annualized volatilities and trend signal."""
    return marts.ticker_indicators(DataFolder(spark, data_dir).bars()).select(
        *VOLATILITY.names
    )


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's daily mean return, extremes, dispersion and breadth."""
    data = DataFolder(spark, data_dir)
    return marts.sector_performance(close_to_close_returns(data.bars()), data.sectors())
