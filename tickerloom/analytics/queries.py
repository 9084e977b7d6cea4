"""Entry points that run the analytics queries against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.analytics import (
    correlation,
    estimates,
    groups,
    history,
    similarity,
    trend,
)
from tickerloom.operators.indicators import close_to_close_returns, ordinary_returns
from tickerloom.operators.staging import OHLCV
from tickerloom.sources.folder import BENCHMARK, DataFolder
from tickerloom.sources.scratch import create_scratch_dir, store


def adjusted_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and cumulative returns adjusted for splits and dividends."""
    return history.adjusted_returns(
        DataFolder(spark, data_dir).bars("adjusted_close_price")
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer splits and dividends, with their ex-dates and sizes, from the adjusted close."""
    bars = DataFolder(spark, data_dir).bars("close_price", "adjusted_close_price")
    return history.corporate_actions(bars)


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly bars and month-over-month returns."""
    return history.monthly_bars(DataFolder(spark, data_dir).bars(*OHLCV))


def filled_price_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to the market calendar and forward-fill missing closes."""
    return history.filled_price_panel(DataFolder(spark, data_dir).bars())


def closes_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's point-in-time close as of the start of each month."""
    return history.closes_as_known(DataFolder(spark, data_dir).staged())


def yearly_highs_and_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's trailing one-year high and low, and flag new highs and lows."""
    return history.trailing_highs_and_lows(DataFolder(spark, data_dir).bars())


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose volume exceeds three times the trailing average."""
    return history.volume_spikes(
        DataFolder(spark, data_dir).bars("close_price", "volume")
    )


def crossover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden and death crosses, with the return from each crossover to the next."""
    return trend.crossover_events(DataFolder(spark, data_dir).bars())


def signal_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the trend signal against buy-and-hold for each ticker."""
    return trend.signal_performance(DataFolder(spark, data_dir).bars())


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count advancing, declining and uptrending tickers across the market per date."""
    return trend.market_breadth(DataFolder(spark, data_dir).bars())


def exponential_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and EWMA volatility for bars with a positive close."""
    return trend.exponential_indicators(DataFolder(spark, data_dir).bars())


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each sector and date."""
    data = DataFolder(spark, data_dir)
    return groups.top_movers(close_to_close_returns(data.bars()), data.sectors())


def industry_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and breadth by industry, with sector and market rollups."""
    data = DataFolder(spark, data_dir)
    return groups.industry_performance(
        close_to_close_returns(data.bars()), data.sectors()
    )


def sector_relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily sector rank and excess return, based on 30-session returns."""
    data = DataFolder(spark, data_dir)
    return groups.sector_relative_strength(data.bars(), data.sectors())


def momentum_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the next-month return of each monthly momentum quintile (1 = worst, 5 = best)."""
    return groups.momentum_quintiles(
        DataFolder(spark, data_dir).bars("adjusted_close_price")
    )


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an equal-weight index for each saved watchlist."""
    data = DataFolder(spark, data_dir)
    returns = close_to_close_returns(data.bars())
    return groups.watchlist_performance(returns, data.read("ticker_lists"))


def sector_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the sectors' mean daily returns."""
    data = DataFolder(spark, data_dir)
    return correlation.sector_correlations(
        ordinary_returns(data.bars()), data.sectors()
    )


def correlated_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's five most correlated peers within its industry."""
    data = DataFolder(spark, data_dir)
    return correlation.correlated_peers(ordinary_returns(data.bars()), data.sectors())


def correlation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into connected components of correlated industry peers."""
    data = DataFolder(spark, data_dir)
    return correlation.correlation_groups(data.bars(), data.sectors())


def approx_similar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an approximate search for tickers with near-identical returns, such as dual listings."""
    return similarity.similar_tickers(
        ordinary_returns(DataFolder(spark, data_dir).bars())
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns per sector and month."""
    data = DataFolder(spark, data_dir)
    return estimates.return_quantiles(
        close_to_close_returns(data.bars()), data.sectors()
    )


def approx_active_tickers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct tickers traded per period."""
    activity = estimates.daily_activity(DataFolder(spark, data_dir).staged())
    stored = store(
        activity,
        f"{output_dir or create_scratch_dir(spark, 'sketches')}/daily_activity",
    )
    return estimates.active_tickers_by_period(stored)
