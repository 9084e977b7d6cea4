"""Queries for the market dashboard panels."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, when

from tickerloom.functions.dates import on_dates
from tickerloom.functions.prices import round_for_ranking
from tickerloom.operators.calendar import coverage_by_ticker, latest_date
from tickerloom.operators.feed import Tickers, select_tickers
from tickerloom.operators.indicators import cumulative_return
from tickerloom.operators.ranking import number_rows

# Display labels for the trend signal on the signals board.
SIGNAL_ON = "✅ Yes"
SIGNAL_OFF = "—"


def latest_snapshot(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter to ``as_of`` (default: latest overall date), dropping series that ended earlier."""
    as_of = as_of or latest_date(df)
    return on_dates(df, [as_of] if as_of else [])


def dataset_summary(bars: DataFrame) -> DataFrame:
    """Return the as-of date and counts of tickers, distinct bars and rows including duplicates."""
    return coverage_by_ticker(bars).agg(
        F.max("last_date").alias("as_of_date"),
        count("*").alias("ticker_count"),
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("bar_count", "row_count")
        ],
    )


def ticker_universe(bars: DataFrame) -> DataFrame:
    """Return the distinct tickers for the dashboard selectors, numbered in code point order."""
    return number_rows(bars.select("ticker").distinct(), ["ticker"])


def join_latest_metrics(
    volatility: DataFrame,
    averages: DataFrame,
    returns: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Inner join the three marts on ticker at ``as_of`` (default: latest date in ``returns``)."""
    as_of = as_of or latest_date(returns)

    def select_metrics(mart: DataFrame, *columns: str) -> DataFrame:
        return latest_snapshot(mart, as_of).select("ticker", *columns)

    return (
        select_metrics(volatility, "annualized_volatility_30d", "golden_cross_signal")
        .join(
            select_metrics(averages, "close_price", "sma_30", "price_to_sma_30"),
            "ticker",
        )
        .join(select_metrics(returns, "daily_return_pct"), "ticker")
    )


def signals_board(
    volatility: DataFrame,
    averages: DataFrame,
    returns: DataFrame,
    as_of: date | None = None,
) -> DataFrame:
    """Return the day's metrics in percent, ranked by descending close to 30-session SMA ratio."""
    signal_label = when(col("golden_cross_signal") == 1, SIGNAL_ON).otherwise(
        SIGNAL_OFF
    )
    metrics = join_latest_metrics(volatility, averages, returns, as_of).select(
        "ticker",
        "close_price",
        (col("daily_return_pct") * 100).alias("return_pct"),
        ((col("price_to_sma_30") - 1) * 100).alias("vs_30d_avg"),
        (col("annualized_volatility_30d") * 100).alias("vol_30d_pct"),
        signal_label.alias("golden_cross"),
    )
    return number_rows(
        metrics, [round_for_ranking("vs_30d_avg").desc_nulls_last(), "ticker"]
    )


def volatility_ranking(volatility: DataFrame, as_of: date | None = None) -> DataFrame:
    """Rank tickers by 30-session volatility in percent, ascending with nulls last."""
    latest = latest_snapshot(volatility, as_of).select(
        "ticker", (col("annualized_volatility_30d") * 100).alias("vol_pct")
    )
    return number_rows(
        latest, [round_for_ranking("vol_pct").asc_nulls_last(), "ticker"]
    )


def sector_ranking(
    sector_performance: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Rank sectors by ascending mean daily return in percent, with breadth and ticker count."""
    latest = latest_snapshot(sector_performance, as_of).select(
        "sector",
        (col("avg_daily_return_pct") * 100).alias("return_pct"),
        "breadth_pct",
        "ticker_count",
    )
    sort_keys = [
        round_for_ranking("return_pct").asc_nulls_last(),
        asc_nulls_last("sector"),
    ]
    return number_rows(latest, sort_keys)


def price_vs_averages(averages: DataFrame, ticker: str) -> DataFrame:
    """Return one ticker's close and both moving averages, ordered by date."""
    history = averages.filter(col("ticker") == ticker)
    return history.select("trading_date", "close_price", "sma_7", "sma_30").orderBy(
        "trading_date"
    )


def ticker_cumulative_returns(returns: DataFrame, tickers: Tickers) -> DataFrame:
    """Compound each selected ticker's returns from the start of its history, in percent."""
    compounded = cumulative_return(
        select_tickers(returns, tickers), "ticker", "daily_return_pct"
    )
    return compounded.select("ticker", "trading_date", "cumulative_return")


def sector_cumulative_returns(sector_performance: DataFrame) -> DataFrame:
    """Compound each sector's returns as an equal-weight index rebalanced daily, in percent."""
    compounded = cumulative_return(sector_performance, "sector", "avg_daily_return_pct")
    return compounded.select("sector", "trading_date", "cumulative_return")
