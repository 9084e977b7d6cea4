"""Window indicators. Each adds columns to a DataFrame with one row per series and date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    row_number,
    sqrt,
    trunc,
    when,
)

from tickerloom.functions import prices
from tickerloom.functions.windows import series_window, cumulative_window
from tickerloom.operators.rolling import rolling_covariances, rolling_sums

FAST_SESSIONS = 7
SLOW_SESSIONS = 30
# Two prices differ by a factor of 10**18 at most, so no log return exceeds 42.
_LOG_RETURN_BOUND = 64


def previous(column: str, sessions: int = 1) -> Column:
    """Return the ticker's value ``sessions`` bars earlier, regardless of calendar gaps."""
    return lag(column, sessions).over(series_window())


def lead_by_ticker(column: str, sessions: int = 1) -> Column:
    """Return the ticker's value ``sessions`` bars later."""
    return lead(column, sessions).over(series_window())


def bar_number() -> Column:
    """Return the bar's 1-based row number within its ticker's history."""
    return row_number().over(series_window())


def add_previous_close(bars: DataFrame) -> DataFrame:
    """Add ``prev_close``. It is null on the first bar and after a bar with a null close."""
    return bars.withColumn("prev_close", previous("close_price"))


def close_to_close_returns(bars: DataFrame) -> DataFrame:
    """Add ``prev_close`` and the close-to-close price change, simple return and log return."""
    close = col("close_price")
    prev_close = col("prev_close")
    return add_previous_close(bars).withColumns(
        {
            "price_change": prices.price_change(close, prev_close),
            "daily_return_pct": prices.simple_return(close, prev_close),
            "daily_log_return": prices.log_return(close, prev_close),
        }
    )


def add_rolling_close_totals(
    bars: DataFrame, windows: Sequence[int] = (FAST_SESSIONS, SLOW_SESSIONS)
) -> DataFrame:
    """Add the columns that :func:`close_sum_and_count` reads, for each window size."""
    return rolling_sums(bars, "close", col("close_price"), windows)


def close_sum_and_count(sessions: int) -> tuple[Column, Column]:
    """Return the exact sum and count of non-null closes over the last ``sessions`` bars."""
    return col(f"close_total_{sessions}"), col(f"close_count_{sessions}")


def simple_moving_average(
    totals: DataFrame, windows: Sequence[int] = (FAST_SESSIONS, SLOW_SESSIONS)
) -> DataFrame:
    """Add ``sma_<n>``, the mean close of the last n bars (fewer at the start of a series).

    Requires the columns from :func:`add_rolling_close_totals`.
    """
    return totals.withColumns(
        {f"sma_{n}": prices.mean_price(*close_sum_and_count(n)) for n in windows}
    )


def trend_signal() -> Column:
    """The ``golden_cross_signal`` of rows that have :func:`close_totals`."""
    return prices.golden_cross_signal(
        close_sum_and_count(FAST_SESSIONS), close_sum_and_count(SLOW_SESSIONS)
    )


def rolling_volatility(
    returns: DataFrame,
    windows: Sequence[int] = (SLOW_SESSIONS, FAST_SESSIONS),
    periods: int = prices.SESSIONS_PER_YEAR,
) -> DataFrame:
    """Add ``annualized_volatility_<n>d`` from the sample stddev of the last n bars' log returns.

    It is null until the window frame contains two returns.
    """
    column = "daily_log_return"
    variance_specs = {
        f"annualized_volatility_{n}d": (column, column, n) for n in windows
    }
    return rolling_covariances(returns, variance_specs, _LOG_RETURN_BOUND).withColumns(
        {name: prices.annualize(sqrt(F.abs(name)), periods) for name in variance_specs}
    )


def cumulative_return(df: DataFrame, key: str, return_col: str) -> DataFrame:
    """Add ``cumulative_return`` in percent, compounding per ``key`` and treating nulls as 0."""
    growth = product(1 + coalesce(return_col, lit(0.0))).over(cumulative_window(key))
    return df.withColumn("cumulative_return", (growth - 1) * 100)


def filter_positive_prices(bars: DataFrame, column: str = "close_price") -> DataFrame:
    """Keep bars with a positive price. Statistics treat the dropped bars as non-trading days."""
    return bars.filter(col(column) > 0)


def ordinary_returns(bars: DataFrame) -> DataFrame:
    """Compute returns between positive closes, excluding jumps caused by bad ticks and splits."""
    return (
        close_to_close_returns(filter_positive_prices(bars))
        .filter(~prices.is_jump())
        .select("ticker", "trading_date", "daily_return_pct")
    )


def resample_bars(bars: DataFrame, period: str) -> DataFrame:
    """Resample daily bars to one per ticker and ``week`` (from Monday), ``month`` or ``year``.

    Each period uses its first non-null open and its last non-null close.
    """

    def date_if_not_null(column: str) -> Column:
        return when(col(column).isNotNull(), col("trading_date"))

    return bars.groupBy(
        "ticker", trunc("trading_date", period).alias(f"{period}_start")
    ).agg(
        min_by("open_price", date_if_not_null("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", date_if_not_null("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("bar_count"),
    )
