"""Trend analytics: crossovers, signal backtests, market breadth and exponential indicators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    product,
    when,
)

from tickerloom.functions.prices import (
    SESSIONS_PER_YEAR,
    is_greater_mean,
    simple_return,
)
from tickerloom.functions.windows import preceding_dates_window
from tickerloom.operators.indicators import (
    FAST_SESSIONS,
    SLOW_SESSIONS,
    bar_number,
    close_sum_and_count,
    lead_by_ticker,
    previous,
    filter_positive_prices,
)
from tickerloom.operators.marts import ticker_indicators
from tickerloom.operators.sectors import direction_counts
from tickerloom.operators.series import SeriesBlock, map_series, pack_series
from tickerloom.schemas import BAR_KEY

# EWMA decay factor: the weight on the previous day's variance. 0.94 is standard for daily data.
VARIANCE_DECAY = 0.94


def crossover_events(bars: DataFrame) -> DataFrame:
    """Find moving average crossovers, with the return from each crossover to the next.

    Crossovers before the slow average has a full window are warm-up artifacts and are excluded.
    """
    signal = col("golden_cross_signal")
    close = col("close_price")
    crossovers = (
        ticker_indicators(filter_positive_prices(bars))
        .withColumns(
            {"prev_signal": previous("golden_cross_signal"), "number": bar_number()}
        )
        .filter((col("number") > SLOW_SESSIONS) & (signal != col("prev_signal")))
    )
    return crossovers.select(
        *BAR_KEY,
        when(signal == 1, "golden").otherwise("death").alias("direction"),
        close,
        lead_by_ticker("trading_date").alias("next_date"),
        simple_return(lead_by_ticker("close_price"), close).alias("return_to_next"),
    )


def signal_performance(bars: DataFrame) -> DataFrame:
    """Compare the trend signal's return with buy-and-hold for each ticker, in percent.

    The position is held for a bar if the signal was on at the previous close. Transaction costs
    are ignored.
    """
    is_held = col("prev_signal") == 1
    growth_factor = product(when(is_held, 1 + col("daily_return_pct")).otherwise(1))
    first_close = min_by("close_price", "trading_date")
    last_close = max_by("close_price", "trading_date")
    return (
        ticker_indicators(filter_positive_prices(bars))
        .withColumn("prev_signal", previous("golden_cross_signal"))
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            count_if(is_held).alias("held_count"),
            ((growth_factor - 1) * 100).alias("signal_return"),
            (simple_return(last_close, first_close) * 100).alias("hold_return"),
        )
    )


def market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancer, decliner and uptrend counts, and the advance-decline line."""
    is_above_average = is_greater_mean(
        (col("close_price"), lit(1)), close_sum_and_count(SLOW_SESSIONS)
    )
    net_advances = col("advancing_count") - col("declining_count")
    prior_net_advances = coalesce(
        F.sum(net_advances).over(preceding_dates_window()), lit(0)
    )
    return (
        ticker_indicators(bars)
        .groupBy("trading_date")
        .agg(
            *direction_counts(),
            count_if(is_above_average).alias("above_average_count"),
            F.sum("golden_cross_signal").alias("golden_cross_count"),
        )
        .select(
            "trading_date",
            "ticker_count",
            "advancing_count",
            "declining_count",
            (prior_net_advances + net_advances).alias("advance_decline_line"),
            "above_average_count",
            "golden_cross_count",
        )
    )


def exponential_indicators(bars: DataFrame) -> DataFrame:
    """Compute EMAs and annualized EWMA volatility over each ticker's full history."""
    return map_series(
        pack_series(filter_positive_prices(bars), "close_price"),
        _exponential_kernel,
        "ticker string, trading_date date, ema_7 double, ema_30 double, ewma_volatility double",
    )


def _exponential_kernel(block: SeriesBlock) -> dict:
    closes, valid_mask = block.in_sequence()
    closes[~valid_mask] = 1
    variance = np.full(closes.shape, np.nan)
    variance[:, 1:] = _compute_ema(
        np.log(closes[:, 1:] / closes[:, :-1]) ** 2, 1 - VARIANCE_DECAY
    )
    return {
        "ticker": pa.array(block.keys).take(np.nonzero(valid_mask)[0]),
        "trading_date": block.days,
        "ema_7": _compute_ema(closes, 2 / (FAST_SESSIONS + 1))[valid_mask],
        "ema_30": _compute_ema(closes, 2 / (SLOW_SESSIONS + 1))[valid_mask],
        "ewma_volatility": np.ma.masked_invalid(
            np.sqrt(SESSIONS_PER_YEAR * variance[valid_mask])
        ),
    }


def _compute_ema(values: np.ndarray, alpha: float) -> np.ndarray:
    """Compute each row's EMA with smoothing factor ``alpha``, seeded with its first value."""
    ema = values.T.copy()
    for prev, current in zip(ema, ema[1:]):
        current[:] = prev + alpha * (current - prev)
    return ema.T
