"""Time series analytics derived from each ticker's price history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    desc,
    exists,
    explode,
    first,
    floor,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    last_day,
    least,
    lit,
    log,
    pmod,
    struct,
    unix_date,
    when,
)

from tickerloom.functions.prices import TICKS_PER_UNIT, simple_return
from tickerloom.functions.windows import series_window, cumulative_window
from tickerloom.operators.calendar import (
    forward_fill,
    market_calendar,
    numbered_calendar,
)
from tickerloom.operators.indicators import (
    SLOW_SESSIONS,
    bar_number,
    lead_by_ticker,
    previous,
    add_previous_close,
    filter_positive_prices,
    resample_bars,
)
from tickerloom.operators.rolling import rolling_sums
from tickerloom.schemas import BAR_KEY

# Detection thresholds: a 6-for-5 split and a dividend of 0.05% of the price.
_MIN_SPLIT_RATIO = 1.2
_MIN_DIVIDEND_YIELD = 0.0005
# Maximum duration of a bad tick in bars, and the fraction of its deviation that may remain
# for it to count as reverted.
_MAX_BAD_TICK_BARS = 5
_BAD_TICK_RESIDUAL_RATIO = 0.1
# Bars required on each side of an adjustment factor change to confirm it.
_CONFIRMING_BARS = 2


def adjusted_returns(bars: DataFrame) -> DataFrame:
    """Compute total returns from the adjusted close: daily as a fraction, cumulative in percent."""
    price_col = "adjusted_close_price"
    price = col(price_col)
    first_price = first(price_col).over(cumulative_window())
    return filter_positive_prices(bars, price_col).select(
        *BAR_KEY,
        price,
        simple_return(price, previous(price_col)).alias("adjusted_return"),
        (simple_return(price, first_price) * 100).alias("cumulative_return"),
    )


def corporate_actions(bars: DataFrame) -> DataFrame:
    """Infer splits and dividends from the adjusted close, since the feed does not provide them.

    The adjustment factor (adjusted close / close) changes permanently on an ex-date. Short-lived
    deviations are treated as bad ticks and dropped. A large change is a ``split`` into
    ``split_ratio`` new shares if the close moved more than the adjusted close. A small increase is
    a per-share ``dividend``, and any other change is a vendor ``restatement``. A change at either
    end of a ticker's history is indistinguishable from a bad tick and is marked ``unconfirmed``.
    """
    price_cols = ["close_price", "adjusted_close_price"]
    lag_cols = ["prev_close", "prev_adjusted"]
    close, adjusted, prev_close, prev_adjusted = (
        col(c).cast("double") for c in price_cols + lag_cols
    )
    step, action = col("step"), col("action")
    is_large_step = (step >= _MIN_SPLIT_RATIO) | (step <= 1 / _MIN_SPLIT_RATIO)
    is_adjusted_continuous = F.abs(log(adjusted / prev_adjusted)) < F.abs(
        log(close / prev_close)
    )
    confirming_bars = previous("ticker", _CONFIRMING_BARS), lead_by_ticker(
        "ticker", _CONFIRMING_BARS - 1
    )
    action_type = (
        when(isnull(confirming_bars[0]) | isnull(confirming_bars[1]), "unconfirmed")
        .when(is_large_step & is_adjusted_continuous, "split")
        .when(~is_large_step & (step > 1), "dividend")
        .otherwise("restatement")
    )
    return (
        _drop_adjustment_outliers(
            filter_positive_prices(filter_positive_prices(bars), "adjusted_close_price")
        )
        .withColumns(dict(zip(lag_cols, map(previous, price_cols))))
        .withColumn("step", (adjusted / close) / (prev_adjusted / prev_close))
        .withColumn("action", action_type)
        .filter(
            F.abs(step - 1)
            > _min_adjustment_step(close, adjusted, prev_close, prev_adjusted)
        )
        .select(
            "ticker",
            col("trading_date").alias("ex_date"),
            action,
            when(action == "split", step).alias("split_ratio"),
            when(action == "dividend", prev_close * (1 - 1 / step)).alias("dividend"),
        )
    )


def _drop_adjustment_outliers(bars: DataFrame) -> DataFrame:
    """Drop bars whose adjustment factor deviates from a recent value and soon reverts to it."""
    close, adjusted = (
        col(c).cast("double") for c in ("close_price", "adjusted_close_price")
    )
    log_factor = log(adjusted / close)

    def deviates_and_reverts(baseline: Column) -> Column:
        deviation = F.abs(log_factor - baseline)
        tolerance = _BAD_TICK_RESIDUAL_RATIO * deviation
        has_reverted = exists("after", lambda x: F.abs(x - baseline) < tolerance)
        return (deviation > _min_adjustment_step(close, adjusted)) & has_reverted

    frames = {"before": (-_MAX_BAD_TICK_BARS, -1), "after": (1, _MAX_BAD_TICK_BARS)}
    factor_cols = {
        n: collect_list(log_factor).over(series_window().rowsBetween(*f))
        for n, f in frames.items()
    }
    return (
        bars.withColumns(factor_cols)
        .filter(~exists("before", deviates_and_reverts))
        .drop(*factor_cols)
    )


def _min_adjustment_step(*prices: Column) -> Column:
    # Allow for up to half a tick of rounding error per price, which matters at very low prices.
    return _MIN_DIVIDEND_YIELD + 2 / TICKS_PER_UNIT / least(*prices)


def monthly_bars(bars: DataFrame) -> DataFrame:
    """Resample to monthly bars and add the return since the ticker's previous available month."""
    prev_close = lag("close_price").over(series_window(order="month_start"))
    monthly_return = simple_return(col("close_price"), prev_close)
    return resample_bars(bars, "month").withColumn("monthly_return", monthly_return)


def filled_price_panel(bars: DataFrame) -> DataFrame:
    """Forward-fill the close and its date over every market session in each ticker's date range."""
    close_date = when(isnotnull("close_price"), col("trading_date"))
    filled_bars = bars.withColumns(
        {
            "close_price": last("close_price", ignorenulls=True).over(
                cumulative_window()
            ),
            "price_date": F.max(close_date).over(cumulative_window()),
        }
    )
    panel = forward_fill(filled_bars, market_calendar(bars), "trading_date")
    return panel.withColumn(
        "is_filled", ~col("price_date").eqNullSafe(col("trading_date"))
    )


def closes_as_known(staged: DataFrame) -> DataFrame:
    """Return each ticker's point-in-time close as of the first day after each month with a load.

    Later loads and corrections are excluded to avoid look-ahead bias in backtests.
    """
    cutoff = date_add(last_day(col("loaded_at").cast("date")), 1)
    loaded_bars = staged.filter(isnotnull("loaded_at")).withColumn(
        "cutoff_date", cutoff
    )
    latest_closes = (
        loaded_bars.groupBy("cutoff_date", "ticker")
        .agg(F.max(struct("trading_date", "loaded_at", "close_price")).alias("bar"))
        .withColumn("bar", F.max("bar").over(cumulative_window(order="cutoff_date")))
        .select("cutoff_date", "ticker", "bar.trading_date", "bar.close_price")
    )
    cutoff_calendar = numbered_calendar(
        loaded_bars, "cutoff_date", is_session=lit(True)
    )
    return forward_fill(
        latest_closes, cutoff_calendar, "cutoff_date", past_last_row=True
    )


def trailing_highs_and_lows(bars: DataFrame, days: int = 365) -> DataFrame:
    """Compute the highest and lowest close of the preceding ``days`` and flag new highs and lows.

    Only bars with a positive close are included. A sliding window would rescan a year of closes
    for every bar, so dates are bucketed into spans of ``days`` instead. Each lookback is then a
    prefix of the current span plus a suffix of the previous one, and both use a running min/max.
    """
    epoch_day = unix_date("trading_date")
    span = floor(epoch_day / days)
    offset = pmod(epoch_day, lit(days))
    close = col("close_price")
    span_window = Window.partitionBy("ticker", "span").orderBy("trading_date")
    prefix_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    suffix_window = (
        Window.partitionBy("ticker", col("span") + col("spans_ahead"))
        .orderBy(offset.desc(), desc("spans_ahead"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prev_span_close = when(col("spans_ahead") == 1, close)
    return (
        filter_positive_prices(bars)
        .withColumn("span", span)
        .withColumns(
            {
                "high": F.max(close).over(prefix_window),
                "low": F.min(close).over(prefix_window),
            }
        )
        # Duplicate each bar so its close is also available in the next span's window partition.
        .withColumn("spans_ahead", explode(lit([0, 1])))
        .withColumns(
            {
                "prior_high": greatest(
                    "high", F.max(prev_span_close).over(suffix_window)
                ),
                "prior_low": least("low", F.min(prev_span_close).over(suffix_window)),
            }
        )
        .filter(col("spans_ahead") == 0)
        .select(
            *BAR_KEY,
            close,
            "prior_high",
            "prior_low",
            (close > col("prior_high")).eqNullSafe(True).alias("is_new_high"),
            (close < col("prior_low")).eqNullSafe(True).alias("is_new_low"),
        )
    )


def volume_spikes(
    bars: DataFrame, factor: int = 3, sessions: int = SLOW_SESSIONS
) -> DataFrame:
    """Return bars whose volume exceeds ``factor`` times the mean of the prior ``sessions`` bars."""
    # Cast to decimal to keep the comparison exact and avoid overflow for any bigint volume.
    volume, prev_volume = (
        col(c).cast("decimal(19, 0)") for c in ("volume", "prev_volume")
    )
    total = col(f"earlier_total_{sessions}")
    count = col(f"earlier_count_{sessions}")
    avg_volume = total.cast("double") / count
    numbered = add_previous_close(bars).withColumns(
        {"prev_volume": previous("volume"), "number": bar_number()}
    )
    return (
        rolling_sums(numbered, "earlier", prev_volume, [sessions])
        .filter(
            (col("number") > sessions) & (total > 0) & (volume * count > total * factor)
        )
        .select(
            *BAR_KEY,
            "volume",
            avg_volume.alias("usual_volume"),
            (col("volume") / avg_volume).alias("volume_ratio"),
            simple_return(col("close_price"), col("prev_close")).alias(
                "daily_return_pct"
            ),
        )
    )
