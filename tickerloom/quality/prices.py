"""Price audits: invalid bars, price jumps and stale closes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, isnotnull, isnull, least, trim, when

from tickerloom.functions.cleaning import any_null
from tickerloom.functions.prices import is_jump, simple_return
from tickerloom.operators.indicators import (
    FAST_SESSIONS,
    bar_number,
    close_to_close_returns,
    lead_by_ticker,
    previous,
)
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.scratch import store


def rejection_reason() -> Column:
    """Return the first validation rule that a raw row fails, or null for a valid row."""
    price_columns = ["open_px", "high_px", "low_px", "close_px"]
    has_key = (trim("ticker") != "") & isnotnull("bar_date")
    below_low = least("open_px", "close_px") < col("low_px")
    above_high = greatest("open_px", "close_px") > col("high_px")
    return (
        when(~has_key.eqNullSafe(True), "no_key")
        .when(any_null([*price_columns, "volume"]), "missing_value")
        .when((least(*price_columns) <= 0) | (col("volume") < 0), "not_positive")
        .when(below_low | above_high, "bad_range")
    )


def quarantine_bad_bars(raw: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid rows to ``<output_dir>/accepted`` and the rest to ``<output_dir>/quarantine``.

    Rows are unchanged, except that rejected ones gain a ``reason``. Returns both, read from disk.
    """
    validated = raw.withColumn("reason", rejection_reason())
    return (
        store(
            validated.filter(isnull("reason")).drop("reason"), f"{output_dir}/accepted"
        ),
        store(validated.filter(isnotnull("reason")), f"{output_dir}/quarantine"),
    )


def classify_price_jumps(bars: DataFrame) -> DataFrame:
    """Label each return that exceeds the return limit with its likely ``cause``.

    The cause is ``bad_tick`` if a close is not positive or an adjacent bar jumps in the opposite
    direction, ``split`` if the adjusted return is within the limit, and otherwise ``unexplained``.
    """
    close = col("close_price")
    prev_close = col("prev_close")
    daily_return = col("daily_return_pct")
    with_adjacent_closes = close_to_close_returns(bars).withColumns(
        {
            "second_prev_close": previous("close_price", 2),
            "next_close": lead_by_ticker("close_price"),
            "prev_adjusted": previous("adjusted_close_price"),
        }
    )

    def is_opposite_jump(end_price: Column, start_price: Column) -> Column:
        return is_jump(end_price, start_price) & (
            simple_return(end_price, start_price) * daily_return < 0
        )

    is_bad_tick = (
        (least(close, prev_close) <= 0)
        | is_opposite_jump(prev_close, col("second_prev_close"))
        | is_opposite_jump(col("next_close"), close)
    )
    adjusted_closes = col("adjusted_close_price"), col("prev_adjusted")
    cause = when(is_bad_tick, "bad_tick").when(~is_jump(*adjusted_closes), "split")
    return with_adjacent_closes.filter(is_jump()).select(
        *BAR_KEY,
        daily_return,
        simple_return(*adjusted_closes).alias("adjusted_return"),
        cause.otherwise("unexplained").alias("cause"),
    )


def frozen_price_runs(bars: DataFrame, min_bars: int = FAST_SESSIONS) -> DataFrame:
    """Find runs of at least ``min_bars`` (two or more) consecutive bars with the same close."""
    close = col("close_price")
    run_boundaries = bars.withColumns(
        {
            "number": bar_number(),
            "repeats": close.eqNullSafe(previous("close_price")),
            "is_repeated": close.eqNullSafe(lead_by_ticker("close_price")),
        }
    ).filter(close.isNotNull() & (col("repeats") != col("is_repeated")))
    # Only the first and last bar of each run remain, so a lag from the last bar gives the first.
    return (
        run_boundaries.withColumns(
            {
                "start_date": previous("trading_date"),
                "bar_count": (col("number") - previous("number") + 1).cast("bigint"),
            }
        )
        .filter(col("repeats") & (col("bar_count") >= min_bars))
        .select(
            "ticker",
            "start_date",
            col("trading_date").alias("end_date"),
            "bar_count",
            close,
        )
    )
