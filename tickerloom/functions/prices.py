"""Column expressions for price calculations.

Prices and their differences are exact decimals. Ratios are doubles, and an undefined ratio is
null instead of an error.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, rint, try_divide, when

SESSIONS_PER_YEAR = 252
# A daily return beyond this threshold is far more often a feed error or a split than a real move.
RETURN_LIMIT = 0.5
TICKS_PER_UNIT = 10_000


def price_change(close: Column, prev_close: Column) -> Column:
    return close - prev_close


def simple_return(close: Column, prev_close: Column) -> Column:
    """Return ``(close - prev_close) / prev_close``, or null if ``prev_close`` is null or zero."""
    return try_divide(to_ticks(price_change(close, prev_close)), to_ticks(prev_close))


def log_return(close: Column, prev_close: Column) -> Column:
    """Return ``ln(close / prev_close)``, or null if the ratio is undefined or not positive."""
    return log(try_divide(to_ticks(close), to_ticks(prev_close)))


def to_ticks(price: Column) -> Column:
    """Convert a price to a whole number of ticks (ten-thousandths), stored as a double.

    Dividing whole numbers rounds only once, so equal price ratios produce equal doubles and
    ties are preserved.
    """
    return rint(price.cast("double") * TICKS_PER_UNIT)


def mean_price(total: Column, count: Column) -> Column:
    """Return the double nearest to the exact decimal ``total / count``, or null for no prices.

    Intended for reporting. Use :func:`is_greater_mean` to compare means.
    """
    ticks = to_ticks(total)
    tick_mean = try_divide(ticks, count * TICKS_PER_UNIT)
    # Decimal division is slow, so use it only when a double cannot hold the ticks exactly.
    return when(F.abs(ticks) < 2**50, tick_mean).otherwise(
        try_divide(total, count).cast("double")
    )


def price_to_average(close: Column, sma: Column) -> Column:
    """Return ``close / sma``, or null if the moving average is not positive."""
    return when(sma > 0, close.cast("double") / sma)


def is_greater_mean(
    left: tuple[Column, Column], right: tuple[Column, Column]
) -> Column:
    """Check ``left > right`` without rounding. Each mean is a (decimal total, count) pair."""
    (left_total, left_count), (right_total, right_count) = left, right
    return left_total * right_count > right_total * left_count


def golden_cross_signal(
    fast: tuple[Column, Column], slow: tuple[Column, Column]
) -> Column:
    """Return 1 while the fast moving average exceeds the slow one, else 0 (ties and nulls too)."""
    return when(is_greater_mean(fast, slow), 1).otherwise(0)


def annualize(stddev: Column, periods: int = SESSIONS_PER_YEAR) -> Column:
    """Annualize a per-session standard deviation."""
    return stddev * periods**0.5


def is_jump(
    close: Column | str = "close_price",
    prev_close: Column | str = "prev_close",
    limit: float = RETURN_LIMIT,
) -> Column:
    """Check if the absolute return exceeds ``limit``, using exact decimals; null if undefined."""
    close, prev_close = (
        col(c) if isinstance(c, str) else c for c in (close, prev_close)
    )
    return when(
        prev_close != 0,
        F.abs(price_change(close, prev_close))
        > F.abs(prev_close) * Decimal(str(limit)),
    )


def round_for_ranking(value: Column | str) -> Column:
    """Round a metric to nine decimals so that floating-point noise does not affect ranking."""
    return F.round(value, 9)
