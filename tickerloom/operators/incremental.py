"""Incrementally recompute the rows of a windowed series that new data can affect.

Filtering the input by date is not enough: the first rows after the cutoff would lose their previous
close and have incomplete window frames. Each ticker therefore includes earlier bars as lookback
context, measured in bars because no fixed number of days is safe across a trading halt.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
)

from tickerloom.functions.dates import between_dates
from tickerloom.operators.calendar import latest_date
from tickerloom.operators.indicators import previous
from tickerloom.sources.scratch import materialize, materialized

_DAYS_IN_A_BIT_MASK = 63

# Combines the recent rows of all tickers with the older rows of selected tickers.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def high_water_slice(
    df: DataFrame, target: DataFrame, lookback_days: Sequence[int]
) -> DataFrame:
    """For each lookback, return rows dated at most that many days before the target's latest date.

    All tickers share one high-water mark. An empty target has none, so no rows are returned.
    """
    high_water_mark = lit(latest_date(target)).cast("date")
    return (
        df.filter(col("trading_date") >= date_sub(high_water_mark, max(lookback_days)))
        .select(explode(lit(list(lookback_days))).alias("lookback_days"), "*")
        .filter(col("trading_date") >= date_sub(high_water_mark, "lookback_days"))
    )


def select_with_context(df: DataFrame, cutoff: date, context: int) -> DataFrame:
    """Return rows on or after ``cutoff``, plus at least ``context`` earlier bars per ticker."""
    sparse_tickers = materialize(_find_tickers_lacking_context(df, cutoff, context))
    return _select_recent_or_listed(
        df, _context_start_date(cutoff, context), sparse_tickers
    )


@contextmanager
def recomputed(
    compute: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    changed: DataFrame,
    cutoff: date,
    context: int,
    combine: Combine = DataFrame.unionByName,
) -> Iterator[DataFrame]:
    """Yield rows of ``compute(*inputs)`` dated on or after ``cutoff`` or affected by a changed bar.

    ``compute`` may look back up to ``context`` bars in its first input. ``changed`` holds the
    ticker and date of every input row that is new since the last run. The result is lazy and
    only valid inside the ``with`` block.
    """
    late_keys = between_dates(changed, end=cutoff).select("ticker", "trading_date")
    sparse_tickers = _find_tickers_lacking_context(inputs[0], cutoff, context)
    with materialized(
        _late_date_ranges(
            late_keys.unionByName(sparse_tickers, allowMissingColumns=True)
        )
    ) as tickers:
        context_start = _context_start_date(cutoff, context)
        result = compute(
            *[
                _select_recent_or_listed(df, context_start, tickers, combine)
                for df in inputs
            ]
        )
        yield _filter_affected_rows(result, tickers, cutoff, context)


@contextmanager
def recomputed_before(
    compute: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    changed: DataFrame,
    cutoff: date,
    context: int,
) -> Iterator[DataFrame]:
    """Yield the :func:`recomputed` rows before ``cutoff``, using only tickers with late bars."""
    with materialized(_late_date_ranges(between_dates(changed, end=cutoff))) as tickers:
        result = compute(*[_select_older_rows(df, cutoff, tickers) for df in inputs])
        yield _filter_affected_rows(result, tickers, cutoff, context)


def recent_rows(df: DataFrame, cutoff: date, context: int) -> DataFrame:
    """Return the recent rows that :func:`recomputed` reads for every ticker."""
    return between_dates(df, _context_start_date(cutoff, context))


def _late_date_ranges(late_keys: DataFrame) -> DataFrame:
    return late_keys.groupBy("ticker").agg(
        F.min("trading_date").alias("_first_late"),
        F.max("trading_date").alias("_last_late"),
    )


def _filter_affected_rows(
    result: DataFrame, late_ranges: DataFrame, cutoff: date, context: int
) -> DataFrame:
    """Keep rows on or after ``cutoff``, or whose frame overlaps their ticker's late date range."""
    trading_date = col("trading_date")
    frame_start = coalesce("_frame_start", "_first_late")
    overlaps_late_range = (trading_date >= col("_first_late")) & (
        frame_start <= col("_last_late")
    )
    return (
        result.withColumn("_frame_start", previous("trading_date", context))
        .join(late_ranges, "ticker", "left")
        .filter((trading_date >= cutoff) | overlaps_late_range)
        .select(*result.columns)
    )


def _context_start_date(cutoff: date, context: int) -> date:
    """Return the lookback start date for a regularly traded ticker, allowing for holidays."""
    return cutoff - timedelta(days=min(context * 3 // 2 + 10, _DAYS_IN_A_BIT_MASK))


def _find_tickers_lacking_context(
    df: DataFrame, cutoff: date, context: int
) -> DataFrame:
    """Find tickers that trade on or after ``cutoff`` but have too few bars in the lookback."""
    age = datediff(lit(cutoff), "trading_date")
    # A bitmask with one bit per day counts distinct dates without shuffling the input rows.
    date_bitmask = bit_or(
        expr("CASE WHEN age > 0 THEN shiftleft(1L, age - 1) ELSE 0L END")
    )
    return (
        between_dates(df, _context_start_date(cutoff, context))
        .select("ticker", age.alias("age"))
        .groupBy("ticker")
        .agg(
            F.min("age").alias("newest_age"),
            bit_count(date_bitmask).alias("earlier_bars"),
        )
        .filter((col("newest_age") <= 0) & (col("earlier_bars") < context))
        .select("ticker")
    )


def _select_recent_or_listed(
    df: DataFrame,
    context_start: date,
    tickers: DataFrame,
    combine: Combine = DataFrame.unionByName,
) -> DataFrame:
    """Return all rows on or after ``context_start``, plus older rows for ``tickers`` only."""
    return combine(
        between_dates(df, context_start), _select_older_rows(df, context_start, tickers)
    )


def _select_older_rows(df: DataFrame, end: date, tickers: DataFrame) -> DataFrame:
    return between_dates(df, end=end).join(tickers, "ticker", "left_semi")
