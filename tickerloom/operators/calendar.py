"""Derive the market calendar from the data and align series to it.

A calendar has one row per date, about 260 a year regardless of the number of tickers, so it is
safe to collect or broadcast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    first,
    lead,
    lit,
    sequence,
    shiftright,
    unix_date,
    weekday,
    when,
)

from tickerloom.functions.windows import preceding_dates_window, series_window


def latest_date(df: DataFrame, column: str = "trading_date") -> date | None:
    return df.agg(F.max(column)).first()[0]


def distinct_dates(df: DataFrame, column: Column | str = "trading_date") -> list[date]:
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def coverage_by_ticker(df: DataFrame) -> DataFrame:
    """Return each ticker's ``row_count``, ``bar_count`` (distinct dates) and ``last_date``."""
    return (
        _build_date_bitmaps(df, "trading_date")
        .groupBy("ticker")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(bit_count("bits")).alias("bar_count"),
            F.max("last").alias("last_date"),
        )
    )


def ticker_dates(df: DataFrame, column: str = "trading_date") -> DataFrame:
    """Return each ticker's distinct dates with their ``next_date`` and its overall ``first_date``."""
    day = date_from_unix_date(col("word") * 64 + col("bit"))
    later_bits = expr("shiftrightunsigned(shiftrightunsigned(bits, bit), 1)")
    # Subtracting 1 flips the lowest set bit and all lower bits, so this is its 1-based position.
    days_to_next = bit_count(later_bits.bitwiseXOR(later_bits - 1))
    next_date = when(later_bits != 0, date_add(day, days_to_next))
    return (
        _build_date_bitmaps(df, column)
        .withColumn("next_word_start", lead("first").over(series_window(order="word")))
        .withColumn("first_date", first("first").over(series_window(order="word")))
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(bit_get("bits", "bit") == 1)
        .withColumns({column: day, "next_date": coalesce(next_date, "next_word_start")})
        .select("ticker", column, "next_date", "first_date")
    )


def _build_date_bitmaps(df: DataFrame, column: str) -> DataFrame:
    """Encode each ticker's dates as 64-day bitmaps to reduce shuffle size."""
    return df.groupBy("ticker", shiftright(unix_date(column), 6).alias("word")).agg(
        expr(f"bit_or(shiftleft(1L, unix_date({column}) & 63))").alias("bits"),
        count("*").alias("rows"),
        F.min(column).alias("first"),
        F.max(column).alias("last"),
    )


def numbered_calendar(df: DataFrame, column: str, is_session: Column) -> DataFrame:
    """Return distinct dates in ``column`` with exclusive and inclusive running session counts."""
    session_flag = is_session.cast("int")
    sessions_before = coalesce(
        F.sum(session_flag).over(preceding_dates_window(column)), lit(0)
    )
    return (
        df.select(column)
        .distinct()
        .withColumn("sessions_before", sessions_before)
        .withColumn("sessions_through", col("sessions_before") + session_flag)
    )


def market_calendar(bars: DataFrame) -> DataFrame:
    """Build a numbered calendar that counts each weekday with at least one bar as a session."""
    return numbered_calendar(bars, "trading_date", weekday("trading_date") < 5)


def forward_fill(
    df: DataFrame, calendar: DataFrame, column: str, past_last_row: bool = False
) -> DataFrame:
    """Forward-fill each row over the sessions from its date until the ticker's next row.

    In the output, ``column`` holds the session date. A ticker's last row covers only its own date,
    or the rest of the calendar if ``past_last_row`` is set. Cost scales with the output size, since
    tickers and dates are never cross joined.
    """
    sessions_through = col("sessions_through")
    last_row_end = (
        calendar.agg(F.max(sessions_through)).scalar()
        if past_last_row
        else sessions_through
    )
    sessions = calendar.filter(sessions_through > col("sessions_before")).select(
        sessions_through.alias("_session"), column
    )
    return (
        df.join(broadcast(calendar), column)
        .withColumn("_end", lead("sessions_before").over(series_window(order=column)))
        .withColumn("_end", coalesce("_end", last_row_end))
        .filter(col("_end") > col("sessions_before"))
        .withColumn("_session", explode(sequence(col("sessions_before") + 1, "_end")))
        .drop(column)
        .join(broadcast(sessions), "_session")
        .select(*df.columns)
    )
