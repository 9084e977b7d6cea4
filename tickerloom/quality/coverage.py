"""Completeness audits for missing sessions, stale tickers and sector map entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    struct,
    when,
)

from tickerloom.operators.calendar import (
    coverage_by_ticker,
    market_calendar,
    ticker_dates,
)


def find_session_gaps(staged_df: DataFrame) -> DataFrame:
    """Return each gap of missing market sessions between a ticker's consecutive bars."""
    calendar_df = market_calendar(staged_df)
    gap_start_df = calendar_df.select(
        col("trading_date").alias("last_seen"), "sessions_through"
    )
    gap_end_df = calendar_df.select(
        col("trading_date").alias("next_seen"), "sessions_before"
    )
    missing_sessions = col("sessions_before") - col("sessions_through")
    return (
        ticker_dates(staged_df)
        .withColumnsRenamed({"trading_date": "last_seen", "next_date": "next_seen"})
        .join(broadcast(gap_start_df), "last_seen")
        .join(broadcast(gap_end_df), "next_seen")
        .filter(missing_sessions > 0)
        .select(
            "ticker",
            "last_seen",
            "next_seen",
            missing_sessions.alias("missing_sessions"),
        )
    )


def find_stale_tickers(staged_df: DataFrame) -> DataFrame:
    """Return the tickers with no bar on the latest date, with their last bar and its age in days."""
    as_of = staged_df.agg(F.max("trading_date")).scalar()
    return (
        staged_df.groupBy("ticker")
        .agg(F.max(struct("trading_date", "loaded_at", "close_price")).alias("last"))
        .select(
            "ticker",
            col("last.trading_date").alias("last_date"),
            col("last.close_price").alias("last_close"),
            datediff(as_of, "last.trading_date").alias("days_behind"),
        )
        .filter(col("days_behind") > 0)
    )


def audit_sector_map(staged_df: DataFrame, sectors_df: DataFrame) -> DataFrame:
    """Return the tickers the sector mart would drop, double-count or leave without a sector."""
    mapping_stats_df = (
        sectors_df.filter(isnotnull("ticker"))
        .groupBy("ticker")
        .agg(
            count("*").alias("map_rows"),
            bool_or(isnull("sector")).alias("lacks_sector"),
            (F.min("sector") != F.max("sector")).alias("disagrees"),
        )
    )
    issue = (
        when(col("map_rows") == 0, "unmapped")
        .when(col("bar_count") == 0, "no_bars")
        .when(col("lacks_sector"), "no_sector")
        .when(col("disagrees"), "conflicting")
        .when(col("map_rows") > 1, "repeated")
    )
    return (
        coverage_by_ticker(staged_df)
        .join(mapping_stats_df, "ticker", "full")
        .fillna(0, ["bar_count", "map_rows"])
        .select("ticker", issue.alias("issue"), "bar_count", "map_rows")
        .filter(isnotnull("issue"))
    )
