"""Date filters with partition pruning, and load timestamp helpers."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, month, year

# Partition column of stored tables: the row's date as yyyymm, or 0 if the date is null.
MONTH_KEY = "month_key"
UNDATED = 0
# Stored tables also expose each row's file write time. Filtering on it enables file skipping.
WRITTEN_AT = "written_at"


def month_key(day: Column | str) -> Column:
    return coalesce(year(day) * 100 + month(day), lit(UNDATED))


def month_key_of(day: date) -> int:
    return day.year * 100 + day.month


def between_dates(
    df: DataFrame,
    start: date | None = None,
    end: date | None = None,
    column: str = "trading_date",
) -> DataFrame:
    """Filter to dates in ``[start, end)``, pruning month partitions on stored tables."""
    is_partitioned = MONTH_KEY in df.columns
    if start is not None:
        df = df.filter(col(column) >= start)
        if is_partitioned:
            df = df.filter(col(MONTH_KEY) >= month_key_of(start))
    if end is not None:
        df = df.filter(col(column) < end)
        if is_partitioned:
            df = df.filter(col(MONTH_KEY) <= month_key_of(end - timedelta(days=1)))
    return df


def on_dates(
    df: DataFrame, days: list[date], column: str = "trading_date"
) -> DataFrame:
    """Filter to the dates in ``days``, pruning month partitions on stored tables."""
    if MONTH_KEY in df.columns:
        df = df.filter(col(MONTH_KEY).isin(sorted({month_key_of(day) for day in days})))
    return df.filter(is_one_of(days, column))


def is_one_of(days: list[date], column: str = "trading_date") -> Column:
    """Build an ``IN`` predicate in one JVM call; ``isin`` makes several calls per date."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"{column} IN ({date_literals})" if days else "false")


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the session or system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def with_loaded_at(df: DataFrame) -> DataFrame:
    """Set ``loaded_at`` to the current UTC time. Downstream jobs use it to find new rows."""
    return df.withColumn("loaded_at", timestamp_ntz_literal(utc_now()))
