"""Run data quality checks and audits against a data folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.operators import marts
from tickerloom.operators.feed import select_tickers
from tickerloom.operators.indicators import close_to_close_returns
from tickerloom.operators.staging import (
    OHLCV,
    STAGED_COLUMNS,
    deduplicate_bars,
    repartition_by_ticker,
)
from tickerloom.quality import checks, coverage, loads, prices, profile
from tickerloom.sources.folder import LOAD_LIST, RUN_DATE, DataFolder
from tickerloom.sources.quotes import resolve_date_range
from tickerloom.sources.scratch import materialize, create_scratch_dir


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 23 data quality checks on the staged bars and the four marts.

    The marts are derived on the fly, and Spark prunes the columns that are not checked.
    """
    data = DataFolder(spark, data_dir)
    # Repartition by ticker so that adjacent dates, which the checks aggregate, share a file.
    indicators = marts.ticker_indicators(
        materialize(deduplicate_bars(repartition_by_ticker(data.staged())))
    )
    derived_marts = marts.split_into_marts(indicators, data.sectors())
    return checks.quality_report({"staged_bars": data.staged(), **derived_marts})


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every null open, high, low, close or volume in the staged rows."""
    return checks.check_not_null(DataFolder(spark, data_dir).staged(), OHLCV)


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the staged rows and count their distinct versions."""
    return checks.check_unique_key(
        DataFolder(spark, data_dir).staged().select(*STAGED_COLUMNS)
    )


def check_return_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily returns that exceed 50 percent in either direction."""
    return checks.check_return_bounds(
        close_to_close_returns(DataFolder(spark, data_dir).bars())
    )


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw rows into accepted and rejected, and return the rejected rows with their reason."""
    raw = DataFolder(spark, data_dir).read("raw_bars")
    _, quarantined = prices.quarantine_bad_bars(
        raw, output_dir or create_scratch_dir(spark, "screened")
    )
    return quarantined.select(*schemas.TYPED_BARS.names, "reason")


def classify_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each price jump of more than 50 percent as a bad tick, a split or unexplained."""
    bars = DataFolder(spark, data_dir).bars("close_price", "adjusted_close_price")
    return prices.classify_price_jumps(bars)


def frozen_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of unchanged closes long enough to bring short-term volatility to zero."""
    return prices.frozen_price_runs(DataFolder(spark, data_dir).bars())


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing sessions to backfill within each ticker's history."""
    return coverage.find_session_gaps(DataFolder(spark, data_dir).staged())


def stale_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stale tickers, which no longer appear in the latest-date reports."""
    return coverage.find_stale_tickers(DataFolder(spark, data_dir).staged())


def sector_map_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose sector map entries are missing, unused, duplicated or conflicting."""
    data = DataFolder(spark, data_dir)
    return coverage.audit_sector_map(data.staged(), data.sectors())


def reconcile_feed_with_raw(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw bars that the reload for ``run_date`` would add, remove or change."""
    data = DataFolder(spark, data_dir)
    quotes = select_tickers(data.read("quote_feed"), data.lists(LOAD_LIST))
    return loads.reconcile_feed_with_raw(
        data.staged(), quotes, *resolve_date_range(end=run_date)
    )


def late_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving rows per load date that a fixed lookback would miss."""
    return loads.audit_late_loads(DataFolder(spark, data_dir).staged())


def bar_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's version history across the landed snapshots."""
    return loads.bar_version_history(DataFolder(spark, data_dir).read("landed_bars"))


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw table's numeric columns: null count, range, distinct count and median."""
    raw = DataFolder(spark, data_dir).read("raw_bars")
    return profile.profile_columns(raw, [*schemas.BAR_PRICES, "volume"])
