"""Ingestion audits: pending changes, late-arriving rows and revisions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tickerloom.functions.cleaning import clean_ticker, is_finite
from tickerloom.functions.dates import between_dates
from tickerloom.functions.windows import preceding_dates_window
from tickerloom.operators.calendar import ticker_dates
from tickerloom.operators.feed import coerce_bar_types, conform_feed
from tickerloom.operators.staging import deduplicate_bars, stage_ohlcv
from tickerloom.schemas import BAR_KEY


def reconcile_feed_with_raw(
    staged: DataFrame, quotes: DataFrame, start: date, end: date
) -> DataFrame:
    """Return bars in ``[start, end)`` that reloading ``quotes`` would add, remove or change."""
    stored_bars = deduplicate_bars(between_dates(staged, start, end)).select(
        *BAR_KEY, col("close_price").alias("stored_close"), lit(True).alias("is_stored")
    )
    feed_bars = (
        between_dates(stage_ohlcv(coerce_bar_types(conform_feed(quotes))), start, end)
        .groupBy(*BAR_KEY)
        .agg(F.max("close_price").alias("feed_close"))
        .filter(isnotnull("feed_close"))
    )
    change_type = (
        when(isnull("is_stored"), "added")
        .when(isnull("feed_close"), "removed")
        .when(~col("stored_close").eqNullSafe(col("feed_close")), "changed")
    )
    return (
        stored_bars.join(feed_bars, BAR_KEY, "full")
        .select(*BAR_KEY, change_type.alias("change"), "stored_close", "feed_close")
        .filter(isnotnull("change"))
    )


def audit_late_loads(staged: DataFrame) -> DataFrame:
    """Count the rows per load date that a 1-day and a 30-day lookback would miss.

    Lookbacks start from the watermark ``prior_mark``: the latest session loaded on any earlier day.
    """
    loads = staged.filter(isnotnull("loaded_at")).select(
        *BAR_KEY, col("loaded_at").cast("date").alias("load_date")
    )
    ticker_counts = (
        ticker_dates(loads, "load_date")
        .withColumn("is_new", col("load_date") == col("first_date"))
        .groupBy("load_date")
        .agg(count("*").alias("ticker_count"), count_if("is_new").alias("new_tickers"))
    )
    rows_per_session = loads.groupBy("load_date", "trading_date").agg(
        count("*").alias("rows")
    )
    load_stats = (
        rows_per_session.groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            F.min("trading_date").alias("oldest_date"),
            F.max("trading_date").alias("newest_date"),
        )
        .withColumn(
            "prior_mark", F.max("newest_date").over(preceding_dates_window("load_date"))
        )
    )

    def count_late_rows(lookback_days: int) -> Column:
        is_late = datediff("prior_mark", "trading_date") > lookback_days
        return F.sum(when(is_late, col("rows")).otherwise(0))

    return (
        rows_per_session.join(load_stats, "load_date")
        .groupBy(*load_stats.columns)
        .agg(
            count_late_rows(1).alias("beyond_1_day"),
            count_late_rows(30).alias("beyond_30_days"),
        )
        .join(ticker_counts, "load_date")
        .select(
            "load_date",
            "row_count",
            "ticker_count",
            "prior_mark",
            "beyond_1_day",
            "beyond_30_days",
            "oldest_date",
            "new_tickers",
        )
    )


def bar_version_history(landed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each bar's close and volume across snapshot dates.

    Absence from a snapshot does not expire a version. The current version has a null ``valid_to``.
    """
    version_window = Window.partitionBy("ticker", "bar_date").orderBy("snapshot_date")
    return (
        landed.filter(is_finite(col("close_px")))
        .groupBy(clean_ticker().alias("ticker"), "bar_date", "snapshot_date")
        .agg(F.max(struct("close_px", "volume")).alias("values"))
        .withColumn("earlier_values", lag("values").over(version_window))
        .filter(~col("values").eqNullSafe(col("earlier_values")))
        .select(
            "ticker",
            "bar_date",
            row_number().over(version_window).alias("version_no"),
            "values.*",
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(version_window).alias("valid_to"),
        )
    )
