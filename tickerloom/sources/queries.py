"""Queries over the vendor downloads in a data folder."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickerloom.operators import feed
from tickerloom.sources.folder import (
    INDEX_TICKERS,
    LANDING_LIST,
    LOAD_LIST,
    RUN_DATE,
    DataFolder,
)
from tickerloom.sources.quotes import resolve_date_range, filter_quotes_by_date

log = logging.getLogger(__name__)


def unpivot_wide_quotes(
    spark: SparkSession, data_dir: str, tickers: Sequence[str] = INDEX_TICKERS
) -> DataFrame:
    """Unpivot wide-format downloads into one conformed bar per download, ticker and session."""
    wide_quotes = spark.read.parquet(DataFolder(spark, data_dir).path("wide_quotes"))
    quotes, missing = feed.unpivot_quotes(wide_quotes, tickers)
    if missing:
        log.warning("the download has no column for: %s", ", ".join(missing))
    return feed.conform_feed(feed.drop_missing_close(quotes), keep=["download_id"])


def missing_tickers(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find tickers on the load and landing lists with no valid quote in the last year."""
    data = DataFolder(spark, data_dir)
    quotes = filter_quotes_by_date(
        data.read("quote_feed"), *resolve_date_range(end=run_date)
    )
    return feed.missing_tickers(data.lists(LOAD_LIST, LANDING_LIST), quotes)
