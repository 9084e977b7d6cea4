"""Run the dashboard queries directly against a data folder.

The marts are computed on the fly. Latest-date panels process only the history that their
window frames require.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom import schemas
from tickerloom.operators import marts
from tickerloom.operators.calendar import latest_date
from tickerloom.operators.feed import select_tickers
from tickerloom.operators.incremental import select_with_context
from tickerloom.operators.indicators import SLOW_SESSIONS, close_to_close_returns
from tickerloom.operators.ranking import number_sorted_files
from tickerloom.operators.staging import deduplicate_bars
from tickerloom.reports import dashboard, export
from tickerloom.sources.folder import BENCHMARK, CHART_LIST, DataFolder
from tickerloom.sources.scratch import materialize, create_scratch_dir


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the as-of date and the counts of tickers, bars and staged rows."""
    return dashboard.dataset_summary(DataFolder(spark, data_dir).staged())


def ticker_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ticker with at least one bar, numbered in sorted order."""
    return dashboard.ticker_universe(DataFolder(spark, data_dir).staged())


def signals_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers on the latest date, strongest trend first, with close, return and volatility."""
    staged = DataFolder(spark, data_dir).staged()
    as_of = latest_date(staged)
    latest = materialize(_indicators_as_of(staged, as_of, SLOW_SESSIONS))
    return dashboard.signals_board(
        volatility=latest.select(*schemas.VOLATILITY.names),
        averages=latest.select(*schemas.MOVING_AVERAGES.names),
        returns=latest.select(*schemas.BAR_KEY, "daily_return_pct"),
        as_of=as_of,
    )


def volatility_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank tickers by ascending volatility on the latest date."""
    staged = DataFolder(spark, data_dir).staged()
    as_of = latest_date(staged)
    return dashboard.volatility_ranking(
        _indicators_as_of(staged, as_of, SLOW_SESSIONS), as_of
    )


def sector_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sectors by mean return on the latest date on which a mapped ticker traded."""
    data = DataFolder(spark, data_dir)
    staged, sectors = data.staged(), data.sectors()
    latest_dates = staged.groupBy("ticker").agg(
        F.max("trading_date").alias("trading_date")
    )
    as_of = latest_date(select_tickers(latest_dates, sectors))
    returns = _indicators_as_of(staged, as_of, context=1)
    return dashboard.sector_ranking(marts.sector_performance(returns, sectors), as_of)


def price_vs_averages(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Return one ticker's close and moving averages, ordered by date."""
    averages = marts.moving_averages(DataFolder(spark, data_dir).staged())
    return dashboard.price_vs_averages(averages, ticker)


def ticker_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative returns for the tickers on the chart list."""
    data = DataFolder(spark, data_dir)
    returns = close_to_close_returns(data.bars())
    return dashboard.ticker_cumulative_returns(returns, data.lists(CHART_LIST))


def sector_cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each sector's mean daily returns."""
    data = DataFolder(spark, data_dir)
    sector_performance = marts.sector_performance(
        close_to_close_returns(data.bars()), data.sectors()
    )
    return dashboard.sector_cumulative_returns(sector_performance)


def export_report_histories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all four sorted extracts and return the daily returns extract with row numbers."""
    data = DataFolder(spark, data_dir)
    export_columns = {
        c
        for key, columns in export.EXTRACTS.values()
        if key == "ticker"
        for c in columns
    }
    indicators = marts.ticker_indicators(data.bars())
    ticker_metrics = materialize(
        indicators.select(*schemas.BAR_KEY, *sorted(export_columns))
    )
    export_dir = output_dir or create_scratch_dir(spark, "extracts")
    extracts = export.export_histories(
        marts.split_into_marts(ticker_metrics, data.sectors()), export_dir
    )
    return number_sorted_files(extracts["daily_returns"], schemas.BAR_KEY)


def _indicators_as_of(staged: DataFrame, as_of: date | None, context: int) -> DataFrame:
    """Compute indicators at ``as_of``, valid for windows of up to ``context`` preceding bars."""
    recent_bars = (
        select_with_context(staged, as_of, context) if as_of else staged.limit(0)
    )
    return dashboard.latest_snapshot(
        marts.ticker_indicators(deduplicate_bars(recent_bars)), as_of
    )
