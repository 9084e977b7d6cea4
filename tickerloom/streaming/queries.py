"""Trial runs of the streaming jobs, using a data folder as the file source."""

from pyspark.sql import DataFrame, SparkSession

from tickerloom import schemas
from tickerloom.plans.build import build_models
from tickerloom.plans.queries import create_imported_warehouse, read_key_metrics
from tickerloom.sources.folder import DataFolder
from tickerloom.sources.warehouse import ScratchWarehouse
from tickerloom.streaming import ingest, signals, summaries
from tickerloom.streaming.arrivals import Arrivals


def stream_refresh_on_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, stream in the landed snapshots, and return each bar's key metrics."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(data_folder)
    build_models(warehouse, sectors=data_folder.sectors())
    ingest.refresh_on_arrival(warehouse, Arrivals(data_folder.pattern("landed_bars")))
    return read_key_metrics(warehouse)


def stream_ingest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quote feed and return the deduplicated raw bars."""
    quote_files = Arrivals(DataFolder(spark, data_dir).pattern("quote_feed"))
    raw_table = ingest.ingest_quotes(ScratchWarehouse(spark), quote_files)
    return raw_table.read().select(*schemas.TYPED_BARS.names)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of rows, null keys and missing values per hour of load time."""
    hourly_table = ingest.track_load_quality(
        ScratchWarehouse(spark), _get_raw_file_source(spark, data_dir)
    )
    return hourly_table.read().select(*ingest.HOURLY_LOADS.names)


def stream_latest_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest close, return, moving averages and trend signal."""
    signals_table = signals.track_latest_signals(
        ScratchWarehouse(spark), _get_raw_file_source(spark, data_dir)
    )
    return signals_table.read().select(*signals.LATEST_SIGNALS.names)


def stream_return_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open alerts for price moves exceeding 50 percent."""
    alerts_table = summaries.track_return_alerts(
        ScratchWarehouse(spark), _get_raw_file_source(spark, data_dir)
    )
    return alerts_table.read().select(*summaries.OPEN_ALERTS.names)


def stream_sector_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's daily traded volume and value."""
    turnover_table = summaries.track_sector_turnover(
        ScratchWarehouse(spark),
        _get_raw_file_source(spark, data_dir),
        DataFolder(spark, data_dir).sectors(),
    )
    return turnover_table.read().select(*summaries.SECTOR_TURNOVER.names)


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's weekly bars."""
    weekly_table = summaries.track_weekly_bars(
        ScratchWarehouse(spark), _get_raw_file_source(spark, data_dir)
    )
    return weekly_table.read().select(*summaries.WEEKLY_BARS.names)


def _get_raw_file_source(spark: SparkSession, data_dir: str) -> Arrivals:
    return Arrivals(DataFolder(spark, data_dir).pattern("raw_bars"))
