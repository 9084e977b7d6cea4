"""Dry runs of the batch jobs on a data folder.

Each runs the real job against a scratch warehouse and returns its stored output. The data folder
is never modified.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom import schemas
from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators import incremental
from tickerloom.operators.staging import stage_ohlcv
from tickerloom.plans import build, daily, ingest, marts, sector_map
from tickerloom.sources.changes import materialize_view
from tickerloom.sources.folder import (
    LANDING_LIST,
    LAST_REFRESH_DATE,
    LOAD_LIST,
    RUN_DATE,
    DataFolder,
)
from tickerloom.sources.landing import read_snapshots
from tickerloom.sources.scratch import create_scratch_dir
from tickerloom.sources.warehouse import (
    RAW_TABLE,
    SECTOR_TABLE,
    STAGED_VIEW,
    ScratchWarehouse,
    Warehouse,
    scan_source,
)


def land_quote_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Land and return a snapshot of the last year of quotes for the landing list's tickers."""
    folder = DataFolder(spark, data_dir)
    landing_root = create_scratch_dir(spark, "landing")
    tickers = folder.lists(LANDING_LIST)
    ingest.land_quotes(
        spark, folder.path("quote_feed"), landing_root, tickers, end=run_date
    )
    return read_snapshots(spark, landing_root)


def reload_raw_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw table after reloading its last year from the feed."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(folder)
    ingest.reload_raw_bars(
        warehouse, folder.path("quote_feed"), folder.lists(LOAD_LIST), run_date
    )
    return scan_source(warehouse.read(RAW_TABLE))


def backfill_raw_bars(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw table after backfilling its last year's missing bars from the feed."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(folder)
    ingest.backfill_raw_bars(
        warehouse, folder.path("quote_feed"), folder.lists(LOAD_LIST), run_date
    )
    return scan_source(warehouse.read(RAW_TABLE))


def append_landed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after appending the latest landed snapshot."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(folder)
    ingest.append_newest_snapshot(
        warehouse, read_snapshots(spark, folder.path("landed_bars"))
    )
    return scan_source(warehouse.read(RAW_TABLE))


def upsert_landed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after upserting all landed snapshots."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(folder)
    ingest.upsert_landed_bars(
        warehouse, read_snapshots(spark, folder.path("landed_bars"))
    )
    return scan_source(warehouse.read(RAW_TABLE))


def compact_raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table deduplicated to the latest version of each bar, with version counts."""
    target = ingest.create_bronze_table(ScratchWarehouse(spark))
    ingest.compact_raw_bars(DataFolder(spark, data_dir).read("raw_bars"), target)
    return target.read().select(*schemas.RAW_BARS.names, "version_count")


def load_sector_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector table after loading it from the manually maintained CSV file."""
    warehouse = ScratchWarehouse(spark)
    sector_map.load_sector_seed(
        warehouse, DataFolder(spark, data_dir).read("sector_lines")
    )
    return warehouse.read(SECTOR_TABLE).select(*schemas.TICKER_SECTORS.names)


def stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw bars, rename their columns and publish the session view ``staged_bars``."""
    raw_df = scan_source(
        spark.read.parquet(DataFolder(spark, data_dir).path("raw_bars"))
    )
    return materialize_view(stage_ohlcv(raw_df), STAGED_VIEW)


def build_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of price changes and returns."""
    warehouse = _build_scratch_warehouse(DataFolder(spark, data_dir), "daily_returns")
    return marts.DAILY_RETURNS.read(warehouse)


def build_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of 7- and 30-session moving averages."""
    warehouse = _build_scratch_warehouse(DataFolder(spark, data_dir), "moving_averages")
    return marts.MOVING_AVERAGES.read(warehouse)


def build_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the volatility and trend signal mart from its two upstream marts."""
    warehouse = _build_scratch_warehouse(
        DataFolder(spark, data_dir), *marts.VOLATILITY.inputs, "volatility"
    )
    return marts.VOLATILITY.read(warehouse)


def build_sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sector returns and breadth mart from daily returns and the sector map."""
    mart = marts.SECTOR_PERFORMANCE
    return mart.read(
        _build_scratch_warehouse(DataFolder(spark, data_dir), *mart.inputs, mart.name)
    )


def build_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole warehouse and return each model's size and date range."""
    warehouse = _build_scratch_warehouse(DataFolder(spark, data_dir), *build.MODELS)
    return build.describe_models(build.published_models(warehouse))


def remap_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector mart after restating it with the new version of the sector file."""
    folder = DataFolder(spark, data_dir)
    mart = marts.SECTOR_PERFORMANCE
    warehouse = _build_scratch_warehouse(folder, *mart.inputs, mart.name)
    sector_map.remap_sectors(warehouse, folder.read("sector_lines"))
    return mart.read(warehouse).select(
        *mart.key,
        "ticker_count",
        "avg_daily_return_pct",
        "advancing_count",
        "declining_count"
    )


def daily_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily job on a fully built warehouse and return each bar's key metrics."""
    folder = DataFolder(spark, data_dir)
    warehouse = create_imported_warehouse(folder)
    build.build_models(warehouse, sectors=folder.sectors())
    daily.daily_run(
        warehouse,
        folder.path("quote_feed"),
        folder.lists(LOAD_LIST),
        run_date,
        retry_delay_seconds=0,
    )
    return read_key_metrics(warehouse)


def high_water_slice(
    spark: SparkSession, data_dir: str, last_refresh: date = LAST_REFRESH_DATE
) -> DataFrame:
    """Return the staged rows that the marts' lookback windows alone select after ``last_refresh``."""
    staged_df = DataFolder(spark, data_dir).staged()
    existing_df = staged_df.filter(
        col("loaded_at") < timestamp_ntz_literal(last_refresh)
    )
    lookbacks = sorted({mart.lookback_days for mart in marts.MARTS.values()})
    closes_df = staged_df.select(*schemas.BAR_KEY, "close_price")
    return incremental.high_water_slice(closes_df, existing_df, lookbacks)


def create_imported_warehouse(folder: DataFolder) -> Warehouse:
    """Create a scratch warehouse with a copy of the folder's raw table, for jobs that modify it."""
    warehouse = ScratchWarehouse(folder.spark)
    ingest.import_raw_bars(warehouse, folder.read("raw_bars"))
    return warehouse


def read_key_metrics(warehouse: Warehouse) -> DataFrame:
    """Read the close, return, 30-session average and 30-session volatility from the marts."""
    long_window_cols = ["sma_30", "annualized_volatility_30d"]
    volatility_df = marts.VOLATILITY.read(warehouse).select(
        *schemas.BAR_KEY, *long_window_cols
    )
    return (
        marts.DAILY_RETURNS.read(warehouse)
        .select(*schemas.BAR_KEY, "close_price", "daily_return_pct")
        .join(volatility_df.hint("merge"), schemas.BAR_KEY)
    )


def _build_scratch_warehouse(folder: DataFolder, *models: str) -> Warehouse:
    """Build ``models`` in a scratch warehouse, reading the folder's raw bars in place."""
    warehouse = ScratchWarehouse(folder.spark)
    raw_table = warehouse.link_raw_files(folder.path("raw_bars"))
    build.build_models(warehouse, [STAGED_VIEW, *models], folder.sectors(), raw_table)
    return warehouse
