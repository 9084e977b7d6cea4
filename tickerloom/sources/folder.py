"""Access to a data folder, which stores each input table as ``<table>.parquet``.

Every ``queries`` module exposes its package's jobs as functions that take a session and a data
folder, for test runs and ad hoc analysis without a warehouse. They use the defaults below.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom import schemas
from tickerloom.operators.staging import deduplicate_bars, stage_ohlcv

RUN_DATE = date(2024, 12, 19)
LAST_REFRESH_DATE = date(2024, 12, 11)
TRAINING_END = date(2024, 7, 1)
BENCHMARK = "ZQINDEX"
# Index symbols requested in wide-format downloads.
INDEX_TICKERS = (
    "ZQINDEX",
    "ZQLARGE",
    "ZQSMALL",
    "ZQVALUE",
    "ZQGROWTH",
    "ZQYIELD",
    "ZQNORTH",
    "ZQSOUTH",
    "ZQFRESH",
    "ZQFADED",
    "ZQABSENT",
)

# List names in ``ticker_lists`` that select the tickers to load, land and chart.
LOAD_LIST = "load"
LANDING_LIST = "landing"
CHART_LIST = "chart"
WATCHLIST_PREFIX = "desk_"

_SCHEMAS = {
    "raw_bars": schemas.RAW_BARS,
    "quote_feed": schemas.QUOTE_FEED,
    "landed_bars": schemas.LANDED_BARS,
    "ticker_sectors": schemas.TICKER_SECTORS,
    "sector_lines": schemas.SECTOR_LINES,
    "ticker_lists": schemas.TICKER_LISTS,
}


@dataclass(frozen=True)
class DataFolder:
    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{str(self.root).rstrip('/')}/{table}.parquet"

    def pattern(self, table: str) -> str:
        """Return the table's path as a glob, since streaming sources reject a plain file path."""
        return f"{str(self.root).rstrip('/')}/{{{table}}}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[table]).parquet(self.path(table))

    def staged(self) -> DataFrame:
        return stage_ohlcv(self.read("raw_bars"))

    def bars(self, *columns: str) -> DataFrame:
        """Return the latest bar per ticker and date with ``columns`` (default: ``close_price``)."""
        return deduplicate_bars(self.staged(), columns or ["close_price"])

    def sectors(self) -> DataFrame:
        return self.read("ticker_sectors")

    def lists(self, *names: str) -> DataFrame:
        """Return the entries of the named ticker lists."""
        return self.read("ticker_lists").filter(col("list_name").isin(*names))
