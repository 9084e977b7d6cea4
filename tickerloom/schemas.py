"""Schema definitions for all input and stored tables.

All columns are nullable. Keys and required values are checked by :mod:`tickerloom.quality`
instead of being enforced on load, so one invalid row never fails a whole day's load.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
PRICE = DecimalType(18, 4)
MONEY = DecimalType(38, 4)


def schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


BAR_KEY = ["ticker", "trading_date"]
BAR_PRICES = ["open_px", "high_px", "low_px", "close_px", "adjusted_close"]
QUOTE_FIELDS = ["open_px", "high_px", "low_px", "close_px", "adj_close", "volume"]

QUOTE_FEED = schema(ticker=TEXT, quote_ts=TIME, **dict.fromkeys(QUOTE_FIELDS, DOUBLE))
LANDED_BARS = schema(
    ticker=TEXT,
    bar_date=DATE,
    **dict.fromkeys(BAR_PRICES, DOUBLE),
    volume=LONG,
    snapshot_date=DATE
)
TYPED_BARS = schema(
    ticker=TEXT, bar_date=DATE, **dict.fromkeys(BAR_PRICES, PRICE), volume=LONG
)
RAW_BARS = schema(TYPED_BARS, loaded_at=TIME)
# Each stored raw row also records its source snapshot and how many rows were compacted into it.
STORED_RAW_BARS = schema(RAW_BARS, snapshot_date=DATE, version_count=LONG)

TICKER_SECTORS = schema(ticker=TEXT, company_name=TEXT, sector=TEXT, industry=TEXT)
SECTOR_LINES = schema(line_id=LONG, line_text=TEXT)
TICKER_LISTS = schema(list_name=TEXT, ticker=TEXT)

DAILY_RETURNS = schema(
    ticker=TEXT,
    trading_date=DATE,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    volume=LONG,
    prev_close=PRICE,
    price_change=DecimalType(19, 4),
    daily_return_pct=DOUBLE,
    daily_log_return=DOUBLE,
)
MOVING_AVERAGES = schema(
    ticker=TEXT,
    trading_date=DATE,
    close_price=PRICE,
    sma_7=DOUBLE,
    sma_30=DOUBLE,
    price_to_sma_7=DOUBLE,
    price_to_sma_30=DOUBLE,
)
VOLATILITY = schema(
    ticker=TEXT,
    trading_date=DATE,
    close_price=PRICE,
    sma_7=DOUBLE,
    sma_30=DOUBLE,
    annualized_volatility_30d=DOUBLE,
    annualized_volatility_7d=DOUBLE,
    golden_cross_signal=INT,
)
SECTOR_PERFORMANCE = schema(
    sector=TEXT,
    trading_date=DATE,
    ticker_count=LONG,
    avg_daily_return_pct=DOUBLE,
    avg_log_return=DOUBLE,
    advancing_count=LONG,
    declining_count=LONG,
    best_return_pct=DOUBLE,
    worst_return_pct=DOUBLE,
    return_dispersion=DOUBLE,
    breadth_pct=DOUBLE,
)

MISSING_TICKERS = schema(ticker=TEXT, reason=TEXT, feed_rows=LONG)
QUALITY_REPORT = schema(
    model=TEXT, check_name=TEXT, column_name=TEXT, failures=LONG, passed=BooleanType()
)
STORED_QUALITY_REPORT = schema(QUALITY_REPORT, run_date=DATE)
