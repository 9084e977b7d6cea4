"""Reshape and conform vendor quotes into bars."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, inline, lit, struct, when
from pyspark.sql.types import StructType

from tickerloom.functions.cleaning import nan_to_null, to_price, to_volume
from tickerloom.schemas import BAR_PRICES, QUOTE_FIELDS

# A short sequence of symbols, or a DataFrame with a ``ticker`` column for lists of any size.
Tickers = Sequence[str] | DataFrame

# Maps vendor column headers to feed column names. Either form is accepted as input.
VENDOR_COLUMN_MAP = {
    "Date": "quote_ts",
    "Open": "open_px",
    "High": "high_px",
    "Low": "low_px",
    "Close": "close_px",
    "Adj Close": "adj_close",
    "Volume": "volume",
}


class NoQuotesError(ValueError):
    """Raised when a load finds no quotes, before any data is modified."""


def feed_name(title: str) -> str:
    """Map a vendor column header to its feed column name, ignoring case."""
    return VENDOR_COLUMN_MAP.get(title.title(), title.lower())


def create_ticker_df(spark: SparkSession, tickers: Tickers) -> DataFrame:
    if isinstance(tickers, DataFrame):
        return tickers.select("ticker")
    symbols = lit(list(tickers)).cast("array<string>")
    return spark.range(1).select(explode(symbols).alias("ticker"))


def select_tickers(df: DataFrame, tickers: Tickers) -> DataFrame:
    """Filter rows by exact match on ``tickers``, ignoring unknown and duplicate entries."""
    if isinstance(tickers, DataFrame):
        # Skip deduplication: Spark cannot split a skewed join key directly after an aggregation.
        return df.join(tickers.select("ticker"), "ticker", "left_semi").select(
            *df.columns
        )
    return df.filter(col("ticker").isin(list(tickers)))


def ticker_columns(wide_df: DataFrame, tickers: Iterable[str]) -> dict[str, str]:
    """Map each requested ticker to its struct column, if present, ignoring case."""
    struct_columns = {
        f.name.upper(): f.name
        for f in wide_df.schema
        if isinstance(f.dataType, StructType)
    }
    return {
        ticker: struct_columns[ticker.upper()]
        for ticker in tickers
        if ticker.upper() in struct_columns
    }


def unpivot_quotes(
    wide_df: DataFrame, tickers: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Unpivot per-ticker struct columns into one quote per input row and ticker.

    A single-ticker download has a flat schema and needs no unpivoting. Returns the quotes and the
    requested tickers that have no column.
    """
    flat_columns = [
        f.name for f in wide_df.schema if not isinstance(f.dataType, StructType)
    ]
    rename_map = {title: feed_name(title) for title in flat_columns}
    wide_df, requested = wide_df.withColumnsRenamed(rename_map), list(
        dict.fromkeys(tickers)
    )
    if len(requested) == 1 and set(QUOTE_FIELDS) <= set(wide_df.columns):
        return wide_df.select(lit(requested[0]).alias("ticker"), "*"), []

    columns_by_ticker = ticker_columns(wide_df, requested)
    if not columns_by_ticker:
        raise NoQuotesError(f"the download has no column for any of {requested}")

    def build_quote_struct(ticker: str, column: str) -> Column:
        source_fields = {
            feed_name(name): name for name in wide_df.schema[column].dataType.names
        }
        values = [
            wide_df[f"`{column}`"][source_fields[f]].cast("double").alias(f)
            for f in QUOTE_FIELDS
        ]
        return struct(lit(ticker).alias("ticker"), *values)

    quote_structs = array(
        *[build_quote_struct(*item) for item in columns_by_ticker.items()]
    )
    quotes = wide_df.select(*rename_map.values(), inline(quote_structs))
    missing = [ticker for ticker in requested if ticker not in columns_by_ticker]
    return quotes, missing


def drop_missing_close(quotes: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN close, which the vendor sends for days without trades."""
    return quotes.dropna(subset=["close_px"])


def conform_feed(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert quotes to the eight bar columns, preceded by the ``keep`` columns.

    Timestamps are truncated to dates, NaN prices become null and volume is converted to an integer.
    """
    renamed = quotes.withColumnRenamed("adj_close", "adjusted_close")
    return renamed.select(
        *keep,
        "ticker",
        col("quote_ts").cast("date").alias("bar_date"),
        *[nan_to_null(col(name)).alias(name) for name in BAR_PRICES],
        to_volume(col("volume")).alias("volume"),
    )


def coerce_bar_types(bars: DataFrame) -> DataFrame:
    """Cast conformed bar prices to the raw table's decimal type. Out-of-range prices become null."""
    return bars.withColumns({name: to_price(col(name)) for name in BAR_PRICES})


def missing_tickers(requested: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the distinct rows of ``requested`` whose ticker has no quote with a close price.

    ``reason`` is ``absent`` if the feed has no rows for the ticker, otherwise ``no_close``.
    """
    feed_counts = quotes.groupBy("ticker").agg(
        count("*").alias("feed_rows"),
        count(nan_to_null(col("close_px"))).alias("closes"),
    )
    return (
        requested.distinct()
        .join(feed_counts, "ticker", "left")
        .fillna(0, ["feed_rows", "closes"])
        .filter(col("closes") == 0)
        .select(
            *requested.columns,
            when(col("feed_rows") == 0, "absent").otherwise("no_close").alias("reason"),
            "feed_rows",
        )
    )
