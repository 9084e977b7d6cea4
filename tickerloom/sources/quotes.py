"""Read the vendor's quote files.

A reload deletes rows missing from the feed, so data files are never skipped: an unreadable file
fails the job. Regardless of its name, a file is Parquet or CSV, optionally compressed. Columns use
either the feed's or the vendor's names, in any order, and tickers come from one of three places:

* a ``ticker`` column;
* the struct column names, one per ticker, in a wide Parquet download;
* the file path, as in ``ticker=ABC/part-0.parquet`` or ``ABC.csv.gz``.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_extract, replace, url_decode
from pyspark.sql.types import StructField, StructType

from tickerloom.functions.dates import timestamp_ntz_literal
from tickerloom.operators.feed import (
    NoQuotesError,
    Tickers,
    feed_name,
    select_tickers,
    unpivot_quotes,
)
from tickerloom.schemas import QUOTE_FEED, QUOTE_FIELDS, TEXT, TIME
from tickerloom.sources import files
from tickerloom.sources.headers import Header, list_data_files, read_headers

HISTORY_DAYS = 365

# Symbols are matched exactly, so whitespace must be preserved. A malformed line fails the load
# instead of producing null prices.
CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches a ticker partition directory, or a file name that is an uppercase symbol and not a date.
_TICKER_PATH_PATTERN = r"/ticker=([^/]+)/|/(?!\d{4}-?\d\d-?\d\d)([A-Z0-9.^=_-]+?)\.(?i:parquet|csv(?:\.\w+)?)$"


class UnreadableQuotesError(ValueError):
    """Raised when an input file does not match any supported quote layout."""


def resolve_date_range(
    start: date | None = None, end: date | None = None, days: int = HISTORY_DAYS
) -> tuple[date, date]:
    """Resolve the range ``[start, end)``. By default it ends today and spans ``days`` days."""
    end = end or date.today()
    start = start or end - timedelta(days=days)
    if start >= end:
        raise ValueError(f"the range from {start} up to {end} is empty")
    return start, end


def union_feeds(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Union all files under ``paths`` into one feed with the declared schema, keeping duplicates.

    Files with the same layout are read in a single scan, regardless of the number of tickers.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    missing_paths = [path for path in paths if not files.exists(spark, path)]
    if missing_paths or not paths:
        raise NoQuotesError(f"no quote files: {missing_paths or 'no path'} not found")
    if not (uris := list_data_files(spark, paths)):
        raise NoQuotesError(f"no quote files in {paths}")
    return read_quote_files(spark, uris)


def read_quote_files(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Like :func:`union_feeds`, but for files that Spark has already listed."""
    paths_by_header = defaultdict(list)
    for path, header in read_headers(spark, uris).items():
        paths_by_header[header].append(path)
    scans = [
        _scan_quote_files(spark, header, paths)
        for header, paths in paths_by_header.items()
    ]
    return reduce(DataFrame.unionByName, scans)


def filter_quotes_by_date(quotes: DataFrame, start: date, end: date) -> DataFrame:
    return quotes.filter(
        (quotes.quote_ts >= timestamp_ntz_literal(start))
        & (quotes.quote_ts < timestamp_ntz_literal(end))
    )


def scan_quotes(
    spark: SparkSession,
    paths: str | Sequence[str],
    tickers: Tickers,
    start: date | None = None,
    end: date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Return quotes for ``tickers`` in ``[start, end)``, with the vendor's values unchanged."""
    quotes = filter_quotes_by_date(
        union_feeds(spark, paths), *resolve_date_range(start, end, days)
    )
    return select_tickers(quotes, tickers)


def _scan_quote_files(
    spark: SparkSession, header: Header, paths: list[str]
) -> DataFrame:
    _require_columns(["quote_ts"], header.titles, paths[0])
    escaped_paths = [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]
    if header.is_parquet:
        # Numeric columns may be stored with any width, so they are cast after reading.
        types = {
            feed_name(f.name): f.dataType
            for f in spark.read.parquet(escaped_paths[0]).schema
        }
        reader = spark.read.format("parquet")
    else:
        types = {field.name: field.dataType for field in QUOTE_FEED}
        reader = spark.read.format("csv").options(**CSV_OPTIONS)
    types["quote_ts"] = TIME
    schema = StructType(
        [StructField(c, types.get(feed_name(c), TEXT)) for c in header.titles]
    )
    df = reader.load(escaped_paths, schema=schema)

    structs = {
        f.name: f.dataType.names for f in schema if isinstance(f.dataType, StructType)
    }
    for source_columns in structs.values() or [header.titles]:
        _require_columns(QUOTE_FIELDS, source_columns, paths[0])
    if structs:
        df, _ = unpivot_quotes(df, [name.upper() for name in structs])
    elif "ticker" not in map(feed_name, header.titles):
        if unmatched_paths := [
            path for path in paths if not re.search(_TICKER_PATH_PATTERN, path)
        ]:
            raise UnreadableQuotesError(
                f"neither a column nor the path names a ticker: {unmatched_paths}"
            )
        df = df.withColumn("ticker", _extract_ticker_from_path())
    renamed_df = df.toDF(*map(feed_name, df.columns))
    return renamed_df.select(
        *[col(field.name).cast(field.dataType) for field in QUOTE_FEED]
    )


def _require_columns(
    required: Sequence[str], source_columns: Iterable[str], path: str
) -> None:
    normalized = [feed_name(column) for column in source_columns]
    if missing_or_duplicate := [
        name for name in required if normalized.count(name) != 1
    ]:
        raise UnreadableQuotesError(
            f"{path} does not have one column for each of {missing_or_duplicate}"
        )


def _extract_ticker_from_path() -> Column:
    def percent_decode(text: Column) -> Column:
        return url_decode(replace(text, lit("+"), lit("%2B")))

    path = percent_decode(col("_metadata.file_path"))
    partition_value, file_stem = (
        regexp_extract(path, _TICKER_PATH_PATTERN, group) for group in (1, 2)
    )
    return concat(percent_decode(partition_value), file_stem)
