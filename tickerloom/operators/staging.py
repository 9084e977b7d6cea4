"""Clean raw rows and deduplicate them to the latest bar per ticker and date."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, struct

from tickerloom.functions.cleaning import CLEAN_TICKER_SQL
from tickerloom.functions.dates import MONTH_KEY, WRITTEN_AT
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.scratch import materialize, materialized

# Defined as SQL strings so the DataFrame operator and the published view share one definition.
HAS_KEY_SQL = "ticker IS NOT NULL AND bar_date IS NOT NULL"
_STAGED_SQL = {
    "ticker": CLEAN_TICKER_SQL,
    "trading_date": "CAST(bar_date AS DATE)",
    "open_price": "CAST(open_px AS DECIMAL(18, 4))",
    "high_price": "CAST(high_px AS DECIMAL(18, 4))",
    "low_price": "CAST(low_px AS DECIMAL(18, 4))",
    "close_price": "CAST(close_px AS DECIMAL(18, 4))",
    "adjusted_close_price": "CAST(adjusted_close AS DECIMAL(18, 4))",
    "volume": "CAST(volume AS BIGINT)",
}
STAGED_COLUMNS = list(_STAGED_SQL)

# Deduplication keeps the version that sorts highest by these columns, with nulls lowest. The
# latest load takes precedence, and the remaining columns break ties deterministically.
VERSION_ORDER = [
    "loaded_at",
    "close_price",
    "volume",
    "adjusted_close_price",
    "open_price",
    "high_price",
    "low_price",
]
RAW_VALUE_ORDER = [
    "close_px",
    "volume",
    "adjusted_close",
    "open_px",
    "high_px",
    "low_px",
]
OHLCV = ["open_price", "high_price", "low_price", "close_price", "volume"]


def staging_select_list(raw_columns: Sequence[str]) -> list[str]:
    """Return the staged column expressions, followed by any metadata columns in the source."""
    metadata_columns = [
        name for name in ("loaded_at", MONTH_KEY, WRITTEN_AT) if name in raw_columns
    ]
    return [
        f"{expression} AS {name}" for name, expression in _STAGED_SQL.items()
    ] + metadata_columns


def stage_ohlcv(raw: DataFrame) -> DataFrame:
    """Drop rows without a ticker or date, clean the ticker, and cast and rename the other columns.

    Duplicates, blank tickers and null prices are kept so that data quality checks can detect them.
    """
    return raw.filter(HAS_KEY_SQL).selectExpr(*staging_select_list(raw.columns))


def tiebreak_columns(columns: Sequence[str]) -> list[str]:
    """Return the shortest prefix of ``VERSION_ORDER`` that contains all of ``columns``."""
    return VERSION_ORDER[: max(map(VERSION_ORDER.index, columns)) + 1]


def deduplicate_bars(
    staged: DataFrame, columns: Sequence[str] = ("close_price",)
) -> DataFrame:
    """Return one row per ticker and date, with ``columns`` from the latest version.

    Partial aggregation reduces duplicates before the shuffle, so a frequently reloaded ticker
    does not send all of its rows to one task.
    """
    return (
        staged.groupBy(*BAR_KEY)
        .agg(F.max(struct(*tiebreak_columns(columns))).alias("winner"))
        .select(*BAR_KEY, *[f"winner.{name}" for name in columns])
    )


class SkewedTickers(NamedTuple):
    """Tickers with more staged rows than days in their date range, and their deduplicated bars."""

    tickers: DataFrame
    bars: DataFrame


def find_skewed_tickers(staged: DataFrame) -> SkewedTickers:
    """Find skewed tickers with one scan of the key columns. Each use of their bars scans again."""
    span_days = datediff(F.max("trading_date"), F.min("trading_date")) + 1
    tickers = staged.groupBy("ticker").agg((count("*") > span_days).alias("is_crowded"))
    skewed_tickers = materialize(tickers.filter("is_crowded").select("ticker"))
    skewed_rows = staged.join(skewed_tickers, "ticker", "left_semi")
    return SkewedTickers(skewed_tickers, deduplicate_bars(skewed_rows, VERSION_ORDER))


@contextmanager
def stored_crowded(staged: DataFrame) -> Iterator[SkewedTickers]:
    """Yield :func:`find_skewed_tickers` with bars materialized for reuse in the ``with`` block."""
    tickers, bars = find_skewed_tickers(staged)
    with materialized(bars) as materialized_bars:
        yield SkewedTickers(tickers, materialized_bars)


def repartition_by_ticker(
    staged: DataFrame,
    older_rows: DataFrame | None = None,
    skewed: SkewedTickers | None = None,
) -> DataFrame:
    """Repartition by ticker so that :func:`deduplicate_bars` and the windows share one shuffle.

    Skewed tickers are deduplicated first, so no ticker has more rows than days. Detecting them is
    worth the cost for large inputs. If a precomputed ``skewed`` is passed, all of its bars are
    included in the output. ``older_rows`` holds a few additional staged rows that are expensive
    to read, so they are deduplicated without checking for skew.
    """
    skewed_tickers, deduplicated = skewed or find_skewed_tickers(staged)
    if older_rows is not None:
        deduplicated = deduplicated.union(deduplicate_bars(older_rows, VERSION_ORDER))
    non_skewed_rows = staged.join(skewed_tickers, "ticker", "left_anti").select(
        *deduplicated.columns
    )
    return non_skewed_rows.union(deduplicated).repartition("ticker")
