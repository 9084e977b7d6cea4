"""Maintain a table of the latest signals, with one row per ticker."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    inline,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from tickerloom.functions.prices import simple_return
from tickerloom.operators.indicators import (
    FAST_SESSIONS,
    SLOW_SESSIONS,
    simple_moving_average,
    trend_signal,
)
from tickerloom.operators.staging import deduplicate_bars, stage_ohlcv
from tickerloom.schemas import DATE, DOUBLE, INT, PRICE, RAW_BARS, TEXT, TIME, schema
from tickerloom.sources.changes import merge_upsert, semi_join_on_keys
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import TableSpec, Warehouse
from tickerloom.streaming.arrivals import Arrivals, process_available_batches

LATEST_SIGNALS = schema(
    ticker=TEXT,
    trading_date=DATE,
    close_price=PRICE,
    daily_return_pct=DOUBLE,
    sma_7=DOUBLE,
    sma_30=DOUBLE,
    golden_cross_signal=INT,
)
_RECENT_BAR = schema(trading_date=DATE, loaded_at=TIME, close_price=PRICE)
SIGNALS_TABLE = TableSpec(
    "latest_signals",
    "live",
    schema(LATEST_SIGNALS, recent_bars=ArrayType(_RECENT_BAR)),
    key=["ticker"],
)


def track_latest_signals(warehouse: Warehouse, raw_files: Arrivals) -> Table:
    """Upsert each ticker's latest close, daily return, moving averages and trend signal.

    Each row also stores the ticker's 30 most recent bars. No other state is needed: bars are
    never deleted, so an older bar can never re-enter the moving average window.
    """
    target = warehouse.table(SIGNALS_TABLE)

    def upsert_signals(batch_df: DataFrame) -> None:
        tickers = batch_df.select("ticker").distinct()
        existing_signals = target.read(
            only=lambda df: semi_join_on_keys(df, tickers, target.key)
        )
        bar_versions = batch_df.unionByName(
            existing_signals.select("ticker", inline("recent_bars"))
        )
        merge_upsert(latest_signals(bar_versions), target, check_keys=False)

    staged_bars = stage_ohlcv(raw_files.stream(warehouse.spark, RAW_BARS))
    process_available_batches(
        staged_bars.select("ticker", *_RECENT_BAR.names),
        warehouse,
        "latest_signals",
        upsert_signals,
    )
    return target


def latest_signals(staged_bars: DataFrame) -> DataFrame:
    """Return each ticker's signals as of its latest bar, along with the bars used to compute them."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(desc("trading_date"))
    )
    recent_bars = (
        deduplicate_bars(staged_bars, ["loaded_at", "close_price"])
        .withColumn("age", recency_rank)
        .filter(col("age") <= SLOW_SESSIONS)
    )

    def get_close_at_rank(rank: int) -> Column:
        return F.max(when(col("age") == rank, col("close_price")))

    def build_sma_aggregates(n: int) -> list[Column]:
        closes = when(col("age") <= n, col("close_price"))
        return [
            F.sum(closes).alias(f"close_total_{n}"),
            count(closes).alias(f"close_count_{n}"),
        ]

    ticker_aggregates = recent_bars.groupBy("ticker").agg(
        F.max("trading_date").alias("trading_date"),
        get_close_at_rank(1).alias("close_price"),
        simple_return(get_close_at_rank(1), get_close_at_rank(2)).alias(
            "daily_return_pct"
        ),
        *build_sma_aggregates(FAST_SESSIONS),
        *build_sma_aggregates(SLOW_SESSIONS),
        collect_list(struct(*_RECENT_BAR.names)).alias("recent_bars"),
    )
    signals = simple_moving_average(ticker_aggregates).withColumn(
        "golden_cross_signal", trend_signal()
    )
    return signals.select(*LATEST_SIGNALS.names, "recent_bars")
