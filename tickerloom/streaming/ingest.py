"""Streaming ingestion into the raw table and its downstream marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, window

from tickerloom import schemas
from tickerloom.functions.cleaning import any_null
from tickerloom.functions.dates import with_loaded_at
from tickerloom.operators.feed import coerce_bar_types, conform_feed, drop_missing_close
from tickerloom.operators.staging import HAS_KEY_SQL
from tickerloom.plans.build import refresh_marts
from tickerloom.plans.ingest import create_bronze_table, upsert_landed_bars
from tickerloom.sources.changes import (
    merge_upsert,
    read_matching_rows,
    anti_join_on_keys,
)
from tickerloom.sources.quotes import read_quote_files
from tickerloom.sources.scratch import materialized
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import TableSpec, Warehouse
from tickerloom.streaming.arrivals import Arrivals, process_available_batches

HOURLY_LOADS = schemas.schema(
    hour_start=schemas.TIME,
    row_count=schemas.LONG,
    null_key_count=schemas.LONG,
    missing_value_count=schemas.LONG,
    newest_date=schemas.DATE,
)
HOURLY_TABLE = TableSpec("hourly_loads", "audit", HOURLY_LOADS, key=["hour_start"])


def ingest_quotes(warehouse: Warehouse, quote_files: Arrivals) -> Table:
    """Append each distinct bar from the incoming quotes to the raw table exactly once.

    Bars are deduplicated against the table, so replaying a batch after a restart is idempotent.
    """
    raw_table = create_bronze_table(warehouse)

    def append_new_bars(files_df: DataFrame) -> None:
        if not (uris := [uri for (uri,) in files_df.collect()]):
            return
        quotes = drop_missing_close(read_quote_files(warehouse.spark, uris))
        bars = coerce_bar_types(conform_feed(quotes)).filter(HAS_KEY_SQL).distinct()
        if not raw_table.months():
            raw_table.append(with_loaded_at(bars))
            return
        with materialized(bars) as batch_df:
            raw_table.append(
                with_loaded_at(
                    anti_join_on_keys(
                        batch_df,
                        read_matching_rows(raw_table, batch_df),
                        batch_df.columns,
                    )
                )
            )

    process_available_batches(
        quote_files.uris(warehouse.spark), warehouse, "ingest_quotes", append_new_bars
    )
    return raw_table


def refresh_on_arrival(warehouse: Warehouse, snapshots: Arrivals) -> None:
    """Upsert incoming snapshots into the raw table, refreshing all marts after each batch."""

    def upsert_and_refresh(batch_df: DataFrame) -> None:
        upsert_landed_bars(warehouse, batch_df)
        refresh_marts(warehouse)

    landed_bars = snapshots.stream(warehouse.spark, schemas.LANDED_BARS)
    process_available_batches(
        landed_bars, warehouse, "refresh_on_arrival", upsert_and_refresh
    )


def track_load_quality(warehouse: Warehouse, raw_files: Arrivals) -> Table:
    """Count raw rows, null keys and missing values per hour of load time.

    The aggregation state is one row per hour, small enough for Spark's state store.
    """
    target = warehouse.table(HOURLY_TABLE)
    required_cols = ["open_px", "high_px", "low_px", "close_px", "volume"]
    hourly_metrics = (
        raw_files.stream(warehouse.spark, schemas.RAW_BARS)
        .groupBy(window("loaded_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(~expr(HAS_KEY_SQL)).alias("null_key_count"),
            count_if(any_null(required_cols)).alias("missing_value_count"),
            F.max("bar_date").alias("newest_date"),
        )
    )

    def upsert_hourly_metrics(batch_df: DataFrame) -> None:
        merge_upsert(batch_df, target, check_keys=False)

    process_available_batches(
        hourly_metrics, warehouse, "hourly_loads", upsert_hourly_metrics
    )
    return target
