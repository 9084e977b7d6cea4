"""Ingest quotes into the landing folder and the raw table, and compact the raw table."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tickerloom.functions.cleaning import clean_ticker
from tickerloom.functions.dates import between_dates, with_loaded_at
from tickerloom.operators import feed
from tickerloom.operators.calendar import ticker_dates
from tickerloom.operators.staging import HAS_KEY_SQL, RAW_VALUE_ORDER, stage_ohlcv
from tickerloom.plans.marts import mark_stale
from tickerloom.plans.steps import gather_results
from tickerloom.schemas import RAW_BARS
from tickerloom.sources.changes import (
    materialize_table,
    merge_newer,
    replace_date_range,
)
from tickerloom.sources.landing import (
    MISSING_FOLDER,
    land_snapshot,
    get_latest_snapshot,
)
from tickerloom.sources.quotes import HISTORY_DAYS, resolve_date_range, scan_quotes
from tickerloom.sources.scratch import materialize, materialized
from tickerloom.sources.tables import Table
from tickerloom.sources.warehouse import RAW_TABLE, STAGED_VIEW, Warehouse, scan_source

log = logging.getLogger(__name__)


@contextmanager
def fetch_bars(
    spark: SparkSession,
    paths: str | Sequence[str],
    tickers: feed.Tickers,
    start: date,
    end: date,
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the conformed bars for ``tickers`` in ``[start, end)`` and the tickers with no data.

    The feed is scanned once, and the bars are only valid inside the ``with`` block. Raises
    ``NoQuotesError`` if there are no bars, so a failed download never overwrites valid data.
    """
    with materialized(scan_quotes(spark, paths, tickers, start, end)) as quotes_df:
        requested_df = feed.create_ticker_df(spark, tickers).dropna()
        valid_df = feed.drop_missing_close(quotes_df)
        missing_df, is_empty = gather_results(
            spark,
            lambda: materialize(feed.missing_tickers(requested_df, quotes_df)),
            valid_df.isEmpty,
        )
        if is_empty:
            raise feed.NoQuotesError(
                f"no requested ticker has a bar from {start} up to {end}"
            )
        if missing_count := missing_df.count():
            log.warning(
                "%d requested tickers have no data; the load's report lists them",
                missing_count,
            )
        yield feed.conform_feed(valid_df), missing_df


def land_quotes(
    spark: SparkSession,
    paths: str | Sequence[str],
    landing_root: str,
    tickers: feed.Tickers,
    start: date | None = None,
    end: date | None = None,
) -> tuple[str, DataFrame]:
    """Extract quotes into a dated snapshot and return its path and the tickers with no data.

    Missing tickers are also written to ``_missing_tickers`` in the landing folder, under the same
    snapshot date.
    """
    start, end = resolve_date_range(start, end)
    with fetch_bars(spark, paths, tickers, start, end) as (bars, missing_df):
        land_snapshot(missing_df, f"{landing_root}/{MISSING_FOLDER}", end)
        return land_snapshot(bars, landing_root, end), missing_df


def create_bronze_table(warehouse: Warehouse) -> Table:
    """Return the typed raw table, creating it and its namespace if they do not exist."""
    return warehouse.table(RAW_TABLE)


def import_raw_bars(warehouse: Warehouse, raw_df: DataFrame) -> None:
    """Initialize the raw table from another system's rows, preserving their load timestamps."""
    mark_stale(warehouse, STAGED_VIEW)
    materialize_table(
        scan_source(raw_df, RAW_BARS.names), create_bronze_table(warehouse)
    )


def reload_raw_bars(
    warehouse: Warehouse,
    paths: str | Sequence[str],
    tickers: feed.Tickers,
    end: date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Overwrite the ``days`` before ``end`` with feed bars and return the tickers with no data.

    The date range is cleared for all tickers, requested or not, so the reload is idempotent.
    Missing tickers are also stored in the audit namespace until the next load.
    """
    start, end = resolve_date_range(None, end, days)
    raw_table = create_bronze_table(warehouse)
    with fetch_bars(warehouse.spark, paths, tickers, start, end) as (bars, missing_df):
        materialize_table(missing_df, warehouse.table("missing_tickers"))
        mark_stale(warehouse, STAGED_VIEW, start)
        replace_date_range(
            with_loaded_at(feed.coerce_bar_types(bars)), raw_table, start, end
        )
    return missing_df


def backfill_raw_bars(
    warehouse: Warehouse,
    paths: str | Sequence[str],
    tickers: feed.Tickers,
    end: date | None = None,
    days: int = HISTORY_DAYS,
) -> DataFrame:
    """Append deduplicated feed bars not yet in the raw table and return the tickers with no data.

    The backfill is idempotent and, unlike a reload, never modifies existing rows, so it is safe
    for filling gaps in a subset of tickers or loading a new ticker's history. Missing tickers are
    recorded as in ``reload_raw_bars``.
    """
    start, end = resolve_date_range(None, end, days)
    raw_table = create_bronze_table(warehouse)
    existing_df = ticker_dates(
        stage_ohlcv(between_dates(raw_table.read(), start, end, "bar_date"))
    )
    existing_keys = existing_df.select("ticker", col("trading_date").alias("bar_date"))
    with fetch_bars(warehouse.spark, paths, tickers, start, end) as (bars, missing_df):
        materialize_table(missing_df, warehouse.table("missing_tickers"))
        deduped_df = _select_latest_versions(
            feed.coerce_bar_types(bars), RAW_VALUE_ORDER
        )
        raw_table.append(
            with_loaded_at(
                deduped_df.join(existing_keys, existing_keys.columns, "left_anti")
            )
        )
    return missing_df


def append_bronze(warehouse: Warehouse, bars: DataFrame) -> None:
    """Append conformed bars to the raw table as new versions with a load timestamp."""
    create_bronze_table(warehouse).append(with_loaded_at(feed.coerce_bar_types(bars)))


def append_newest_snapshot(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    append_bronze(warehouse, get_latest_snapshot(snapshots_df))


def upsert_landed_bars(warehouse: Warehouse, snapshots_df: DataFrame) -> None:
    """Upsert overlapping snapshots into the raw table, keyed by cleaned ticker and date.

    The latest snapshot's version of a bar replaces all existing rows for that key, unless one of
    them came from an even newer snapshot. Snapshots can therefore arrive out of order.
    """
    order = ["snapshot_date", *RAW_VALUE_ORDER]
    latest_df = _select_latest_versions(feed.coerce_bar_types(snapshots_df), order)
    raw_table = create_bronze_table(warehouse)
    merge_newer(with_loaded_at(latest_df), raw_table, struct(*order))


def compact_raw_bars(raw_df: DataFrame, target: Table) -> None:
    """Deduplicate ``raw_df`` to one row per bar and overwrite ``target``, which may be its source.

    The version the marts already use is kept intact, so they do not need a refresh.
    ``version_count`` is the number of loaded rows it represents, cumulative across compactions.
    """
    provenance_cols = ["snapshot_date"] if "snapshot_date" in raw_df.columns else []
    version_count = (
        coalesce("version_count", lit(1))
        if "version_count" in raw_df.columns
        else lit(1)
    )
    order = ["loaded_at", *RAW_VALUE_ORDER, *provenance_cols]
    materialize_table(
        _select_latest_versions(
            raw_df, order, F.sum(version_count).alias("version_count")
        ),
        target,
    )


def _select_latest_versions(
    rows: DataFrame, order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum ``order`` tuple and any extra aggregates per cleaned ticker and date."""
    return (
        rows.filter(HAS_KEY_SQL)
        .groupBy(clean_ticker().alias("ticker"), "bar_date")
        .agg(F.max(struct(*order)).alias("winner"), *extra_aggs)
        .select("*", "winner.*")
        .drop("winner")
    )
