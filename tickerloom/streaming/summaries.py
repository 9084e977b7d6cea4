"""Incrementally maintain alerts and aggregates from the latest version of each bar.

A correction must retract the bar's previous contribution, which a running aggregate cannot do.
Each job therefore stores the current bars in its own state table and, after each micro-batch,
recomputes only the results that the batch could have affected.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tickerloom.functions.dates import month_key_of, on_dates
from tickerloom.operators.calendar import distinct_dates
from tickerloom.operators.incremental import recomputed
from tickerloom.operators.indicators import close_to_close_returns, resample_bars
from tickerloom.operators.sectors import SECTOR_KEY, members
from tickerloom.operators.staging import (
    OHLCV,
    deduplicate_bars,
    tiebreak_columns,
    stage_ohlcv,
)
from tickerloom.quality.checks import check_return_bounds
from tickerloom.schemas import (
    BAR_KEY,
    DATE,
    DOUBLE,
    LONG,
    MONEY,
    PRICE,
    RAW_BARS,
    TEXT,
    TIME,
    schema,
)
from tickerloom.sources.changes import (
    materialize_table,
    merge_newer,
    merge_upsert,
    semi_join_on_keys,
    anti_join_on_keys,
)
from tickerloom.sources.scratch import materialized
from tickerloom.sources.tables import DELETE, REPLACE, Table
from tickerloom.sources.warehouse import TableSpec, Warehouse
from tickerloom.streaming.arrivals import Arrivals, process_available_batches

OPEN_ALERTS = schema(
    ticker=TEXT,
    trading_date=DATE,
    close_price=PRICE,
    prev_close=PRICE,
    daily_return_pct=DOUBLE,
)
SECTOR_TURNOVER = schema(
    sector=TEXT,
    trading_date=DATE,
    ticker_count=LONG,
    total_volume=LONG,
    traded_value=MONEY,
)
WEEKLY_BARS = schema(
    ticker=TEXT,
    week_start=DATE,
    open_price=PRICE,
    high_price=PRICE,
    low_price=PRICE,
    close_price=PRICE,
    volume=LONG,
    bar_count=LONG,
)


def _source_bars(summary_spec: TableSpec, columns: Sequence[str]) -> TableSpec:
    """Build the spec for a summary's state table, which stores the latest version of each bar."""
    column_types = {"loaded_at": TIME, "volume": LONG}
    version_fields = {
        name: column_types.get(name, PRICE) for name in tiebreak_columns(columns)
    }
    bar_schema = schema(ticker=TEXT, trading_date=DATE, **version_fields)
    return TableSpec(
        f"{summary_spec.name}_source_bars", "live", bar_schema, "trading_date", BAR_KEY
    )


_ALERTS_TABLE = TableSpec("open_alerts", "live", OPEN_ALERTS, key=BAR_KEY)
_TURNOVER_TABLE = TableSpec("sector_turnover", "live", SECTOR_TURNOVER, key=SECTOR_KEY)
_WEEKLY_TABLE = TableSpec(
    "weekly_bars", "live", WEEKLY_BARS, "week_start", ["ticker", "week_start"]
)
_ALERT_BARS_TABLE = _source_bars(_ALERTS_TABLE, ["close_price"])
_TURNOVER_BARS_TABLE = _source_bars(_TURNOVER_TABLE, ["close_price", "volume"])
_DAILY_BARS_TABLE = _source_bars(_WEEKLY_TABLE, OHLCV)
SUMMARY_TABLES = [
    _ALERTS_TABLE,
    _TURNOVER_TABLE,
    _WEEKLY_TABLE,
    _ALERT_BARS_TABLE,
    _TURNOVER_BARS_TABLE,
    _DAILY_BARS_TABLE,
]

# Nearly every ticker receives rows within this window of the latest date, so it is recomputed for
# all tickers. History is read only for tickers with late-arriving rows older than the window.
_ROUTINE_LOOKBACK = timedelta(days=7)


def track_return_alerts(warehouse: Warehouse, raw_files: Arrivals) -> Table:
    """Open an alert for each out-of-bounds return, and delete it once the return is within bounds.

    A late or corrected bar can open or delete both its own alert and the next bar's alert.
    """
    alerts_table = warehouse.table(_ALERTS_TABLE)

    def compute_alerts(bars: DataFrame) -> DataFrame:
        return check_return_bounds(close_to_close_returns(bars))

    def update_alerts(state_table: Table, batch_df: DataFrame) -> None:
        cutoff = state_table.latest_date() - _ROUTINE_LOOKBACK
        with (
            recomputed(
                close_to_close_returns, [state_table.read()], batch_df, cutoff, 1
            ) as returns,
            materialized(returns.select(*OPEN_ALERTS.names)) as affected_returns,
        ):
            # A delete applies only to earlier rows for its key, so the same batch can reopen an alert.
            existing_alerts = alerts_table.read(
                only=lambda df: semi_join_on_keys(df, affected_returns, BAR_KEY)
            )
            deletes = existing_alerts.select(
                *OPEN_ALERTS.names, lit(DELETE).alias("action")
            )
            upserts = check_return_bounds(affected_returns).withColumn(
                "action", lit(REPLACE)
            )
            alerts_table.add_batch(deletes.unionByName(upserts), col("action"))

    return _maintain_summary_table(
        warehouse,
        raw_files,
        _ALERT_BARS_TABLE,
        alerts_table,
        compute_alerts,
        update_alerts,
    )


def track_sector_turnover(
    warehouse: Warehouse, raw_files: Arrivals, sectors: DataFrame
) -> Table:
    """Maintain daily traded volume and value for each sector."""
    turnover_table = warehouse.table(_TURNOVER_TABLE)

    def compute_turnover(bars: DataFrame) -> DataFrame:
        traded_value = col("close_price") * col("volume").cast("decimal(19, 0)")
        return (
            bars.join(members(sectors), "ticker")
            .groupBy(*SECTOR_KEY)
            .agg(
                count("*").alias("ticker_count"),
                F.sum("volume").alias("total_volume"),
                F.sum(traded_value).alias("traded_value"),
            )
        )

    def upsert_turnover(state_table: Table, batch_df: DataFrame) -> None:
        affected_dates = distinct_dates(batch_df)
        turnover = compute_turnover(
            state_table.read(only=lambda df: on_dates(df, affected_dates))
        )
        merge_upsert(
            anti_join_on_keys(turnover, turnover_table.read(), turnover.columns),
            turnover_table,
            check_keys=False,
        )

    return _maintain_summary_table(
        warehouse,
        raw_files,
        _TURNOVER_BARS_TABLE,
        turnover_table,
        compute_turnover,
        upsert_turnover,
    )


def track_weekly_bars(warehouse: Warehouse, raw_files: Arrivals) -> Table:
    """Maintain one OHLCV bar per ticker and week (Monday to Sunday)."""
    weekly_table = warehouse.table(_WEEKLY_TABLE)
    week_start_expr = "trunc(trading_date, 'week')"

    def compute_weekly_bars(bars: DataFrame) -> DataFrame:
        return resample_bars(bars, "week")

    def upsert_weekly_bars(state_table: Table, batch_df: DataFrame) -> None:
        affected_weeks = batch_df.selectExpr(
            "ticker", f"{week_start_expr} AS trading_date"
        ).distinct()
        week_boundaries = [
            monday + timedelta(days=offset)
            for monday in distinct_dates(affected_weeks)
            for offset in (0, 6)
        ]
        affected_bars = state_table.read(
            {*map(month_key_of, week_boundaries)},
            lambda df: semi_join_on_keys(
                df, affected_weeks, ["ticker", week_start_expr]
            ),
        )
        merge_upsert(compute_weekly_bars(affected_bars), weekly_table, check_keys=False)

    return _maintain_summary_table(
        warehouse,
        raw_files,
        _DAILY_BARS_TABLE,
        weekly_table,
        compute_weekly_bars,
        upsert_weekly_bars,
    )


def _maintain_summary_table(
    warehouse: Warehouse,
    raw_files: Arrivals,
    state_spec: TableSpec,
    target: Table,
    compute_summary: Callable[[DataFrame], DataFrame],
    update_summary: Callable[[Table, DataFrame], None],
) -> Table:
    """Merge each micro-batch into the job's state table of current bars, then update ``target``.

    The first batch populates ``target`` by applying ``compute_summary`` to all bars. Later batches
    call ``update_summary`` with every incoming row, including those discarded by deduplication or
    the merge, so replaying an interrupted batch completes any unfinished updates.
    """
    job_name = target.name.rpartition(".")[2]
    version_columns = state_spec.schema.names[len(BAR_KEY) :]
    staged_bars = stage_ohlcv(raw_files.stream(warehouse.spark, RAW_BARS)).select(
        *BAR_KEY, *version_columns
    )
    state_table = warehouse.table(state_spec)

    def process_batch(batch_df: DataFrame) -> None:
        has_prior_state = bool(state_table.months())
        merge_newer(
            deduplicate_bars(batch_df, version_columns),
            state_table,
            struct(*version_columns),
        )
        if has_prior_state:
            update_summary(state_table, batch_df)
        else:
            materialize_table(compute_summary(state_table.read()), target)

    process_available_batches(staged_bars, warehouse, job_name, process_batch)
    return target
