"""Build and incrementally refresh the marts. A refresh always matches a full rebuild.

Every raw and mart row has a ``loaded_at`` timestamp, and each mart records the latest one it has
processed as a watermark. A refresh recomputes the lookback window and everything that depends on
input rows loaded after the watermark, regardless of their trading dates. Watermarks cannot detect
deletes, so a job must call :func:`mark_stale` before deleting rows.

A refresh atomically appends only the changed rows, so an interrupted refresh can simply be rerun.
A mart's progress is cleared while its monthly partitions are rewritten, so an interruption at that
point triggers a full build.
"""

import threading
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tickerloom.functions.dates import (
    MONTH_KEY,
    WRITTEN_AT,
    between_dates,
    on_dates,
    with_loaded_at,
)
from tickerloom.operators import marts
from tickerloom.operators.incremental import (
    Combine,
    recent_rows,
    recomputed,
    recomputed_before,
)
from tickerloom.operators.indicators import SLOW_SESSIONS
from tickerloom.operators.sectors import SECTOR_KEY
from tickerloom.operators.staging import repartition_by_ticker, stored_crowded
from tickerloom.plans.progress import (
    Progress,
    ProgressObserver,
    find_changes,
    has_new_files,
    advance_progress,
    read_progress,
    write_progress,
)
from tickerloom.plans.steps import gather_results
from tickerloom.quality.drift import find_drift
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.changes import (
    materialize_table,
    merge_upsert,
    replace_date_range,
    anti_join_on_keys,
)
from tickerloom.sources.scratch import materialized
from tickerloom.sources.warehouse import SECTOR_TABLE, STAGED_VIEW, Warehouse

# Marts running concurrently may both mark the same downstream mart as stale.
_stale_flag_lock = threading.Lock()


@dataclass(frozen=True)
class Mart:
    """A stored per-ticker time series in which each row depends on ``context_bars`` prior bars."""

    name: str
    inputs: tuple[str, ...]
    compute: Callable[..., DataFrame]
    lookback_days: int
    context_bars: int = 0
    combine: Combine = DataFrame.unionByName

    key = BAR_KEY

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Read the mart without the warehouse's metadata columns."""
        return warehouse.read(self.name).drop("loaded_at", MONTH_KEY, WRITTEN_AT)

    def build(self, warehouse: Warehouse) -> None:
        """Compute the full mart and overwrite any existing data."""
        inputs = self._read_inputs(warehouse)
        observer = ProgressObserver(Progress())
        write_progress(warehouse, self.name, None)
        mark_stale(warehouse, self.name)
        with warehouse.shared:
            bulk_mart, target = gather_results(
                warehouse.spark,
                lambda: self._in_bulk(warehouse, inputs, observer),
                lambda: warehouse.table(self.name),
            )
            materialize_table(with_loaded_at(bulk_mart.compute(*inputs)), target)
        new_progress, _ = advance_progress(observer.changes(), Progress())
        write_progress(warehouse, self.name, new_progress)

    def refresh(self, warehouse: Warehouse, since: date | None = None) -> None:
        """Upsert new, late-arriving and corrected rows. A missing or empty mart is built in full.

        Nothing is computed if no input has been written to since the last run.
        ``since`` restates everything from that date on. Use it for changes made outside this
        library, such as rows deleted manually or loaded with an old timestamp.
        """
        target = warehouse.table(self.name)
        progress = read_progress(warehouse, self.name)
        latest_date = target.latest_date() if progress else None
        if latest_date is None:
            self.build(warehouse)
            return

        since = _earliest_date(since, progress.stale_from)
        cutoff = _earliest_date(since, latest_date - timedelta(days=self.lookback_days))
        inputs = self._read_inputs(warehouse)
        with warehouse.shared:
            # A restatement already scans and observes all rows from the cutoff on, so skip them here.
            changes_df = self._changes(
                warehouse, inputs, progress, end=cutoff if since else None
            )
            new_progress, changed_dates = advance_progress(changes_df, progress)
            if not (since or changed_dates or has_new_files(inputs, progress)):
                return

            late_dates = [day for day in changed_dates if day < cutoff]
            if since is None:
                with self._affected_rows(
                    inputs, changes_df, late_dates, cutoff
                ) as affected_df:
                    existing_df = between_dates(target.read(), cutoff)
                    updates_df = anti_join_on_keys(
                        affected_df, existing_df, affected_df.columns
                    )
                    merge_upsert(with_loaded_at(updates_df), target, check_keys=False)
            else:
                observer = ProgressObserver(progress)
                bulk_mart = self._in_bulk(warehouse, inputs, observer, cutoff)
                with bulk_mart._affected_rows(
                    inputs, changes_df.limit(0), [], cutoff
                ) as affected_df:
                    write_progress(warehouse, self.name, None)
                    mark_stale(warehouse, self.name, cutoff)
                    replace_date_range(with_loaded_at(affected_df), target, cutoff)
                new_progress, _ = advance_progress(observer.changes(), new_progress)
                if late_dates:
                    with self._late_rows(
                        inputs, changes_df, late_dates, cutoff
                    ) as affected_df:
                        merge_upsert(
                            with_loaded_at(affected_df), target, check_keys=False
                        )
        write_progress(warehouse, self.name, new_progress)

    def settle(self, warehouse: Warehouse) -> None:
        """Compact the batches appended by refreshes into the mart's monthly partitions."""
        progress = read_progress(warehouse, self.name)
        write_progress(warehouse, self.name, None)
        warehouse.table(self.name).settle()
        write_progress(warehouse, self.name, progress)

    def drift(self, warehouse: Warehouse) -> DataFrame:
        """Return the keys where a rebuild from the stored inputs would differ, without writing.

        The result should be empty right after a refresh. If it is not, refresh with ``since`` set
        to its earliest date to repair the mart.
        """
        rebuilt_df = self.compute(*map(warehouse.read, self.inputs))
        return find_drift(self.read(warehouse), rebuilt_df, self.key)

    def _in_bulk(
        self,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        observer: ProgressObserver,
        cutoff: date | None = None,
    ) -> "Mart":
        """Return a copy with observed inputs, for a full build or a restatement from ``cutoff`` on.

        Staged bars are shuffled once, and the marts that read them share the set of skewed tickers.
        """
        if self.inputs != (STAGED_VIEW,):
            return replace(
                self, compute=lambda *dfs: self.compute(*map(observer.over, dfs))
            )
        max_context_bars = max(mart.context_bars for mart in (self, *MARTS.values()))
        skew_input_df = (
            recent_rows(inputs[0], cutoff, max_context_bars) if cutoff else inputs[0]
        )
        skewed_tickers = warehouse.shared.once(
            ("crowded", cutoff, max_context_bars), stored_crowded(skew_input_df)
        )

        def observe_and_repartition(
            staged_df: DataFrame, history_df: DataFrame | None = None
        ) -> DataFrame:
            return repartition_by_ticker(
                observer.over(staged_df), history_df, skewed_tickers
            )

        if cutoff:
            return replace(self, combine=observe_and_repartition)
        return replace(
            self,
            compute=lambda staged_df: self.compute(observe_and_repartition(staged_df)),
        )

    def _read_inputs(self, warehouse: Warehouse) -> list[DataFrame]:
        warehouse.finish_interrupted_changes()
        return [warehouse.read(name) for name in self.inputs]

    def _changes(
        self,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        progress: Progress,
        end: date | None,
    ) -> DataFrame:
        """Materialize the input changes for reuse by all marts with the same inputs and progress."""
        changes = materialized(find_changes(inputs, progress, end))
        return warehouse.shared.once(("changes", self.inputs, progress, end), changes)

    def _affected_rows(
        self,
        inputs: Sequence[DataFrame],
        changes_df: DataFrame,
        late_dates: list[date],
        cutoff: date,
    ) -> AbstractContextManager[DataFrame]:
        inputs = _prune_input_history(inputs, min([cutoff, *late_dates]))
        return recomputed(
            self.compute, inputs, changes_df, cutoff, self.context_bars, self.combine
        )

    def _late_rows(
        self,
        inputs: Sequence[DataFrame],
        changes_df: DataFrame,
        late_dates: list[date],
        cutoff: date,
    ) -> AbstractContextManager[DataFrame]:
        """Recompute only the affected rows before ``cutoff``."""
        inputs = _prune_input_history(inputs, min(late_dates))
        return recomputed_before(
            self.compute, inputs, changes_df, cutoff, self.context_bars
        )


class SectorMart(Mart):
    """A stored aggregate per sector and date in which each row depends only on its own date."""

    key = SECTOR_KEY

    def _changes(
        self,
        warehouse: Warehouse,
        inputs: Sequence[DataFrame],
        progress: Progress,
        end: date | None,
    ) -> DataFrame:
        """Return the input changes unmaterialized, as they are only read once for their dates."""
        return find_changes(inputs, progress, end)

    def _affected_rows(
        self,
        inputs: Sequence[DataFrame],
        changes_df: DataFrame,
        late_dates: list[date],
        cutoff: date,
    ) -> AbstractContextManager[DataFrame]:
        returns_df, sectors_df = inputs
        affected_df = between_dates(returns_df, cutoff).unionByName(
            on_dates(returns_df, late_dates)
        )
        return nullcontext(self.compute(affected_df, sectors_df))

    def _late_rows(
        self,
        inputs: Sequence[DataFrame],
        changes_df: DataFrame,
        late_dates: list[date],
        cutoff: date,
    ) -> AbstractContextManager[DataFrame]:
        returns_df, sectors_df = inputs
        return nullcontext(self.compute(on_dates(returns_df, late_dates), sectors_df))


DAILY_RETURNS = Mart(
    "daily_returns",
    (STAGED_VIEW,),
    marts.daily_returns,
    lookback_days=1,
    context_bars=1,
)
MOVING_AVERAGES = Mart(
    "moving_averages",
    (STAGED_VIEW,),
    marts.moving_averages,
    lookback_days=30,
    context_bars=SLOW_SESSIONS - 1,
)
VOLATILITY = Mart(
    "volatility",
    (DAILY_RETURNS.name, MOVING_AVERAGES.name),
    marts.volatility,
    lookback_days=30,
    context_bars=SLOW_SESSIONS - 1,
)
SECTOR_PERFORMANCE = SectorMart(
    "sector_performance",
    (DAILY_RETURNS.name, SECTOR_TABLE),
    marts.sector_performance,
    lookback_days=1,
)
MARTS = {
    m.name: m for m in (DAILY_RETURNS, MOVING_AVERAGES, VOLATILITY, SECTOR_PERFORMANCE)
}


def mark_stale(warehouse: Warehouse, source: str, since: date | None = None) -> None:
    """Mark the marts that read ``source`` as stale before rows are deleted from it.

    Their next refresh restates everything from ``since`` on, or rebuilds them if it is None.
    """
    with _stale_flag_lock:
        for mart in MARTS.values():
            progress = (
                read_progress(warehouse, mart.name) if source in mart.inputs else None
            )
            if progress is not None:
                stale_progress = replace(
                    progress, stale_from=_earliest_date(since, progress.stale_from)
                )
                write_progress(warehouse, mart.name, stale_progress if since else None)


def _prune_input_history(inputs: Sequence[DataFrame], start: date) -> list[DataFrame]:
    """Drop rows before ``start`` from all inputs but the first, which provides window context."""
    primary_df, *other_dfs = inputs
    return [primary_df, *[between_dates(df, start) for df in other_dfs]]


def _earliest_date(*days: date | None) -> date | None:
    return min(filter(None, days), default=None)
