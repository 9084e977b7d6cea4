"""Watermark tracking and change detection for incremental mart refreshes."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when

from tickerloom.functions.dates import (
    WRITTEN_AT,
    between_dates,
    timestamp_ntz_literal,
    utc_now,
)
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.files import read_json_state, write_json_state
from tickerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Progress:
    """The watermarks of a mart's inputs as of its last write.

    ``loaded_through`` is the latest load timestamp. Future timestamps are excluded, as they would
    cause every load before that time to be skipped.
    ``written_through`` is the latest file write time, in microseconds.
    ``stale_from`` is the date from which input rows have been deleted since the last write.
    """

    loaded_through: datetime = datetime.min
    written_through: int = 0
    stale_from: date | None = None


def read_progress(warehouse: Warehouse, mart_name: str) -> Progress | None:
    """Return a mart's saved progress, or None if it needs a full build."""
    state = read_json_state(warehouse.spark, warehouse.state_path(f"{mart_name}.json"))
    if not state:
        return None
    return Progress(
        datetime.fromisoformat(state["loaded_through"]),
        state.get("written_through", 0),
        date.fromisoformat(state["stale_from"]) if state["stale_from"] else None,
    )


def write_progress(
    warehouse: Warehouse, mart_name: str, progress: Progress | None
) -> None:
    state = asdict(progress) if progress else {}
    write_json_state(warehouse.spark, warehouse.state_path(f"{mart_name}.json"), state)


def find_changes(
    inputs: Sequence[DataFrame], progress: Progress, end: date | None = None
) -> DataFrame:
    """Return keys and timestamps of input rows before ``end`` that may be new since ``progress``.

    Older files are skipped without being opened. In the remaining files, a row counts as new if
    its load timestamp is after the watermark or null.
    """

    def select_new_rows(input_df: DataFrame) -> DataFrame:
        is_new, written_at = _change_detection_columns(input_df, progress)
        new_df = between_dates(input_df, end=end).filter(is_new)
        return new_df.select(*BAR_KEY, "loaded_at", written_at.alias(WRITTEN_AT))

    return reduce(
        DataFrame.unionByName,
        [select_new_rows(df) for df in inputs if "loaded_at" in df.columns],
    )


def has_new_files(inputs: Sequence[DataFrame], progress: Progress) -> bool:
    """Return whether any input row is in a file written since ``progress``, ignoring load times."""
    return not find_changes(
        inputs, Progress(written_through=progress.written_through)
    ).isEmpty()


def advance_progress(
    changes_df: DataFrame, progress: Progress
) -> tuple[Progress, list[date]]:
    """Return the progress after processing ``changes_df``, and the sorted dates that changed."""
    watermark_aggs = F.max(_non_future_loaded_at()), unix_micros(F.max(WRITTEN_AT))
    daily_watermarks = changes_df.groupBy("trading_date").agg(*watermark_aggs).collect()
    new_progress = Progress(
        loaded_through=max(
            [
                progress.loaded_through,
                *[loaded_at for _, loaded_at, _ in daily_watermarks if loaded_at],
            ]
        ),
        written_through=max(
            [
                progress.written_through,
                *[written_at for *_, written_at in daily_watermarks],
            ]
        ),
    )
    return new_progress, sorted(day for day, *_ in daily_watermarks)


class ProgressObserver:
    """Collects the latest load and file timestamps of a write's inputs, avoiding a second scan."""

    def __init__(self, progress: Progress):
        self._seen = progress
        self._watched: list[tuple[DataFrame, Observation]] = []

    def over(self, df: DataFrame) -> DataFrame:
        """Attach a watermark observation to ``df``. The write must read the returned DataFrame."""
        if "loaded_at" not in df.columns:
            return df
        is_new, written_at = _change_detection_columns(df, self._seen)
        observation = Observation()
        self._watched.append((df, observation))
        return df.observe(
            observation,
            F.max(when(is_new, _non_future_loaded_at())).cast("string").alias("stamp"),
            unix_micros(F.max(when(is_new, written_at))).alias("written"),
        )

    def changes(self) -> DataFrame:
        """Return the observed watermarks in :func:`find_changes` format. Call after the write."""
        return find_changes(
            [_observed_watermarks(*observed) for observed in self._watched], self._seen
        )


def _observed_watermarks(df: DataFrame, observation: Observation) -> DataFrame:
    """Return one row with null keys and the observed timestamps, or ``df`` if metrics are absent."""
    # Spark drops an observation when it prunes an empty part of the plan, which makes ``get`` fail.
    if not observation._jo.getRow().length():
        return df
    metrics = observation.get
    watermarks_df = df.sparkSession.range(1, numPartitions=1).select(
        *[lit(None).cast(df.schema[name].dataType).alias(name) for name in BAR_KEY],
        lit(metrics["stamp"]).cast("timestamp_ntz").alias("loaded_at"),
        timestamp_micros(lit(metrics["written"]).cast("bigint")).alias(WRITTEN_AT),
    )
    return watermarks_df if WRITTEN_AT in df.columns else watermarks_df.drop(WRITTEN_AT)


def _change_detection_columns(
    df: DataFrame, progress: Progress
) -> tuple[Column, Column]:
    """Return a predicate for rows that may be new since ``progress``, and their file write time."""
    loaded_at = col("loaded_at")
    file_watermark = timestamp_micros(lit(progress.written_through))
    is_new = loaded_at.isNull() | (
        loaded_at > timestamp_ntz_literal(progress.loaded_through)
    )
    # Externally managed files have no write time column, so they are always scanned.
    if WRITTEN_AT not in df.columns:
        return is_new, file_watermark
    return is_new & (col(WRITTEN_AT) > file_watermark), col(WRITTEN_AT)


def _non_future_loaded_at() -> Column:
    return when(col("loaded_at") <= timestamp_ntz_literal(utc_now()), col("loaded_at"))
