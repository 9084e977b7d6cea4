"""Daily job: reload raw bars, stage them, refresh the four marts and run data quality checks."""

import threading
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from tickerloom.operators.feed import Tickers, create_ticker_df
from tickerloom.plans.build import published_models, run_models
from tickerloom.plans.ingest import reload_raw_bars
from tickerloom.plans.marts import MARTS
from tickerloom.plans.steps import run_with_retries
from tickerloom.quality.checks import quality_report
from tickerloom.schemas import QUALITY_REPORT
from tickerloom.sources.changes import replace_date_range
from tickerloom.sources.files import read_json_state, write_json_state
from tickerloom.sources.quotes import HISTORY_DAYS
from tickerloom.sources.warehouse import Warehouse

RETRIES = 2
RETRY_DELAY_SECONDS = 300


def daily_run(
    warehouse: Warehouse,
    quote_paths: str | Sequence[str],
    tickers: Tickers,
    run_date: date | None = None,
    days: int = HISTORY_DAYS,
    retries: int = RETRIES,
    retry_delay_seconds: float = RETRY_DELAY_SECONDS,
    resume: bool = True,
) -> DataFrame:
    """Run the daily steps in dependency order and return the stored quality report.

    A step that exhausts its retries blocks its downstream steps. A rerun with the same dates,
    paths and tickers skips completed steps, unless ``resume`` is False. Every step is idempotent,
    so the resulting tables are the same either way.
    """
    run_date = run_date or date.today()
    tickers_df = create_ticker_df(warehouse.spark, tickers).distinct()
    (checksum,) = tickers_df.agg(bit_xor(xxhash64("ticker"))).first()
    run_key = f"{days} days before {run_date} from {quote_paths} for tickers with checksum {checksum}"
    checkpoint = _RunCheckpoint(warehouse, run_key, resume)

    def run_step(name: str, action: Callable[[], object]) -> None:
        if name not in checkpoint.finished:
            run_with_retries(name, action, retries, retry_delay_seconds)
            checkpoint.record(name)

    run_step(
        "reload",
        partial(reload_raw_bars, warehouse, quote_paths, tickers, run_date, days),
    )
    run_step("stage", warehouse.publish_staged_view)
    run_models(
        warehouse,
        {
            m.name: partial(run_step, m.name, partial(m.refresh, warehouse))
            for m in MARTS.values()
        },
    )
    run_step("check", partial(store_quality_report, warehouse, run_date))
    checkpoint.close()
    return read_quality_report(warehouse, run_date)


def store_quality_report(warehouse: Warehouse, run_date: date) -> None:
    """Check the published models and store the report for ``run_date``, preserving other dates."""
    report_df = quality_report(published_models(warehouse)).withColumn(
        "run_date", lit(run_date)
    )
    next_day = run_date + timedelta(days=1)
    replace_date_range(report_df, warehouse.table("quality_report"), run_date, next_day)


def read_quality_report(warehouse: Warehouse, run_date: date) -> DataFrame:
    reports_df = warehouse.read("quality_report")
    return reports_df.filter(col("run_date") == run_date).select(*QUALITY_REPORT.names)


class _RunCheckpoint:
    """Tracks the current run's completed steps in a warehouse state file."""

    def __init__(self, warehouse: Warehouse, run: str, resume: bool):
        self._spark = warehouse.spark
        self._path = warehouse.state_path("daily_run.json")
        self._run = run
        self._lock = threading.Lock()
        state = read_json_state(self._spark, self._path)
        self.finished: list[str] = (
            state["finished"] if resume and state.get("run") == run else []
        )

    def record(self, step: str) -> None:
        with self._lock:
            self.finished.append(step)
            write_json_state(
                self._spark, self._path, {"run": self._run, "finished": self.finished}
            )

    def close(self) -> None:
        write_json_state(self._spark, self._path, {})
