"""Build or refresh the whole warehouse in dependency order."""

import logging
from collections.abc import Callable, Collection, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tickerloom.plans.marts import MARTS
from tickerloom.plans.sector_map import store_sector_map
from tickerloom.plans.steps import run_concurrently
from tickerloom.sources.warehouse import SECTOR_TABLE, STAGED_VIEW, Warehouse

log = logging.getLogger(__name__)

# Models in a tier depend only on earlier tiers, so they can run concurrently.
TIERS = [
    (SECTOR_TABLE, STAGED_VIEW),
    ("daily_returns", "moving_averages"),
    ("volatility", "sector_performance"),
]
MODELS = tuple(name for tier in TIERS for name in tier)


class ModelsFailedError(RuntimeError):
    """Raised when models fail. Their downstream models are skipped and left unchanged."""

    def __init__(self, failed: Mapping[str, BaseException], skipped: Collection[str]):
        super().__init__(f"failed: {list(failed)}; skipped: {list(skipped)}")
        self.failed = dict(failed)
        self.skipped = list(skipped)


def run_models(warehouse: Warehouse, steps: Mapping[str, Callable[[], object]]) -> None:
    """Run each model's step, tier by tier. A failure skips only its downstream models."""
    failed, skipped = {}, []
    for tier in TIERS:
        selected = [name for name in tier if name in steps]
        failed_or_skipped = {*failed, *skipped}
        skipped += [
            name
            for name in selected
            if name in MARTS and failed_or_skipped & set(MARTS[name].inputs)
        ]
        runnable_steps = {name: steps[name] for name in selected if name not in skipped}
        with warehouse.shared:
            futures = run_concurrently(warehouse.spark, runnable_steps)
        for name, future in futures.items():
            if error := future.exception():
                log.error("%s failed", name, exc_info=error)
                failed[name] = error
    if failed:
        raise ModelsFailedError(failed, skipped) from next(iter(failed.values()))


def build_models(
    warehouse: Warehouse,
    select: Collection[str] = MODELS,
    sectors: DataFrame | None = None,
    raw_table: str | None = None,
) -> None:
    """Fully rebuild the selected models from their stored upstream models.

    If ``sectors`` is None, the stored sector map is left unchanged. ``raw_table`` overrides the
    warehouse's own raw table as the staging source.
    """
    if unknown := set(select) - set(MODELS):
        raise ValueError(f"unknown models {sorted(unknown)}; choose from {MODELS}")
    steps = {name: partial(mart.build, warehouse) for name, mart in MARTS.items()}
    steps[STAGED_VIEW] = partial(warehouse.publish_staged_view, raw_table)
    if sectors is not None:
        steps[SECTOR_TABLE] = partial(store_sector_map, warehouse, sectors)
    run_models(
        warehouse, {name: step for name, step in steps.items() if name in select}
    )


def refresh_marts(
    warehouse: Warehouse,
    select: Collection[str] = tuple(MARTS),
    since: date | None = None,
) -> None:
    """Refresh the selected marts, recomputing them from ``since`` onward if it is given."""
    run_models(
        warehouse,
        {name: partial(MARTS[name].refresh, warehouse, since) for name in select},
    )


def published_models(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the staged view and the four marts, keyed by name."""
    return {name: warehouse.read(name) for name in (STAGED_VIEW, *MARTS)}


def describe_models(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its row count, ticker or sector count, and date range."""

    def describe_model(name: str, df: DataFrame) -> DataFrame:
        series_stats = df.groupBy("ticker" if "ticker" in df.columns else "sector").agg(
            count("*").alias("rows"),
            F.min("trading_date").alias("first"),
            F.max("trading_date").alias("last"),
        )
        return series_stats.agg(
            lit(name).alias("model"),
            coalesce(F.sum("rows"), lit(0)).alias("row_count"),
            count("*").alias("series_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
        )

    return reduce(
        DataFrame.unionByName, [describe_model(name, df) for name, df in models.items()]
    )
