"""Sorted extracts of the marts for tools outside Spark."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tickerloom.plans.steps import run_concurrently
from tickerloom.sources.scratch import store

# Mart name -> (series key column, columns used by reports).
EXTRACTS = {
    "daily_returns": (
        "ticker",
        ["close_price", "daily_return_pct", "daily_log_return"],
    ),
    "moving_averages": (
        "ticker",
        ["close_price", "sma_7", "sma_30", "price_to_sma_30"],
    ),
    "volatility": (
        "ticker",
        [
            "annualized_volatility_30d",
            "annualized_volatility_7d",
            "golden_cross_signal",
        ],
    ),
    "sector_performance": (
        "sector",
        [
            "avg_daily_return_pct",
            "breadth_pct",
            "ticker_count",
            "best_return_pct",
            "worst_return_pct",
        ],
    ),
}


def ordered_history(mart: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return mart.select(key, "trading_date", *columns).orderBy(key, "trading_date")


def export_histories(
    marts: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each mart's extract to ``<output_dir>/<mart>`` and return DataFrames that read them.

    Each extract is globally sorted when its Parquet files are read in part-number order.
    """
    write_tasks = {
        name: partial(
            store, ordered_history(marts[name], key, columns), f"{output_dir}/{name}"
        )
        for name, (key, columns) in EXTRACTS.items()
    }
    futures = run_concurrently(marts["daily_returns"].sparkSession, write_tasks)
    return {name: future.result() for name, future in futures.items()}
