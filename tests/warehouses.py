"""Helpers to build a small test warehouse and compare its marts with a full rebuild."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from tests.building import frame, raw_series, weekdays
from tests.comparing import assert_same_rows
from tickerloom import schemas
from tickerloom.operators import marts
from tickerloom.plans.build import build_models
from tickerloom.plans.ingest import import_raw_bars
from tickerloom.plans.marts import MARTS
from tickerloom.sources.warehouse import STAGED_VIEW, Warehouse

# The 121 stored trading days end on a Monday, so a one-day lookback finds no earlier bar.
DAYS = weekdays(date(2024, 1, 1), 126)
STORED_DAYS = DAYS[:121]


def closes(seed: int) -> list[float]:
    return [50 + (n * seed) % 13 + n / 8 for n in range(len(DAYS))]


def build_small_warehouse(warehouse: Warehouse) -> Warehouse:
    rows = [
        *raw_series("AAA", STORED_DAYS, closes(3)),
        *raw_series("BBB", STORED_DAYS[:20] + STORED_DAYS[21:], closes(5)),
        *raw_series("CCC", STORED_DAYS, closes(6)),
        *raw_series("HALTED", STORED_DAYS[:35], closes(7)),
    ]
    sectors = {
        "AAA": "Tech",
        "BBB": "Tech",
        "CCC": "Energy",
        "HALTED": None,
        "NEW": "Energy",
    }
    sector_rows = [
        (ticker, ticker, sector, sector) for ticker, sector in sectors.items()
    ]
    import_raw_bars(warehouse, frame(warehouse.spark, rows, schemas.RAW_BARS))
    build_models(
        warehouse, sectors=frame(warehouse.spark, sector_rows, schemas.TICKER_SECTORS)
    )
    return warehouse


def assert_marts_match_rebuild(warehouse: Warehouse) -> None:
    staged = warehouse.read(STAGED_VIEW)
    returns = marts.daily_returns(staged)
    averages = marts.moving_averages(staged)
    rebuilt = {
        "daily_returns": returns,
        "moving_averages": averages,
        "volatility": marts.volatility(returns, averages),
        "sector_performance": marts.sector_performance(
            returns, warehouse.read("ticker_sectors")
        ),
    }
    for name, expected in rebuilt.items():
        assert_same_rows(MARTS[name].read(warehouse), expected)


def count_rows_per_file(warehouse: Warehouse) -> Counter:
    """Return the row count of each Parquet file in the warehouse."""
    paths = Path(warehouse.root.removeprefix("file:")).rglob("*.parquet")
    return Counter({path: pq.read_metadata(path).num_rows for path in paths})
