"""Tests for how many times warehouse jobs scan their inputs. All bars are synthetic."""

from datetime import date, datetime
from pathlib import Path
from threading import Barrier

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tests.building import frame, raw_row, raw_series
from tests.comparing import collect_sorted_rows
from tests.metering import metered, count_rows_read
from tests.warehouses import DAYS, assert_marts_match_rebuild, closes
from tickerloom import schemas
from tickerloom.functions.dates import with_loaded_at
from tickerloom.plans.build import build_models, refresh_marts
from tickerloom.plans.ingest import import_raw_bars
from tickerloom.plans.marts import DAILY_RETURNS, MARTS, MOVING_AVERAGES, VOLATILITY
from tickerloom.plans.progress import (
    Progress,
    find_changes,
    advance_progress,
    read_progress,
)
from tickerloom.plans.steps import gather_results
from tickerloom.sources import tables
from tickerloom.sources.changes import merge_upsert
from tickerloom.sources.scratch import materialized

TICKERS, SESSIONS = 10, 730
BAR_COUNT = TICKERS * SESSIONS
JAN, FEB, MAR = (date(2024, month, 15) for month in (1, 2, 3))


def market(spark) -> DataFrame:
    """Generate one raw bar per ticker for every day of 2022 and 2023."""
    return spark.range(BAR_COUNT, numPartitions=1).selectExpr(
        f"concat('T', id div {SESSIONS}) AS ticker",
        f"date_add(DATE '2022-01-01', int(id % {SESSIONS})) AS bar_date",
        *[
            f"CAST(50 + id % 11 AS DECIMAL(18, 4)) AS {name}"
            for name in schemas.BAR_PRICES
        ],
        "1000L AS volume",
        "TIMESTAMP_NTZ '2024-01-01' AS loaded_at",
    )


def test_partitions_unaffected_by_large_merge_are_read_once(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    import_raw_bars(warehouse, market(spark))
    raw = warehouse.table("raw_bars")
    december = market(spark).filter("bar_date >= '2023-12-01'")
    merge_upsert(december.withColumn("volume", lit(7)), raw)
    assert BAR_COUNT < count_rows_read(spark, raw.read().collect) < 1.25 * BAR_COUNT
    assert collect_sorted_rows(raw.read().groupBy("volume").count()) == [
        (7, 310),
        (1000, BAR_COUNT - 310),
    ]


def test_large_merges_replace_rows_with_duplicate_and_null_keys(
    spark, warehouse, monkeypatch
):
    def make_bars(close: int, *keys: tuple) -> DataFrame:
        return frame(spark, [raw_row(*key, close) for key in keys], schemas.RAW_BARS)

    def collect_bars(df: DataFrame) -> list[tuple]:
        return collect_sorted_rows(df, "close_px", "ticker", "bar_date")

    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    import_raw_bars(
        warehouse, make_bars(1, *[(None, JAN), ("A", None), ("A", FEB), ("A", MAR)] * 2)
    )
    raw = warehouse.table("raw_bars")
    merge_upsert(make_bars(2, (None, JAN), ("A", None)), raw)
    earlier_snapshot = raw.read()
    merge_upsert(make_bars(3, ("A", None), ("A", FEB)), raw)
    unchanged = [(1, "A", MAR), (1, "A", MAR), (2, None, JAN)]
    assert collect_bars(raw.read()) == [*unchanged, (3, "A", None), (3, "A", FEB)]
    assert collect_bars(earlier_snapshot) == [
        (1, "A", FEB),
        (1, "A", FEB),
        *unchanged,
        (2, "A", None),
    ]
    raw.add_batch(make_bars(4, ("A", None), ("B", FEB)), lit(tables.DELETE))
    assert collect_bars(raw.read()) == [*unchanged, (3, "A", FEB)]


def test_volatility_refresh_skips_averages_before_first_change(spark, warehouse):
    import_raw_bars(warehouse, market(spark))
    build_models(warehouse, [*VOLATILITY.inputs, VOLATILITY.name])
    correction = frame(spark, [raw_row("T1", date(2023, 9, 20), 99)], schemas.RAW_BARS)
    warehouse.table("raw_bars").append(with_loaded_at(correction))
    refresh_marts(warehouse, VOLATILITY.inputs)
    assert (
        BAR_COUNT
        < count_rows_read(spark, lambda: VOLATILITY.refresh(warehouse))
        < 1.75 * BAR_COUNT
    )
    assert VOLATILITY.drift(warehouse).isEmpty()


def test_returns_and_averages_share_deduplication_of_reloaded_tickers(spark, warehouse):
    def make_duplicates(condition: str) -> DataFrame:
        copy_id = explode(sequence(lit(1), lit(1000)))
        return market(spark).filter(condition).withColumn("volume", copy_id)

    # T0 is halted for six months, so its lookback rows share partitions with its duplicates.
    raw = (
        market(spark)
        .filter("ticker <> 'T0' OR bar_date NOT BETWEEN '2022-07-01' AND '2023-01-10'")
        .union(make_duplicates("ticker = 'T0' AND bar_date = '2022-06-30'"))
        .union(make_duplicates("ticker = 'T1' AND bar_date = '2023-06-30'"))
    )
    import_raw_bars(warehouse, raw)
    mart_names = VOLATILITY.inputs
    row_count = raw.count()
    assert (
        row_count
        < count_rows_read(spark, lambda: build_models(warehouse, mart_names))
        < 6.5 * row_count
    )
    assert (
        count_rows_read(
            spark, lambda: refresh_marts(warehouse, mart_names, date(2023, 1, 1))
        )
        < 5 * row_count
    )
    with metered(spark) as metrics:
        MOVING_AVERAGES.refresh(warehouse, since=date(2023, 1, 1))
    assert BAR_COUNT / 2 < max(metrics.shuffled) < 0.65 * BAR_COUNT
    assert (
        DAILY_RETURNS.drift(warehouse).isEmpty()
        and MOVING_AVERAGES.drift(warehouse).isEmpty()
    )


def test_build_and_restatement_match_rebuild_with_duplicate_and_null_bars(
    spark, warehouse
):
    rows = [
        *raw_series("TWICE", DAYS, closes(3)) * 2,
        *raw_series("HALTED", DAYS[:35] + DAYS[112:], closes(5)) * 3,
        *raw_series("PAUSED", DAYS[:95] + DAYS[112:], closes(7)) * 3,
        *raw_series("", DAYS, [None, *closes(6)], loaded_at=None),
        *[raw_row(None, DAYS[115], 1), raw_row("TWICE", None, 1)] * 2,
    ]
    import_raw_bars(warehouse, frame(spark, rows, schemas.RAW_BARS))
    build_models(warehouse)
    assert_marts_match_rebuild(warehouse)
    correction = frame(spark, [raw_row("twice", DAYS[115], None)], schemas.RAW_BARS)
    warehouse.table("raw_bars").append(with_loaded_at(correction))
    refresh_marts(warehouse, since=DAYS[100])
    assert_marts_match_rebuild(warehouse)


def test_shared_results_are_released_when_last_context_exits(spark, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    shared = warehouse.shared
    paths_before = set(checkpoint_dir.iterdir())
    with shared:
        with shared:
            shared.once("numbers", materialized(spark.range(1)))
        assert shared.once("numbers", materialized(spark.range(2))).count() == 1
    assert set(checkpoint_dir.iterdir()) == paths_before
    with shared:
        assert shared.once("numbers", materialized(spark.range(3))).count() == 3


def test_progress_tracking_and_change_detection_share_one_scan(
    spark, warehouse, tmp_path
):
    raw_dir = str(tmp_path / "raw")
    ticker_marts = [*VOLATILITY.inputs, VOLATILITY.name]
    correction = frame(spark, [raw_row("T1", date(2023, 9, 20), 99)], schemas.RAW_BARS)
    market(spark).union(with_loaded_at(correction)).coalesce(1).write.parquet(raw_dir)
    raw_table = warehouse.link_raw_files(raw_dir)
    spark.sql(
        f"CREATE VIEW {raw_table}_uncorrected AS SELECT * FROM {raw_table} WHERE close_px < 99"
    )
    warehouse.publish_staged_view(f"{raw_table}_uncorrected")
    assert (
        BAR_COUNT
        < count_rows_read(spark, lambda: build_models(warehouse, ticker_marts))
        < 6.5 * BAR_COUNT
    )
    warehouse.publish_staged_view(raw_table)
    # Without partition pruning, each mart scans for sparse tickers, recent bars and older bars.
    assert (
        count_rows_read(spark, lambda: refresh_marts(warehouse, VOLATILITY.inputs))
        < 7.5 * BAR_COUNT
    )
    VOLATILITY.refresh(warehouse)
    assert all(MARTS[name].drift(warehouse).isEmpty() for name in ticker_marts)


@pytest.mark.parametrize(
    "stamps", [[], [None, datetime(2024, 3, 10, 2, 30), datetime(2199, 1, 1)]]
)
def test_observed_progress_matches_change_detection_scan(spark, warehouse, stamps):
    def read_all_progress() -> dict[str, Progress]:
        return {name: read_progress(warehouse, name) for name in MARTS}

    def scan_progress(name: str, previous: Progress) -> Progress:
        inputs = [warehouse.read(input_name) for input_name in MARTS[name].inputs]
        return advance_progress(find_changes(inputs, previous), previous)[0]

    keys = [("A", JAN), ("A", MAR), ("A", MAR), (None, MAR)]
    rows = [
        raw_row(*key, 5, loaded_at=timestamp) for key in keys for timestamp in stamps
    ]
    import_raw_bars(warehouse, frame(spark, rows, schemas.RAW_BARS))
    # There is no sector map, so the sector mart is empty regardless of the returns.
    build_models(warehouse)
    initial = read_all_progress()
    assert initial == {name: scan_progress(name, Progress()) for name in MARTS}
    new_bars = frame(spark, rows, schemas.RAW_BARS).filter(col("bar_date") == MAR)
    warehouse.table("raw_bars").append(with_loaded_at(new_bars))
    refresh_marts(warehouse, since=FEB)
    assert read_all_progress() == {
        name: scan_progress(name, previous) for name, previous in initial.items()
    }


def test_concurrent_steps_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def run_step(name: str) -> str:
        sc.setLocalProperty("step", name)
        barrier.wait()
        return sc.getLocalProperty("step")

    assert gather_results(spark, lambda: run_step("a"), lambda: run_step("b")) == [
        "a",
        "b",
    ]
