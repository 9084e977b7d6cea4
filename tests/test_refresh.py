"""Tests that an incremental refresh matches a full rebuild while rewriting few rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import frame, raw_row, raw_series
from tests.comparing import collect_sorted_rows
from tests.warehouses import (
    DAYS,
    assert_marts_match_rebuild,
    build_small_warehouse,
    closes,
    count_rows_per_file,
)
from tickerloom import schemas
from tickerloom.functions.dates import timestamp_ntz_literal, with_loaded_at, utc_now
from tickerloom.plans import marts
from tickerloom.plans.build import ModelsFailedError, build_models, refresh_marts
from tickerloom.plans.sector_map import store_sector_map
from tickerloom.sources.changes import materialize_table


@pytest.fixture
def built(warehouse):
    return build_small_warehouse(warehouse)


def load(warehouse, rows: list[dict]) -> None:
    warehouse.table("raw_bars").append(
        with_loaded_at(frame(warehouse.spark, rows, schemas.RAW_BARS))
    )


def find_rewritten_old_keys(warehouse, mart: str, since: datetime) -> list[tuple]:
    """Return the keys of rows that predate all lookback windows but were written after ``since``."""
    old_rows = warehouse.read(mart).filter(col("trading_date") < date(2024, 5, 1))
    return collect_sorted_rows(
        old_rows.filter(col("loaded_at") > timestamp_ntz_literal(since)),
        *marts.MARTS[mart].key,
    )


def test_new_late_and_corrected_bars_propagate_to_all_marts(built):
    load(
        built,
        [
            raw_row("CCC", DAYS[121], 70),
            raw_row("HALTED", DAYS[121], 70),
            raw_row("aaa", DAYS[5], None),
            raw_row("BBB", DAYS[20], 80),
            *raw_series("NEW", DAYS[10:122], closes(2)),
        ],
    )
    for _ in range(2):
        refresh_marts(built)
        assert_marts_match_rebuild(built)


def test_correction_rewrites_only_rows_with_affected_window_frames(built):
    load(built, [raw_row("AAA", DAYS[5], 99)])
    started_at = utc_now()
    refresh_marts(built)
    assert find_rewritten_old_keys(built, "daily_returns", started_at) == [
        ("AAA", d) for d in DAYS[5:7]
    ]
    assert find_rewritten_old_keys(built, "moving_averages", started_at) == [
        ("AAA", d) for d in DAYS[5:35]
    ]
    assert {
        d for _, d in find_rewritten_old_keys(built, "sector_performance", started_at)
    } == {*DAYS[5:7]}


def test_refresh_writes_only_changed_rows_and_compaction_preserves_data(built):
    counts_before = count_rows_per_file(built)
    refresh_marts(built, ["daily_returns", "moving_averages", "volatility"])
    assert count_rows_per_file(built) == counts_before
    load(built, [raw_row("AAA", DAYS[5], 99)])
    refresh_marts(built, ["daily_returns", "moving_averages", "volatility"])
    assert (count_rows_per_file(built) - counts_before).total() == 1 + 2 + 30 + 59
    for mart in marts.MARTS.values():
        mart.settle(built)
    refresh_marts(built)
    assert_marts_match_rebuild(built)


def test_refresh_is_noop_until_an_input_changes(spark, built, monkeypatch):
    with monkeypatch.context() as patch:
        patch.delattr(marts, "recomputed")
        patch.delattr(marts, "merge_upsert")
        refresh_marts(built)
    backdated = raw_row("CCC", DAYS[121], 70, loaded_at=datetime(2000, 1, 1))
    built.table("raw_bars").append(frame(spark, [backdated], schemas.RAW_BARS))
    refresh_marts(built)
    assert_marts_match_rebuild(built)


def test_null_or_future_loaded_at_does_not_cause_missed_changes(spark, built):
    bad_timestamp_rows = [
        raw_row("BBB", DAYS[20], 80, loaded_at=None),
        raw_row("CCC", DAYS[8], 80, loaded_at=datetime(2199, 1, 1)),
    ]
    built.table("raw_bars").append(frame(spark, bad_timestamp_rows, schemas.RAW_BARS))
    refresh_marts(built)
    load(built, [raw_row("AAA", DAYS[3], 99)])
    started_at = utc_now()
    refresh_marts(built)
    assert_marts_match_rebuild(built)
    assert find_rewritten_old_keys(built, "daily_returns", started_at) == [
        ("AAA", d) for d in DAYS[3:5]
    ]


def test_refresh_with_since_propagates_manual_deletes(built):
    raw = built.table("raw_bars")
    materialize_table(
        raw.read().filter(f"ticker = 'AAA' OR bar_date < '{DAYS[60]}'"), raw
    )
    drift = marts.DAILY_RETURNS.drift(built).groupBy("issue").agg(F.min("trading_date"))
    assert collect_sorted_rows(drift) == [("orphaned", DAYS[60])]
    marts.DAILY_RETURNS.refresh(built, since=DAYS[60])
    marts.MOVING_AVERAGES.refresh(built, since=DAYS[60])
    refresh_marts(built, ["volatility", "sector_performance"])
    assert_marts_match_rebuild(built)


def test_restatement_also_applies_corrections_before_its_range(built):
    load(built, [raw_row("AAA", DAYS[5], 99), raw_row("BBB", DAYS[108], 80)])
    started_at = utc_now()
    refresh_marts(built, since=DAYS[110])
    assert_marts_match_rebuild(built)
    assert find_rewritten_old_keys(built, "daily_returns", started_at) == [
        ("AAA", d) for d in DAYS[5:7]
    ]
    assert find_rewritten_old_keys(built, "moving_averages", started_at) == [
        ("AAA", d) for d in DAYS[5:35]
    ]


def test_drift_reports_pending_changes(built):
    unchanged_close = closes(3)[5]
    load(
        built,
        [
            raw_row("AAA", DAYS[5], unchanged_close, volume=None),
            raw_row("NEW", DAYS[9], 1),
        ],
    )
    assert collect_sorted_rows(marts.DAILY_RETURNS.drift(built)) == [
        ("AAA", DAYS[5], "outdated", "volume"),
        ("NEW", DAYS[9], "missing", None),
    ]
    refresh_marts(built)
    assert all(mart.drift(built).isEmpty() for mart in marts.MARTS.values())


def test_truncated_mart_and_new_sector_map_trigger_full_rebuilds(spark, built):
    materialize_table(
        frame(spark, [], schemas.MOVING_AVERAGES), built.table("moving_averages")
    )
    store_sector_map(
        built, frame(spark, [("AAA", "", "Other", "")], schemas.TICKER_SECTORS)
    )
    refresh_marts(built)
    assert_marts_match_rebuild(built)


def test_failed_mart_blocks_only_dependents_and_recovers_on_next_refresh(
    built, monkeypatch
):
    original_merge = marts.merge_upsert

    def fail_for_averages(df, target, *args, **kwargs):
        if target.name.endswith("moving_averages"):
            raise OSError("lost the cluster")
        original_merge(df, target, *args, **kwargs)

    load(built, [raw_row("AAA", DAYS[5], 99)])
    with monkeypatch.context() as patch, pytest.raises(ModelsFailedError) as exc_info:
        patch.setattr(marts, "merge_upsert", fail_for_averages)
        refresh_marts(built)
    assert list(exc_info.value.failed) == ["moving_averages"]
    assert exc_info.value.skipped == ["volatility"]

    # Refreshing the downstream mart first must not make it miss later upstream changes.
    marts.VOLATILITY.refresh(built)
    refresh_marts(built)
    assert_marts_match_rebuild(built)


def test_build_publishes_layer_namespaces_and_staged_view(spark, built):
    published = {
        (table.namespace[0].removeprefix(f"{built.name}_"), table.name, table.tableType)
        for database in spark.catalog.listDatabases(f"{built.name}_*")
        for table in spark.catalog.listTables(database.name)
        if not table.isTemporary
    }
    tables = [("raw", "raw_bars"), ("reference", "ticker_sectors")]
    tables += [("mart", name) for name in marts.MARTS]
    assert published == {
        ("cleaned", "staged_bars", "VIEW"),
        *[(layer, name, "VIEW") for layer, name in tables],
        *[(layer, f"{name}_settled", "EXTERNAL") for layer, name in tables],
    }
    with pytest.raises(ValueError, match="daily_retruns"):
        build_models(built, ["daily_retruns"])
