"""Tests for the daily job's retry, failure and restart behavior."""

from datetime import timedelta
from functools import partial

import pytest

from tests.building import quote_row, write_parquet
from tests.comparing import collect_sorted_rows
from tests.warehouses import (
    DAYS,
    assert_marts_match_rebuild,
    build_small_warehouse,
    closes,
)
from tickerloom import schemas
from tickerloom.plans import daily, ingest
from tickerloom.plans.build import ModelsFailedError
from tickerloom.plans.marts import Mart

RUN_DATE = DAYS[123]


@pytest.fixture
def run(warehouse, tmp_path):
    """Bind the daily job to a feed without BBB and CCC, so the reload also deletes bars."""
    quotes = [quote_row("AAA", day, close) for day, close in zip(DAYS, closes(4))]
    path = write_parquet(tmp_path / "quotes.parquet", quotes, schemas.QUOTE_FEED)
    build_small_warehouse(warehouse)
    return partial(
        daily.daily_run, warehouse, path, ["AAA"], days=70, retry_delay_seconds=0
    )


def inject_refresh_failures(monkeypatch, mart_name: str, times: int) -> list[str]:
    """Fail a mart's first `times` refreshes and return a live log of all refresh attempts."""
    attempts, original_refresh = [], Mart.refresh

    def flaky_refresh(mart, warehouse):
        attempts.append(mart.name)
        if mart.name == mart_name and attempts.count(mart_name) <= times:
            raise OSError("lost the cluster")
        original_refresh(mart, warehouse)

    monkeypatch.setattr(Mart, "refresh", flaky_refresh)
    return attempts


def test_run_succeeds_after_two_step_failures(warehouse, run, monkeypatch):
    attempts = inject_refresh_failures(monkeypatch, "daily_returns", times=2)
    report = run(RUN_DATE)
    assert attempts.count("daily_returns") == 3
    assert report.count() == 23
    assert collect_sorted_rows(
        report.filter("NOT passed"), "column_name", "failures"
    ) == [("sector", 35)]
    assert_marts_match_rebuild(warehouse)


def test_run_aborts_on_third_failure_and_resumes_on_restart(
    warehouse, run, monkeypatch
):
    attempts = inject_refresh_failures(monkeypatch, "moving_averages", times=3)
    with pytest.raises(ModelsFailedError):
        run(RUN_DATE)
    assert "volatility" not in attempts and warehouse.read("quality_report").isEmpty()

    attempt_count = len(attempts)
    load_timestamps = collect_sorted_rows(warehouse.read("raw_bars"), "loaded_at")
    assert run(RUN_DATE).count() == 23
    assert attempts[attempt_count:] == ["moving_averages", "volatility"]
    assert (
        collect_sorted_rows(warehouse.read("raw_bars"), "loaded_at") == load_timestamps
    )
    assert_marts_match_rebuild(warehouse)


def test_next_day_run_recovers_from_incomplete_run(warehouse, run, monkeypatch):
    inject_refresh_failures(monkeypatch, "daily_returns", times=3)
    with pytest.raises(ModelsFailedError):
        run(RUN_DATE)
    run(RUN_DATE + timedelta(days=1))
    assert_marts_match_rebuild(warehouse)


def test_restart_with_different_tickers_reloads_with_single_feed_scan(
    warehouse, run, monkeypatch
):
    inject_refresh_failures(monkeypatch, "daily_returns", times=3)
    with pytest.raises(ModelsFailedError):
        run(RUN_DATE)
    scan_count = warehouse.spark.sparkContext.accumulator(0)
    original_scan = ingest.scan_quotes

    def counting_scan(*args):
        def record_scan(batches):
            scan_count.add(1)
            return batches

        return original_scan(*args).mapInArrow(record_scan, schemas.QUOTE_FEED)

    monkeypatch.setattr(ingest, "scan_quotes", counting_scan)
    daily.daily_run(*run.args[:2], ["AAA", "GONE"], RUN_DATE, **run.keywords)
    assert collect_sorted_rows(warehouse.read("missing_tickers"), "ticker") == [
        ("GONE",)
    ]
    assert scan_count.value == 1
