"""Tests that streaming jobs match batch results regardless of arrival order or restarts."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tests.building import frame, landed_row, price, write_parquet
from tests.comparing import collect_sorted_rows
from tests.warehouses import DAYS, assert_marts_match_rebuild, build_small_warehouse
from tickerloom import schemas
from tickerloom.operators.feed import VENDOR_COLUMN_MAP
from tickerloom.sources.landing import land_snapshot
from tickerloom.sources.tables import Table
from tickerloom.specs import load_query_sql
from tickerloom.streaming import ingest, queries, signals, summaries
from tickerloom.streaming.arrivals import Arrivals

JOBS = {
    queries.stream_ingest_quotes: ingest.ingest_quotes,
    queries.stream_load_quality: ingest.track_load_quality,
    queries.stream_latest_signals: signals.track_latest_signals,
    queries.stream_return_alerts: summaries.track_return_alerts,
    queries.stream_sector_turnover: summaries.track_sector_turnover,
    queries.stream_weekly_bars: summaries.track_weekly_bars,
}


def crash_after_first_write(monkeypatch, job) -> None:
    """Run ``job`` and fail it after its first table write, before the batch is checkpointed."""

    def inject_failure(write):
        def write_then_fail(*args, **kwargs):
            write(*args, **kwargs)
            raise OSError("lost the cluster")

        return write_then_fail

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        for name in ("_write", "add_batch"):
            patch.setattr(Table, name, inject_failure(getattr(Table, name)))
        job()


def test_quote_stream_reads_same_files_as_batch_load(spark, warehouse, tmp_path):
    (tmp_path / "in box").mkdir()
    for name in ("AAA.CSV", "BBB.csv"):
        text = f"{','.join(VENDOR_COLUMN_MAP)}\n2024-06-03,1,1,1,2,1,7\n"
        (tmp_path / "in box" / name).write_text(text)
        raw = ingest.ingest_quotes(warehouse, Arrivals(str(tmp_path / "in box")))
    assert collect_sorted_rows(raw.read(), "ticker", "close_px") == [
        ("AAA", price(2)),
        ("BBB", price(2)),
    ]


def test_stream_recovers_when_snapshot_is_overwritten_after_crash(
    spark, warehouse, tmp_path, monkeypatch
):
    def write_snapshot(close: float) -> None:
        bars = frame(
            spark, [landed_row("AAA", DAYS[0], close, DAYS[0])], schemas.LANDED_BARS
        )
        land_snapshot(bars, str(tmp_path / "landing"), DAYS[1])

    def run_stream():
        ingest.refresh_on_arrival(warehouse, Arrivals(str(tmp_path / "landing")))

    write_snapshot(1.0)
    crash_after_first_write(monkeypatch, run_stream)
    write_snapshot(2.0)
    run_stream()
    assert collect_sorted_rows(warehouse.read("volatility"), "close_price") == [
        (price(2),)
    ]


def test_stream_handles_out_of_order_snapshots_across_restart(
    warehouse, tmp_path, monkeypatch
):
    build_small_warehouse(warehouse)

    def write_snapshot(snapshot_date, *bars):
        rows = [landed_row(*bar, snapshot_date) for bar in bars]
        path = Path(
            tmp_path, "landing", f"snapshot_date={snapshot_date}", "bars.parquet"
        )
        write_parquet(path, rows, schemas.LANDED_BARS[:-1])

    def run_stream():
        ingest.refresh_on_arrival(warehouse, Arrivals(str(tmp_path / "landing")))

    write_snapshot(DAYS[123], ("aaa", DAYS[10], 61.0), ("AAA", DAYS[123], 62.0))
    crash_after_first_write(monkeypatch, run_stream)
    write_snapshot(DAYS[122], ("AAA", DAYS[10], 99.0), ("AAA", DAYS[11], 63.0))
    run_stream()
    landed = warehouse.read("raw_bars").filter("snapshot_date IS NOT NULL")
    assert collect_sorted_rows(landed, "bar_date", "close_px") == [
        (DAYS[10], price(61)),
        (DAYS[11], price(63)),
        (DAYS[123], price(62)),
    ]
    assert_marts_match_rebuild(warehouse)
