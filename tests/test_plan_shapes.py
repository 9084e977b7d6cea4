"""Tests for the physical plan properties that determine whether a job scales to large inputs."""

import re
from datetime import date

import pytest

from tests.building import frame, raw_row
from tests.warehouses import DAYS, build_small_warehouse
from tickerloom.cli import folder_queries
from tickerloom.functions.dates import with_loaded_at
from tickerloom.operators.incremental import select_with_context
from tickerloom.plans.progress import find_changes, read_progress
from tickerloom.reports.dashboard import latest_snapshot, price_vs_averages
from tickerloom.schemas import QUOTE_FIELDS, RAW_BARS
from tickerloom.sources.quotes import scan_quotes

QUERIES = folder_queries()


@pytest.fixture
def plan_of(capsys, configure):
    """Disable automatic broadcast joins and return a function that captures a physical plan."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan: str) -> list[list[str]]:
    """Return the hash partitioning keys of each shuffle, in reverse execution order."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


@pytest.mark.parametrize(
    "name",
    [
        "daily_returns",
        "moving_averages",
        "volatility",
        "classify_price_jumps",
        "frozen_price_runs",
        "crossover_events",
        "signal_performance",
        "volume_spikes",
    ],
)
def test_per_ticker_queries_use_two_shuffles_and_no_python_udfs(
    spark, market_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, market_dir))
    assert shuffle_keys(plan) == [["ticker"], ["ticker", "trading_date"]]
    assert "partial_max" in plan.rpartition("Exchange")[2]
    assert not re.search("Python|Arrow|SinglePartition", plan)


@pytest.mark.parametrize(
    "name",
    [
        "sector_performance",
        "ticker_cumulative_returns",
        "missing_tickers",
        "top_movers",
        "industry_performance",
        "watchlist_performance",
        "correlated_peers",
        "sector_correlations",
    ],
)
def test_plan_has_no_broadcast_cross_join_or_single_partition(
    spark, market_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, market_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition", plan)


def test_scan_prunes_unused_columns(spark, market_dir, plan_of):
    plan = plan_of(QUERIES["moving_averages"](spark, market_dir))
    assert re.findall(r"(\w+):", plan.partition("ReadSchema: ")[2]) == [
        "ticker",
        "bar_date",
        "close_px",
        "loaded_at",
    ]


def test_top_movers_applies_group_limit_before_shuffle(spark, market_dir, plan_of):
    plan = plan_of(QUERIES["top_movers"](spark, market_dir))
    assert re.search(r"WindowGroupLimit .* 5, Partial", plan)


@pytest.fixture
def hot_rows(spark, configure):
    """Return data with a third of its rows on one ticker, and lower AQE's skew thresholds."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'HOT', string(id % 997)) AS ticker",
        "date_add(DATE '2024-01-01', int(id % 301)) AS trading_date",
        "rand(1) AS close_price",
    )


def test_scan_quotes_uses_skew_join_with_large_ticker_list(
    spark, hot_rows, plan_of, tmp_path
):
    price_exprs = [f"close_price AS {name}" for name in QUOTE_FIELDS]
    path = str(tmp_path / "quotes")
    hot_rows.selectExpr(
        "ticker", "trading_date AS quote_ts", *price_exprs
    ).write.parquet(path)
    tickers = spark.range(900).selectExpr("if(id < 2, 'HOT', string(id)) AS ticker")
    quotes = scan_quotes(spark, path, tickers, end=date(2024, 12, 1))
    quotes.toArrow()
    assert "SortMergeJoin(skew=true)" in plan_of(quotes)


def test_find_changes_scans_only_new_files(spark, warehouse):
    build_small_warehouse(warehouse)
    late_bars = frame(spark, [raw_row("AAA", DAYS[5], 99)], RAW_BARS)
    warehouse.table("raw_bars").append(with_loaded_at(late_bars))
    staged = warehouse.read("staged_bars")
    changes = find_changes([staged], read_progress(warehouse, "daily_returns"))
    assert [row[:2] for row in changes.collect()] == [("AAA", DAYS[5])]
    scan = changes._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1 < len(staged.inputFiles())


def test_select_with_context_uses_skew_join(hot_rows, plan_of):
    recent = select_with_context(hot_rows, date(2024, 10, 1), context=30)
    recent.toArrow()
    assert "SortMergeJoin(skew=true)" in plan_of(recent)


def test_reports_use_partition_pruning_and_predicate_pushdown(warehouse, plan_of):
    build_small_warehouse(warehouse)
    snapshot_plan = plan_of(
        latest_snapshot(warehouse.read("staged_bars"), date(2024, 3, 5))
    )
    ticker_plan = plan_of(price_vs_averages(warehouse.read("moving_averages"), "AAA"))
    assert re.search(r"PartitionFilters: \[.*= 202403\)\]", snapshot_plan)
    assert "EqualTo(ticker,AAA)" in ticker_plan
