"""Tests for shuffle and broadcast row counts in warehouse jobs. All bars are synthetic."""

from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    date_sub,
    dayofyear,
    explode,
    lit,
    lower,
    nullif,
    sequence,
)

from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.metering import metered
from tests.warehouses import build_small_warehouse, count_rows_per_file
from tickerloom import schemas
from tickerloom.operators import marts
from tickerloom.operators.staging import stage_ohlcv
from tickerloom.plans.build import build_models
from tickerloom.plans.ingest import import_raw_bars
from tickerloom.plans.marts import DAILY_RETURNS, VOLATILITY
from tickerloom.quality.checks import EXPECTATIONS, Expectations, quality_report
from tickerloom.sources import tables
from tickerloom.sources.changes import merge_newer, merge_upsert, replace_date_range

SESSIONS = 60


def market(spark, num_tickers: int, close: int = 10) -> DataFrame:
    """Generate one raw bar per ticker per day for two months."""
    return spark.range(num_tickers * SESSIONS, numPartitions=2).selectExpr(
        f"concat('T', id div {SESSIONS}) AS ticker",
        f"date_add(DATE '2024-01-01', int(id % {SESSIONS})) AS bar_date",
        *[f"CAST({close} AS DECIMAL(18, 4)) AS {name}" for name in schemas.BAR_PRICES],
        "1000L AS volume",
        "TIMESTAMP_NTZ '2024-03-01' AS loaded_at",
    )


def test_large_merge_is_not_broadcast_despite_small_files(spark, warehouse):
    import_raw_bars(warehouse, market(spark, 10, close=30).union(market(spark, 2100)))
    raw_table = warehouse.table("raw_bars")
    with metered(spark) as metrics:
        merge_newer(market(spark, 2000, close=20), raw_table, col("close_px"))
        close_counts = collect_sorted_rows(raw_table.read().groupBy("close_px").count())
    assert close_counts == [
        (10, 110 * SESSIONS),
        (20, 1990 * SESSIONS),
        (30, 10 * SESSIONS),
    ]
    assert max(metrics.broadcast, default=0) < 10_000 < max(metrics.shuffled)


def test_import_and_reload_do_not_shuffle(spark, warehouse):
    raw_table = warehouse.table("raw_bars")
    with metered(spark) as metrics:
        import_raw_bars(warehouse, market(spark, 50))
        replace_date_range(market(spark, 40, close=20), raw_table, date(2024, 2, 1))
    assert collect_sorted_rows(raw_table.read().groupBy("close_px").count()) == [
        (10, 50 * 31),
        (20, 40 * 29),
    ]
    assert sum(metrics.shuffled) == 0


def test_merge_on_read_of_large_batches_shuffles_only_affected_rows(
    spark, warehouse, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 0)
    keyless_df = market(spark, 1).limit(1).drop("ticker", "bar_date")
    import_raw_bars(
        warehouse, market(spark, 200).unionByName(keyless_df, allowMissingColumns=True)
    )
    raw_table = warehouse.table("raw_bars")
    merge_upsert(
        market(spark, 3, close=20).withColumn("ticker", lower("ticker")), raw_table
    )
    merge_upsert(
        keyless_df.withColumn("close_px", lit(40)), raw_table, check_keys=False
    )
    raw_table.add_batch(market(spark, 1), lit(tables.DELETE))
    raw_table.append(market(spark, 4, close=30))
    with metered(spark) as metrics:
        close_counts = collect_sorted_rows(raw_table.read().groupBy("close_px").count())
    assert close_counts == [
        (10, 197 * SESSIONS),
        (20, 2 * SESSIONS),
        (30, 4 * SESSIONS),
        (40, 1),
    ]
    assert 0 < sum(metrics.shuffled) < 20 * SESSIONS
    raw_table.settle()
    assert (
        collect_sorted_rows(raw_table.read().groupBy("close_px").count())
        == close_counts
    )


def test_build_shuffles_each_input_once_without_shuffling_duplicates(spark, warehouse):
    duplicates = market(spark, 1).withColumn(
        "volume", explode(sequence(lit(1), lit(2000)))
    )
    import_raw_bars(warehouse, market(spark, 100).union(duplicates))
    with metered(spark) as metrics:
        build_models(warehouse, ["staged_bars", *VOLATILITY.inputs, VOLATILITY.name])
    assert 3.5 < sum(metrics.shuffled) / (100 * SESSIONS) < 4.5
    expected = marts.daily_returns(warehouse.read("staged_bars"))
    assert_same_rows(DAILY_RETURNS.read(warehouse), expected)


def test_attach_moving_averages_matches_left_join(spark):
    bars = market(spark, 3).withColumn("close_px", dayofyear("bar_date"))
    staged = stage_ohlcv(bars).withColumn("ticker", nullif("ticker", lit("T0")))
    returns = marts.daily_returns(staged).filter("day(trading_date) % 3 > 0")
    averages = marts.moving_averages(staged).filter("day(trading_date) % 4 > 1")
    joined = returns.join(averages.drop("close_price"), schemas.BAR_KEY, "left")
    actual = marts.attach_moving_averages(returns, averages)
    assert_same_rows(actual, joined.select(*returns.columns, "sma_7", "sma_30"))


def test_built_and_merged_files_use_zstd_compression(spark, warehouse):
    build_small_warehouse(warehouse)
    merge_upsert(market(spark, 1), warehouse.table("raw_bars"))
    footers = [pq.read_metadata(path) for path in +count_rows_per_file(warehouse)]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}


def test_quality_report_checks_uniqueness_without_shuffling_every_key(spark):
    staged = stage_ohlcv(
        market(spark, 100).union(market(spark, 2)).union(market(spark, 1))
    )
    near_epoch_df = staged.withColumn("trading_date", date_sub("trading_date", 19_750))
    expectations = {
        "bars": EXPECTATIONS["staged_bars"],
        "tickers": Expectations(["ticker"]),
    }
    report = quality_report(dict.fromkeys(expectations, near_epoch_df), expectations)
    with metered(spark) as metrics:
        failed_checks = collect_sorted_rows(
            report.filter("NOT passed"), "model", "check_name", "failures"
        )
    assert failed_checks == [
        ("bars", "unique", 2 * SESSIONS),
        ("tickers", "unique", 100),
    ]
    assert 0 < sum(metrics.shuffled) < 100 * SESSIONS / 5
