"""End-to-end CLI tests for bootstrapping and operating a new warehouse."""

from datetime import date

import pytest

from tests.building import quote_row, raw_series, weekdays, write_parquet
from tests.comparing import collect_sorted_rows
from tickerloom import cli, schemas

DAYS = weekdays(date(2024, 6, 3), 10)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    """Return a CLI runner that expands ``~`` to a temporary directory of small input files."""
    quotes = [
        quote_row(t, d, 10.0 + n * len(t))
        for t in ("A", "BB")
        for n, d in enumerate(DAYS)
    ]
    write_parquet(tmp_path / "quotes.parquet", quotes, schemas.QUOTE_FEED)
    write_parquet(
        tmp_path / "old.parquet", raw_series("A", DAYS, [10, 11]), schemas.RAW_BARS
    )
    write_parquet(
        tmp_path / "lists.parquet", [("all", "A"), ("all", "BB")], schemas.TICKER_LISTS
    )
    (tmp_path / "sectors.csv").write_text("A,A Ltd,Tech,Chips\nBB,B Ltd,Energy,Wells\n")

    def run_command(command: str) -> int:
        argv = [arg.replace("~", str(tmp_path)) for arg in command.split()]
        if argv[0] not in ("land", "query"):
            argv += ["--warehouse", warehouse.root, "--name", warehouse.name]
        return cli.main(argv)

    return run_command


def test_daily_job_bootstraps_warehouse_for_reports_and_exports(
    spark, warehouse, run, tmp_path, capsys
):
    assert run("seed ~/sectors.csv") == 0
    input_args = "--quotes ~/quotes.parquet --ticker-list ~/lists.parquet all"
    assert run(f"daily {input_args} --run-date 2024-06-15") == 0
    assert run("report signals --output ~/board") == 0
    signals_df = spark.read.parquet(str(tmp_path / "board"))
    assert collect_sorted_rows(signals_df, "rank_no", "ticker", "golden_cross") == [
        (1, "BB", "✅ Yes"),
        (2, "A", "✅ Yes"),
    ]

    capsys.readouterr()
    for panel, expected_text in {
        "summary": "2024-06-14",
        "tickers": "BB",
        "volatility": "BB",
        "sectors": "Energy",
        "sector-returns": "Tech",
        "ticker-returns --tickers BB": "BB",
        "ticker-averages --tickers BB": "28.0000",
    }.items():
        assert run(f"report {panel}") == 0
        assert expected_text in capsys.readouterr().out

    assert run("export ~/extracts") == 0
    for mart, columns in {
        "daily_returns": "ticker close_price daily_return_pct daily_log_return",
        "moving_averages": "ticker close_price sma_7 sma_30 price_to_sma_30",
        "volatility": (
            "ticker annualized_volatility_30d annualized_volatility_7d golden_cross_signal"
        ),
        "sector_performance": (
            "sector avg_daily_return_pct breadth_pct ticker_count best_return_pct worst_return_pct"
        ),
    }.items():
        key_column, *metric_columns = columns.split()
        extract_df = spark.read.parquet(str(tmp_path / "extracts" / mart))
        assert extract_df.columns == [key_column, "trading_date", *metric_columns]
        mart_rows = sorted(warehouse.read(mart).select(*extract_df.columns).collect())
        assert len(mart_rows) == 20 and extract_df.collect() == mart_rows


def test_check_exit_code_reflects_data_quality(spark, run, tmp_path, capsys):
    assert run("import ~/old.parquet") == 0
    input_args = "--quotes ~/quotes.parquet --tickers A BB"
    assert run(f"land {input_args} --landing ~/landing --end 2024-06-08") == 0
    assert capsys.readouterr().out.strip().endswith("landing/snapshot_date=2024-06-07")
    assert run("append --landing ~/landing") == 0
    assert run("build --sectors ~/sectors.csv") == 0
    assert run("check --failures ~/failures") == cli.CHECKS_FAILED
    failures_df = spark.read.parquet(str(tmp_path / "failures"))
    assert (
        collect_sorted_rows(failures_df, "model", "check_name")
        == [("staged_bars", "unique")] * 2
    )
    assert run("compact") == 0
    assert run("upsert --landing ~/landing") == 0
    assert run(f"backfill {input_args} --run-date 2024-06-15") == 0
    assert run("drift daily_returns") == cli.CHECKS_FAILED
    assert run("refresh --select daily_returns") == 0
    assert run("drift daily_returns") == 0
    assert run("stream snapshots ~/landing") == 0
    assert run("settle") == 0
    assert not [*tmp_path.rglob("batch_no=*")]
    assert run("check") == 0


def test_reload_without_data_fails_with_clear_message(run, caplog):
    assert (
        run("reload --quotes ~/quotes.parquet --tickers GONE --days 30")
        == cli.JOB_FAILED
    )
    assert "no requested ticker" in caplog.text


def test_query_command_runs_on_data_folder(run, tables_root, capsys):
    assert run(f"query dataset_summary {tables_root / 'sf0.001'}") == 0
    assert "as_of_date" in capsys.readouterr().out
