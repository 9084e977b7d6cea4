"""The command line: one subcommand per job, for a scheduler or a person to call."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickerloom.operators.feed import NoQuotesError, Tickers
from tickerloom.plans import build, daily, ingest, sector_map
from tickerloom.plans.marts import MARTS
from tickerloom.quality import checks
from tickerloom.reports import dashboard, export
from tickerloom.schemas import MISSING_TICKERS, TICKER_LISTS
from tickerloom.session import build_session
from tickerloom.sources.landing import read_snapshots
from tickerloom.sources.quotes import HISTORY_DAYS, UnreadableQuotesError
from tickerloom.sources.scratch import materialize
from tickerloom.sources.sector_file import read_sector_lines
from tickerloom.sources.warehouse import (
    RAW_TABLE,
    SECTOR_TABLE,
    STAGED_VIEW,
    TABLES,
    MissingColumnsError,
    Warehouse,
)
from tickerloom.streaming import ingest as stream_ingest
from tickerloom.streaming import signals, summaries
from tickerloom.streaming.arrivals import Arrivals

log = logging.getLogger(__name__)

# Exit statuses. argparse itself exits with 2 on a wrong command line.
JOB_FAILED = 1
CHECKS_FAILED = 3

_QUERY_PACKAGES = [
    "sources",
    "operators",
    "plans",
    "reports",
    "quality",
    "streaming",
    "analytics",
    "models",
]

_PARAMETER_PARSERS = {date: date.fromisoformat, tuple: lambda text: text.split(",")}

_STREAMS: dict[str, Callable[[Warehouse, Arrivals], object]] = {
    "quotes": stream_ingest.ingest_quotes,
    "snapshots": stream_ingest.refresh_on_arrival,
    "load-quality": stream_ingest.track_load_quality,
    "signals": signals.track_latest_signals,
    "alerts": summaries.track_return_alerts,
    "weekly-bars": summaries.track_weekly_bars,
    "turnover": lambda warehouse, arrivals: summaries.track_sector_turnover(
        warehouse, arrivals, warehouse.read(SECTOR_TABLE)
    ),
}

# Each panel as a function of the warehouse and the tickers that were asked for.
_REPORTS: dict[str, Callable[[Warehouse, list[str]], DataFrame]] = {
    "summary": lambda stored, _: dashboard.dataset_summary(stored.read(STAGED_VIEW)),
    "tickers": lambda stored, _: dashboard.ticker_universe(
        stored.read("daily_returns")
    ),
    "missing-tickers": lambda stored, _: (
        stored.read("missing_tickers").select(*MISSING_TICKERS.names).orderBy("ticker")
    ),
    "signals": lambda stored, _: dashboard.signals_board(
        *map(stored.read, ["volatility", "moving_averages", "daily_returns"]),
        as_of=stored.latest_date("daily_returns"),
    ),
    "volatility": lambda stored, _: dashboard.volatility_ranking(
        stored.read("volatility"), stored.latest_date("daily_returns")
    ),
    "sectors": lambda stored, _: dashboard.sector_ranking(
        stored.read("sector_performance"), stored.latest_date("sector_performance")
    ),
    "sector-returns": lambda stored, _: dashboard.sector_cumulative_returns(
        stored.read("sector_performance")
    ),
    "ticker-returns": lambda stored, tickers: dashboard.ticker_cumulative_returns(
        stored.read("daily_returns"), tickers
    ),
    "ticker-averages": lambda stored, tickers: dashboard.price_vs_averages(
        stored.read("moving_averages"), tickers[0]
    ),
}

_EXPECTED_ERRORS = (
    NoQuotesError,
    UnreadableQuotesError,
    MissingColumnsError,
    build.ModelsFailedError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.run is _report and args.panel.startswith("ticker-") and not args.tickers:
        parser.error(f"report {args.panel} needs --tickers")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = SparkSession.getActiveSession() or build_session()
    target = (
        Warehouse(spark, args.warehouse, args.name) if "warehouse" in args else spark
    )
    try:
        return args.run(target, args) or 0
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return JOB_FAILED


def folder_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function of a session and a data folder in the ``queries`` modules, by name."""
    modules = [
        importlib.import_module(f"tickerloom.{name}.queries")
        for name in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract quotes into a dated snapshot and print its folder."""
    tickers = _resolve_tickers(spark, args)
    path, _ = ingest.land_quotes(
        spark, args.quotes, args.landing, tickers, args.start, args.end
    )
    print(path)


def _import(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Start the raw table from existing Parquet files of raw bars."""
    ingest.import_raw_bars(warehouse, warehouse.spark.read.parquet(args.raw_bars))


def _reload(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Replace the last days of the raw table from quote files."""
    tickers = _resolve_tickers(warehouse.spark, args)
    ingest.reload_raw_bars(warehouse, args.quotes, tickers, args.run_date, args.days)


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Add the bars that the raw table lacks from quote files, changing no stored row."""
    tickers = _resolve_tickers(warehouse.spark, args)
    ingest.backfill_raw_bars(warehouse, args.quotes, tickers, args.run_date, args.days)


def _append(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Append the newest landed snapshot to the raw table."""
    ingest.append_newest_snapshot(
        warehouse, read_snapshots(warehouse.spark, args.landing)
    )


def _upsert(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge all landed snapshots into the raw table by ticker and date."""
    ingest.upsert_landed_bars(warehouse, read_snapshots(warehouse.spark, args.landing))


def _compact(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Keep only the current version of each bar in the raw table."""
    raw = ingest.create_bronze_table(warehouse)
    ingest.compact_raw_bars(raw.read(), raw)


def _settle(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Fold the batches that merges have appended into their tables, to keep reads fast."""
    streamed = [
        stream_ingest.HOURLY_TABLE,
        signals.SIGNALS_TABLE,
        *summaries.SUMMARY_TABLES,
    ]
    for spec in filter(warehouse.holds, [TABLES[RAW_TABLE], *streamed]):
        warehouse.table(spec).settle()
    for mart in MARTS.values():
        mart.settle(warehouse)


def _seed(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load the sector CSV file and show the lines that were rejected."""
    load = sector_map.remap_sectors if args.restate else sector_map.load_sector_seed
    _write_or_show(
        load(warehouse, read_sector_lines(warehouse.spark, args.csv)).orderBy(
            "line_id"
        ),
        args,
    )


def _build(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build all or some models in full, and show what is published."""
    if args.sectors:
        sector_map.load_sector_seed(
            warehouse, read_sector_lines(warehouse.spark, args.sectors)
        )
    build.build_models(warehouse, args.select)
    _write_or_show(build.describe_models(build.published_models(warehouse)), args)


def _refresh(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge new, late and corrected bars into the marts."""
    build.refresh_marts(warehouse, args.select, args.since)


def _daily(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Reload, refresh and test. The exit status is 3 if it all ran but a test failed."""
    report = daily.daily_run(
        warehouse,
        args.quotes,
        _resolve_tickers(warehouse.spark, args),
        args.run_date,
        args.days,
        retry_delay_seconds=args.retry_delay,
        resume=not args.from_start,
    )
    return _report_check_results(report, args)


def _check(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """Run the data tests. The exit status is 3 if any fails."""
    models = build.published_models(warehouse)
    if args.failures:
        checks.failing_rows(models).write.parquet(args.failures)
    return _report_check_results(materialize(checks.quality_report(models)), args)


def _drift(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """List where a stored mart differs from a rebuild. The exit status is 3 if it does."""
    drift = materialize(MARTS[args.mart].drift(warehouse))
    _write_or_show(drift.orderBy("trading_date"), args)
    return 0 if drift.isEmpty() else CHECKS_FAILED


def _report(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show one panel of the dashboard from the stored marts."""
    _write_or_show(_REPORTS[args.panel](warehouse, args.tickers), args)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Write a sorted extract of each mart."""
    export.export_histories(build.published_models(warehouse), args.folder)


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Take in the files that have arrived since the job last ran, then stop."""
    _STREAMS[args.job](warehouse, Arrivals(args.arrivals, args.files_per_batch))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run any job, audit, study or model on a folder of input tables."""
    query = folder_queries()[args.query]
    parameters = inspect.signature(query).parameters
    overrides = {}
    for name, text in args.set:
        if name not in list(parameters)[2:]:
            raise SystemExit(f"{args.query} takes {list(parameters)[2:]}, not {name!r}")
        parse = _PARAMETER_PARSERS.get(type(parameters[name].default), str)
        overrides[name] = parse(text)
    _write_or_show(query(spark, args.data_dir, **overrides), args)


def _resolve_tickers(spark: SparkSession, args: argparse.Namespace) -> Tickers:
    if args.tickers:
        return args.tickers
    path, list_name = args.ticker_list
    return (
        spark.read.schema(TICKER_LISTS)
        .parquet(path)
        .filter(col("list_name") == list_name)
    )


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        ordered = (
            result.orderBy("rank_no") if result.columns[-1] == "rank_no" else result
        )
        ordered.show(args.rows, truncate=False)


def _report_check_results(report: DataFrame, args: argparse.Namespace) -> int:
    _write_or_show(report.orderBy("passed", "model", "check_name", "column_name"), args)
    return 0 if checks.all_passed(report) else CHECKS_FAILED


def _format_query_help() -> str:
    purposes = {
        name: query.__doc__.splitlines()[0] for name, query in folder_queries().items()
    }
    return "\n".join(f"{name:28}{purpose}" for name, purpose in purposes.items())


def _build_parser() -> argparse.ArgumentParser:
    day = date.fromisoformat
    stored, fetching, reloading, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    stored.add_argument("--name", default="stocks", help="the prefix of its namespaces")
    fetching.add_argument(
        "--quotes", nargs="+", required=True, help="CSV or Parquet quote files"
    )
    wanted = fetching.add_mutually_exclusive_group(required=True)
    wanted.add_argument("--tickers", nargs="+")
    wanted.add_argument("--ticker-list", nargs=2, metavar=("PARQUET", "LIST_NAME"))
    reloading.add_argument(
        "--run-date", type=day, help="the day after the range; default today"
    )
    reloading.add_argument("--days", type=int, default=HISTORY_DAYS)
    shown.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    shown.add_argument(
        "--rows", type=int, default=50, help="otherwise, print this many rows"
    )

    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: argparse.ArgumentParser, epilog: str = ""
    ) -> Callable:
        """Add the subcommand that ``run`` carries out, and return the way to give it options."""
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        added.set_defaults(run=run)
        return added.add_argument

    option = command(_land, fetching)
    option("--landing", required=True, help="the folder of snapshots")
    option("--start", type=day, help="default a year before the end")
    option("--end", type=day, help="the day after the range; default today")
    command(_import, stored)("raw_bars")
    command(_reload, stored, fetching, reloading)
    command(_backfill, stored, fetching, reloading)
    command(_append, stored)("--landing", required=True)
    command(_upsert, stored)("--landing", required=True)
    command(_compact, stored)
    command(_settle, stored)
    option = command(_seed, stored, shown)
    option("csv")
    option("--restate", action="store_true", help="also rebuild the sector mart now")
    option = command(_build, stored, shown)
    option("--select", nargs="+", choices=[STAGED_VIEW, *MARTS], default=build.MODELS)
    option("--sectors", help="a sector CSV file to load first")
    option = command(_refresh, stored)
    option("--select", nargs="+", choices=list(MARTS), default=list(MARTS))
    option("--since", type=day, help="restate everything from this date on")
    option = command(_daily, stored, fetching, reloading, shown)
    option(
        "--retry-delay",
        type=float,
        default=daily.RETRY_DELAY_SECONDS,
        help="in seconds",
    )
    option(
        "--from-start",
        action="store_true",
        help="repeat the finished steps of a stopped run",
    )
    option = command(_check, stored, shown)
    option(
        "--failures", help="also write the offending rows to this new Parquet folder"
    )
    command(_drift, stored, shown)("mart", choices=list(MARTS))
    option = command(_report, stored, shown)
    option("panel", choices=list(_REPORTS))
    option("--tickers", nargs="+")
    command(_export, stored)("folder", help="a new folder for the extracts")
    option = command(_stream, stored)
    option("job", choices=list(_STREAMS))
    option("arrivals", help="the folder in which files appear")
    option("--files-per-batch", type=int)
    option = command(_query, shown, epilog=_format_query_help())
    option(
        "query",
        choices=list(folder_queries()),
        metavar="QUERY",
        help="one of those below",
    )
    option("data_dir")
    option(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    return parser
