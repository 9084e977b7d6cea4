"""Tests for reading quote and sector files, landing snapshots, and loading the raw table."""

import bz2
import gzip
from datetime import date, datetime, timedelta
from math import nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import frame, landed_row, price, quote_row, raw_row, write_parquet
from tests.comparing import collect_sorted_rows
from tickerloom import schemas
from tickerloom.functions.dates import utc_now
from tickerloom.operators import feed
from tickerloom.plans import ingest, sector_map
from tickerloom.sources.landing import MISSING_FOLDER, read_snapshots
from tickerloom.sources.quotes import UnreadableQuotesError, scan_quotes, union_feeds
from tickerloom.sources.sector_file import HEADER, read_sector_lines
from tickerloom.sources.warehouse import MissingColumnsError

MON, TUE, WED = (date(2024, 6, day) for day in (3, 4, 5))
CSV_HEADER = ",".join(schemas.QUOTE_FEED.names)
VENDOR_QUOTE = dict(zip(feed.VENDOR_COLUMN_MAP, [MON, 2.0, 4.0, 1.0, 3.0, 1.5, 7]))


def write_quote_file(path: Path, row: dict) -> None:
    """Write one row as Parquet or CSV, inferring the format and compression from the file name."""
    path.parent.mkdir(parents=True, exist_ok=True)
    if "csv" not in path.name.lower():
        pq.write_table(pa.Table.from_pylist([row]), path)
        return
    csv_bytes = f"{','.join(row)}\r\n{','.join(map(str, row.values()))}\r\n".encode()
    path.write_bytes(
        {".gz": gzip.compress, ".bz2": bz2.compress}.get(path.suffix, bytes)(csv_bytes)
    )


@pytest.fixture
def quote_file(tmp_path) -> str:
    quotes = [
        quote_row("AAA", MON, 1.0),
        quote_row("AAA", TUE, 2.0),
        quote_row("IDLE", MON, nan),
    ]
    return write_parquet(
        tmp_path / "quotes" / "first.parquet", quotes, schemas.QUOTE_FEED
    )


def test_scan_unions_csv_and_parquet_files(spark, quote_file):
    folder = Path(quote_file).parent
    (folder / "second.csv").write_text(f"{CSV_HEADER}\n B ,2024-06-03,,,,3.5,,7\n")
    quotes = scan_quotes(spark, str(folder), ["AAA", " B "], MON, TUE)
    assert collect_sorted_rows(quotes, "ticker", "open_px", "close_px") == [
        (" B ", None, 3.5),
        ("AAA", 1, 1),
    ]


def test_loads_all_supported_file_formats_and_layouts(warehouse, tmp_path):
    prices = {
        column: value for column, value in VENDOR_QUOTE.items() if column != "Date"
    }
    feed_quote = dict(zip(feed.VENDOR_COLUMN_MAP.values(), VENDOR_QUOTE.values()))
    for name, row in {
        "upper.CSV": {"ticker": "A", **feed_quote},
        "packed.csv.bz2": {"ticker": "B", **feed_quote},
        "reordered [1].csv.gz": {
            **dict(reversed(VENDOR_QUOTE.items())),
            "Note": 1,
            "Ticker": "C",
        },
        "vendor.parquet": {"ticker": "D", **VENDOR_QUOTE},
        "wide": {"Date": MON, "e": prices, "F.X": prices},
        "^G.B.parquet": VENDOR_QUOTE,
        "ticker=h %2F+/part-0.csv": VENDOR_QUOTE,
    }.items():
        write_quote_file(tmp_path / "in" / name, row)
    tickers = ["A", "B", "C", "D", "E", "F.X", "^G.B", "h /+"]
    assert ingest.reload_raw_bars(
        warehouse, str(tmp_path / "in"), tickers, WED
    ).isEmpty()
    stored = collect_sorted_rows(warehouse.read("raw_bars"), *schemas.TYPED_BARS.names)
    assert stored == [(ticker, *VENDOR_QUOTE.values()) for ticker in tickers]


@pytest.mark.parametrize(
    ("name", "row"),
    [
        ("notes.csv", {"dear": "customer"}),
        ("no_close.parquet", {"ticker": "OLD", "quote_ts": MON, "open_px": 1.0}),
        ("whose.parquet", VENDOR_QUOTE),
        ("2024-06-03.csv", VENDOR_QUOTE),
        ("half_wide.parquet", {"Date": MON, "old": {"Open": 1.0}}),
        ("cut_off.csv", None),
    ],
)
def test_unsupported_file_fails_load_without_data_loss(
    spark, warehouse, quote_file, name, row
):
    ingest.import_raw_bars(
        warehouse, frame(spark, [raw_row("OLD", MON, 1)], schemas.RAW_BARS)
    )
    path = Path(quote_file).with_name(name)
    write_quote_file(path, row) if row else path.touch()
    with pytest.raises(UnreadableQuotesError, match=name):
        ingest.reload_raw_bars(warehouse, str(path.parent), ["AAA", "OLD"], WED)
    assert collect_sorted_rows(warehouse.read("raw_bars"), "ticker") == [("OLD",)]


def test_many_ticker_files_use_single_file_scan(spark, tmp_path, capsys):
    for i in range(1000):
        write_quote_file(tmp_path / f"T{i}.parquet", VENDOR_QUOTE)
    quotes = union_feeds(spark, str(tmp_path))
    quotes.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert {row.ticker for row in quotes.collect()} == {f"T{i}" for i in range(1000)}


def test_every_missing_ticker_is_reported(
    spark, tmp_path, warehouse, quote_file, caplog
):
    missing = [f"GONE{i:03}" for i in range(120)]
    ingest.land_quotes(
        spark, quote_file, str(tmp_path / "landing"), ["AAA", *missing], MON, WED
    )
    ingest.backfill_raw_bars(warehouse, quote_file, ["AAA", *missing], WED)
    landing_report = spark.read.parquet(str(tmp_path / "landing" / MISSING_FOLDER))
    for report in (landing_report, warehouse.read("missing_tickers")):
        assert collect_sorted_rows(report, "ticker", "reason") == [
            (ticker, "absent") for ticker in missing
        ]
    assert "120 requested tickers have no data" in caplog.text


def test_default_date_range_is_past_year_excluding_today(spark, tmp_path):
    quotes = [
        quote_row("A", date.today() - timedelta(days=n), float(n))
        for n in (0, 1, 365, 366)
    ]
    path = write_parquet(tmp_path / "q.parquet", quotes, schemas.QUOTE_FEED)
    assert collect_sorted_rows(scan_quotes(spark, path, ["A"]), "close_px") == [
        (1,),
        (365,),
    ]


@pytest.mark.parametrize("subfolder", ["", "absent"])
def test_scan_raises_without_input_files(spark, tmp_path, subfolder):
    with pytest.raises(feed.NoQuotesError):
        scan_quotes(spark, str(tmp_path / subfolder), ["AAA"])


def test_unpivot_accepts_flat_single_ticker_download(spark):
    flat_df = frame(spark, [quote_row(None, MON, 1.0)], schemas.QUOTE_FEED).drop(
        "ticker"
    )
    quotes, missing = feed.unpivot_quotes(flat_df, ["AAA", "AAA"])
    assert (collect_sorted_rows(quotes, "ticker", "close_px"), missing) == (
        [("AAA", 1)],
        [],
    )


def test_unpivot_accepts_vendor_column_names(spark):
    quote = ("", datetime(2024, 6, 3), 2.0, 4.0, 1.0, 3.0, 1.5, 7.9)
    flat_df = (
        frame(spark, [quote], schemas.QUOTE_FEED)
        .drop("ticker")
        .toDF(*feed.VENDOR_COLUMN_MAP)
    )
    for download in (
        flat_df,
        flat_df.selectExpr("Date", "struct(* EXCEPT (Date)) AS AAA"),
    ):
        quotes, _ = feed.unpivot_quotes(download, ["AAA"])
        assert collect_sorted_rows(feed.conform_feed(quotes)) == [
            ("AAA", MON, 2, 4, 1, 3, 1.5, 7)
        ]


def test_unpivot_reports_missing_tickers_and_raises_if_all_are_missing(spark):
    flat_df = frame(spark, [quote_row(None, MON, 1.0)], schemas.QUOTE_FEED)
    wide_df = flat_df.selectExpr(
        "quote_ts", f"struct({', '.join(schemas.QUOTE_FIELDS)}) AS `aa.b`"
    )
    quotes, missing = feed.unpivot_quotes(wide_df, ["AA.B", "GONE"])
    assert (collect_sorted_rows(quotes, "ticker", "close_px"), missing) == (
        [("AA.B", 1)],
        ["GONE"],
    )
    with pytest.raises(feed.NoQuotesError):
        feed.unpivot_quotes(wide_df, ["GONE"])


def test_landing_rerun_overwrites_only_its_snapshot_partition(
    spark, tmp_path, quote_file, caplog
):
    root = str(tmp_path / "landing")
    for end in (TUE, WED, WED):
        path, missing = ingest.land_quotes(
            spark, quote_file, root, ["AAA", "IDLE", "GONE"], MON, end
        )
    assert Path(path).is_dir() and path.endswith(f"snapshot_date={TUE}")
    landed = read_snapshots(spark, root)
    assert collect_sorted_rows(landed, "snapshot_date", "bar_date") == [
        (MON, MON),
        (TUE, MON),
        (TUE, TUE),
    ]
    assert collect_sorted_rows(missing) == [
        ("GONE", "absent", 0),
        ("IDLE", "no_close", 1),
    ]
    assert "2 requested tickers have no data" in caplog.text


def test_load_writes_nothing_when_no_ticker_has_data(
    spark, tmp_path, warehouse, quote_file
):
    ingest.import_raw_bars(
        warehouse, frame(spark, [raw_row("OLD", MON, 1)], schemas.RAW_BARS)
    )
    with pytest.raises(feed.NoQuotesError):
        ingest.land_quotes(
            spark, quote_file, str(tmp_path / "landing"), ["IDLE"], MON, WED
        )
    with pytest.raises(feed.NoQuotesError):
        ingest.reload_raw_bars(warehouse, quote_file, ["IDLE"], WED)
    assert not (tmp_path / "landing").exists()
    assert collect_sorted_rows(warehouse.read("raw_bars"), "ticker") == [("OLD",)]


def test_each_load_sets_loaded_at_only_on_its_own_rows(spark, warehouse, quote_file):
    existing_row = raw_row("OLD", MON, 1)
    landed = frame(spark, [landed_row("NEW", MON, 1.0, WED)], schemas.LANDED_BARS)
    ingest.import_raw_bars(warehouse, frame(spark, [existing_row], schemas.RAW_BARS))
    started_at = utc_now()
    ingest.reload_raw_bars(warehouse, quote_file, ["AAA"], WED, days=1)
    ingest.upsert_landed_bars(warehouse, landed)
    ingest.append_newest_snapshot(warehouse, landed)
    timestamps, tickers = zip(
        *collect_sorted_rows(warehouse.read("raw_bars"), "loaded_at", "ticker")
    )
    assert tickers == ("OLD", "AAA", "NEW", "NEW")
    assert (
        existing_row["loaded_at"] == timestamps[0]
        and started_at < timestamps[1] < timestamps[2] < timestamps[3] < utc_now()
    )


def test_backfill_is_idempotent_and_inserts_only_missing_bars(
    spark, warehouse, quote_file
):
    existing_rows = [raw_row("aaa ", MON, 9), raw_row("OTHER", TUE, 8)]
    ingest.import_raw_bars(warehouse, frame(spark, existing_rows, schemas.RAW_BARS))
    for _ in range(2):
        ingest.backfill_raw_bars(warehouse, quote_file, ["AAA"], WED)
    assert collect_sorted_rows(
        warehouse.read("raw_bars"), "ticker", "bar_date", "close_px"
    ) == [
        ("AAA", TUE, price(2)),
        ("OTHER", TUE, price(8)),
        ("aaa ", MON, price(9)),
    ]


def test_in_place_compaction_is_idempotent(spark, warehouse):
    correction = raw_row("aaa", MON, 2, loaded_at=datetime(2024, 7, 1))
    versions = [*[raw_row("AAA", MON, 9)] * 2, correction, raw_row("AAA", None, 3)]
    ingest.import_raw_bars(warehouse, frame(spark, versions, schemas.RAW_BARS))
    raw_table = ingest.create_bronze_table(warehouse)
    for _ in range(2):
        ingest.compact_raw_bars(raw_table.read(), raw_table)
        assert collect_sorted_rows(
            raw_table.read(), "ticker", "close_px", "version_count"
        ) == [("AAA", price(2), 3)]


def test_import_error_names_missing_column(spark, warehouse):
    with pytest.raises(MissingColumnsError, match="low_px"):
        ingest.import_raw_bars(
            warehouse, frame(spark, [], schemas.RAW_BARS).drop("low_px")
        )


def test_rejected_sector_lines_are_reported_by_line_number(spark, tmp_path, warehouse):
    # Synthetic input with two intentionally malformed lines.
    lines = [HEADER, 'A,"open,Tech,Chips', "", 'B,"B, ""b""",,x', "C,c"]
    (tmp_path / "sectors.csv").write_text("\r\n".join(lines))
    previous_sectors = frame(spark, [("OLD", "", "", "")], schemas.TICKER_SECTORS)
    sector_map.store_sector_map(warehouse, previous_sectors)
    numbered_lines = read_sector_lines(spark, str(tmp_path / "sectors.csv"))
    rejected = sector_map.load_sector_seed(warehouse, numbered_lines)
    assert collect_sorted_rows(rejected) == [(2, lines[1]), (5, lines[4])]
    stored = warehouse.read("ticker_sectors")
    assert collect_sorted_rows(stored, *schemas.TICKER_SECTORS.names) == [
        ("B", 'B, "b"', None, "x")
    ]
