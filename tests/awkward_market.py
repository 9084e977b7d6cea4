"""Edge-case market dataset for tests. All tickers, companies and corrupt values are synthetic."""

from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import numpy as np

from tests.building import (
    landed_row,
    quote_row,
    raw_row,
    raw_series,
    weekdays,
    write_parquet,
)
from tickerloom import schemas

DAYS = weekdays(date(2023, 11, 1), 293)
LATE_LOADED_AT = datetime(2024, 12, 12, 3)


def write_edge_case_market_data(output_dir: Path, empty: bool = False) -> str:
    quote_schema = schemas.schema(**dict.fromkeys(schemas.QUOTE_FIELDS, schemas.DOUBLE))
    wide_schema = schemas.schema(
        zqfaded=quote_schema,
        download_id=schemas.LONG,
        quote_ts=schemas.TIME,
        zqindex=quote_schema,
    )
    for name, rows, schema in [
        ("raw_bars", raw_bars(), schemas.RAW_BARS),
        ("quote_feed", quote_feed(), schemas.QUOTE_FEED),
        ("wide_quotes", _wide_quote_rows(), wide_schema),
        ("landed_bars", landed_bars(), schemas.LANDED_BARS),
        ("ticker_sectors", _SECTORS, schemas.TICKER_SECTORS),
        ("sector_lines", list(enumerate(_SECTOR_LINES)), schemas.SECTOR_LINES),
        (
            "ticker_lists",
            [(n, t) for n, ts in _TICKER_LISTS.items() for t in ts],
            schemas.TICKER_LISTS,
        ),
    ]:
        write_parquet(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(output_dir)


def raw_bars() -> list[dict]:
    rng = np.random.default_rng(7)
    market_returns = rng.normal(0, 0.01, len(DAYS))
    market_returns[100:140] = 0

    def simulate_prices(noise_std: float) -> np.ndarray:
        return (
            50 * np.exp(np.cumsum(market_returns + rng.normal(0, noise_std, len(DAYS))))
        ).round(2)

    index_prices = simulate_prices(0)
    spiky_prices = list(simulate_prices(0.01))
    stale_prices = simulate_prices(0.02)
    spiky_prices[40:56] = [
        60,
        600,
        60,
        0,
        60,
        -60,
        -30,
        60,
        None,
        60,
        90,
        45,
        67.5001,
        60,
        None,
        None,
    ]
    stale_prices[50:200] = stale_prices[50]
    rows = [
        *raw_series("ZQINDEX", DAYS, index_prices),
        *raw_series(
            " zqindex", DAYS[-60:], index_prices[-60:], loaded_at=LATE_LOADED_AT
        )
        * 20,
        *raw_series("TWIN", DAYS, simulate_prices(0.001)),
        *raw_series("twin.öx ", DAYS, simulate_prices(0.003)),
        *raw_series("SPIKY", DAYS, spiky_prices),
        *raw_series("STUCK", DAYS, stale_prices),
        *raw_series("WITHIN", DAYS[60:190], simulate_prices(0.02)),
        *raw_series("FLAT", DAYS, [0.1] * len(DAYS)),
        *raw_series("THIN", DAYS[::4], simulate_prices(0.03)),
        *raw_series("HALTED", DAYS[:70] + DAYS[-3:], simulate_prices(0.02)),
        *raw_series(
            "BACKFILL", DAYS[150:], simulate_prices(0.02), loaded_at=LATE_LOADED_AT
        ),
        *raw_series("STEADY", DAYS[-6:], [10000, 11000, 12100, 13310, 14641, 16105.1]),
        *raw_series(
            "HUGE", DAYS[-3:], ["99999999999999.9999", 0.0001, 5], volume=3 * 10**18
        ),
        *raw_series("TWOFALLS", DAYS[:7], [0.3, 0.3, 0.1, 0.3, 0.9, 0.3, 0.6]),
        *[
            raw_row("SPLIT", d, 90 if d < DAYS[5] else 30, adjusted_close=30)
            for d in DAYS[:9]
        ],
        raw_row("TWIN", DAYS[3], 49, loaded_at=LATE_LOADED_AT, open_px=None),
        raw_row("TWIN", DAYS[80], 51, loaded_at=LATE_LOADED_AT, volume=3001),
        raw_row("TWIN", DAYS[150], 51, loaded_at=LATE_LOADED_AT, volume=3000),
        raw_row("TWIN", DAYS[200], 999, loaded_at=None),
        raw_row("TWIN", DAYS[210], None, loaded_at=datetime(2199, 1, 1)),
        raw_row("THIN", DAYS[1], 50, loaded_at=None),
        raw_row("THIN", date(2024, 3, 10), 55, loaded_at=datetime(2024, 3, 10, 2, 30)),
        raw_row("FLAT", DAYS[9], 0.1, volume=None, high_px=7),
        raw_row("FLAT", DAYS[10], 0.1, high_px=0.2, low_px=0.15),
        raw_row("FLAT\t", DAYS[0], 1, volume=-5),
        raw_row("FLAT ", DAYS[0], 1, open_px=0),
        raw_row("   ", DAYS[-1], 2),
        raw_row("\U0001f4c8", DAYS[-1], 3),
        raw_row("Ａ", DAYS[-1], None),
        raw_row("ANCIENT", date(1969, 12, 31), 4),
        raw_row(None, DAYS[0], 1),
        raw_row("TWIN", None, 1, loaded_at=LATE_LOADED_AT),
    ]
    return [rows[i] for i in rng.permutation(len(rows))]


def quote_feed() -> list[dict]:
    days = [day for day in weekdays(date(2023, 12, 18), 264) if day.month != 5]
    return [
        *[
            quote_row("ZQINDEX", d, float(np.float32(50 + i / 7)))
            for i, d in enumerate(days)
        ]
        * 2,
        *[quote_row("TWIN", day, 40.0 + i % 9) for i, day in enumerate(days[:50])],
        quote_row("twin", days[5], 1024.03125, volume=2.7),
        quote_row("twin", days[6], -1024.03125, volume=-2.7),
        quote_row(
            ' a,"b ', days[6], 3.0, open_px=nan, high_px=inf, low_px=-inf, volume=nan
        ),
        quote_row("TWIN", days[60], 1e14, volume=2.0**63),
        quote_row("TWIN", days[61], inf, volume=-inf, adj_close=None),
        quote_row("TWIN", None, 5.0, quote_ts=datetime(2024, 3, 10, 2, 30, 0, 123456)),
        quote_row(
            "TWIN", None, 5.0, quote_ts=datetime(2024, 12, 18, 23, 59, 59, 999999)
        ),
        quote_row("FLAT", DAYS[100], 0.1),
        quote_row("SPIKY", DAYS[48], 60.0),
        quote_row("STUCK", days[9], nan),
        quote_row("STUCK", days[10], None),
        quote_row("UNLISTED", days[9], 1.0),
        quote_row("", days[9], 1.0),
        quote_row(None, days[9], 1.0),
        quote_row("TWIN", None, 1.0),
    ]


def landed_bars() -> list[dict]:
    day1, day2, day3, day4 = weekdays(date(2024, 12, 12), 4)
    return [
        landed_row("TWIN", DAYS[-4], 50.0, day1),
        landed_row("twin", DAYS[-4], 52.0, day2, volume=None),
        landed_row("TWIN", DAYS[-4], 52.0, day3, volume=None),
        landed_row("TWIN ", DAYS[-4], 50.0, day4, open_px=nan),
        *[
            landed_row("ZQINDEX", DAYS[-1], close, day3)
            for close in (48.0, 49.0, 49.0, nan)
        ],
        landed_row("ZQINDEX", DAYS[-1], 70.0, day2),
        landed_row("ZQINDEX", day4, 1024.03125, day4),
        landed_row("HALTED", DAYS[100], 20.0, day2),
        landed_row("FLAT", DAYS[-1], inf, day3),
        landed_row("FLAT", DAYS[-2], 0.0, day1),
        landed_row("FLAT", DAYS[-2], -0.0, day3),
        landed_row("NEWCOMER", DAYS[-1], 1e15, day2),
    ]


def _wide_quote_rows() -> list[tuple]:
    def make_quote(close: float | None, **overrides: float) -> dict:
        return dict.fromkeys(schemas.QUOTE_FIELDS, close) | overrides

    noon = datetime(2024, 3, 11, 12)
    return [
        *[(make_quote(1.5, open_px=nan), 1, noon, make_quote(2.5, volume=inf))] * 2,
        (None, 2, noon, make_quote(nan)),
        (make_quote(None, open_px=1.0), 3, noon, make_quote(inf)),
    ]


_SECTORS = [
    *[("TWIN", "Twin", "Tech", "Chips")] * 3,
    ("TWIN", "Twin", "Tech", "Tools"),
    ("TWIN", "Twin", "Energy", "Wells"),
    ("TWIN.ÖX", "Twin abroad", "Tech", "Chips"),
    ("TWIN.ÖX", "Twin abroad", "Tech", "Tools"),
    ("ZQINDEX", "Index", "Energy", "Wells"),
    ("SPIKY", "Spiky", "Tech", "Chips"),
    ("SPIKY", "Spiky", None, "Wells"),
    ("STUCK", "Stuck", "Energy", "Wells"),
    ("WITHIN", "Within", "Energy", "Wells"),
    ("FLAT", "Flat", "Cash", "Wells"),
    ("THIN", "Thin", "Tech", None),
    *[("BACKFILL", "Backfill", "Lone", "Chips")] * 3,
    ("halted", "Halted", "Tech", "Chips"),
    ("NOBARS", "No bars", "Ghost", "Chips"),
    (None, "No ticker", "Tech", "Chips"),
]

_SECTOR_LINES = [
    "ticker,company_name,sector,industry",
    'TWIN,"Twin, ""New"" Ltd",Energy,Wells',
    'TWIN,"Twin, ""New"" Ltd",Energy,Wells',
    'SPIKY, Spiky 商会 ,"",',
    '"STUCK","""",Tech,back\\slash',
    ",,,",
    "",
    " ",
    "FLAT,Flat,Cash",
    "FLAT,Flat,Cash,Wells,",
    'FLAT,"Flat,Cash,Wells',
    'FLAT,Fl"at,Cash,Wells',
    'FLAT,"Flat" ,Cash,Wells',
    "ticker,company_name,sector,industry",
]

_TICKER_LISTS = {
    "load": [
        "ZQINDEX",
        "ZQINDEX",
        "TWIN",
        "twin",
        ' a,"b ',
        "FLAT",
        "SPIKY",
        "STUCK",
        "GONE",
        "",
    ],
    "landing": ["TWIN", "twin", ' a,"b ', "Zqindex"],
    "chart": ["SPIKY", "SPIKY", "TWIN.ÖX", "twin", "GONE"],
    "desk_1": ["ZQINDEX", "TWIN", "TWIN", "TWIN.ÖX", "THIN", "STUCK", "FLAT", "STEADY"],
    "desk_2": ["SPIKY", "GONE"],
    "desk_3": ["GONE"],
    "desktop": ["TWIN", "THIN"],
}
