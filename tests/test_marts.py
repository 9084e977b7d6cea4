"""Tests for the marts and dashboard panels against hand-calculated values."""

from datetime import date

import pytest

from tests.building import frame, price, raw_row, raw_series, staged, weekdays
from tests.comparing import assert_same_rows, collect_sorted_rows
from tickerloom import schemas
from tickerloom.analytics.trend import market_breadth
from tickerloom.operators import marts
from tickerloom.operators.staging import OHLCV, deduplicate_bars
from tickerloom.quality.checks import check_return_bounds
from tickerloom.reports import dashboard
from tickerloom.streaming.signals import latest_signals

THU, FRI, MON, TUE = DAYS = weekdays(date(2024, 1, 4), 4)
PANEL = [
    *raw_series("AAA", DAYS, [100, 110, 99, 99]),
    *raw_series("BBB", DAYS, [50, 45, 54, 81]),
    *raw_series("CCC", [THU, FRI, TUE], [200, 80, 88]),
    *raw_series("ZZZ", DAYS, [10, 0, 5]),
]
SECTORS = [("AAA", "", "Tech", ""), ("BBB", "", "Tech", ""), ("CCC", "", "Energy", "")]


@pytest.fixture(scope="module")
def panel(spark):
    staged_df = staged(spark, PANEL)
    returns = marts.daily_returns(staged_df)
    averages = marts.moving_averages(staged_df)
    volatility = marts.volatility(returns, averages)
    return {"returns": returns, "averages": averages, "volatility": volatility}


def test_staging_normalizes_tickers_and_drops_only_null_keys(spark):
    symbols = [" aaa ", "AAA", "   ", "b\t", "ßi.ö", None]
    staged_df = staged(
        spark, [*[raw_row(s, THU, None) for s in symbols], raw_row("C", None, 1)]
    )
    assert collect_sorted_rows(staged_df, "ticker") == [
        ("",),
        ("AAA",),
        ("AAA",),
        ("B\t",),
        ("SSI.Ö",),
    ]


def test_deduplication_keeps_entire_latest_row_including_nulls(spark):
    versions = [
        raw_row("AAA", THU, 9, loaded_at=None),
        raw_row("aaa", THU, 2, volume=None, open_px=8),
        raw_row("AAA", THU, 2, volume=1, open_px=None),
        raw_row("AAA", THU, 1, volume=7),
    ]
    deduplicated = deduplicate_bars(staged(spark, versions), OHLCV)
    assert collect_sorted_rows(deduplicated, "close_price", "volume", "open_price") == [
        (price(2), 1, None)
    ]


def test_returns_skip_gaps_and_are_null_where_undefined(panel):
    returns = panel["returns"].filter("ticker IN ('CCC', 'ZZZ')")
    assert collect_sorted_rows(
        returns, "ticker", "trading_date", "daily_return_pct", "daily_log_return"
    ) == [
        ("CCC", THU, None, None),
        ("CCC", FRI, -0.6, -0.916291),
        ("CCC", TUE, 0.1, 0.09531),
        ("ZZZ", THU, None, None),
        ("ZZZ", FRI, -1.0, None),
        ("ZZZ", MON, None, None),
    ]


def test_volatility_requires_two_returns(panel):
    volatility = panel["volatility"].filter("ticker = 'AAA'")
    assert collect_sorted_rows(
        volatility, "trading_date", "sma_7", "annualized_volatility_30d"
    ) == [
        (THU, 100, None),
        (FRI, 105, None),
        (MON, 103, 2.252523),
        (TUE, 102, 1.59344),
    ]


def test_rolling_windows_span_7_and_30_bars(spark):
    rising_bars = staged(
        spark, raw_series("R", weekdays(date(2024, 1, 1), 41), range(101, 142))
    )
    result = marts.volatility(
        marts.daily_returns(rising_bars), marts.moving_averages(rising_bars)
    )
    rows = collect_sorted_rows(result, *schemas.VOLATILITY.names[3:])
    assert [rows[n - 1] for n in (7, 8, 30, 31, 41)] == [
        (104, 104, 0.002747, 0.002747, 0),
        (105, 104.5, 0.003143, 0.003143, 1),
        (127, 115.5, 0.010251, 0.002144, 1),
        (128, 116.5, 0.010515, 0.002111, 1),
        (138, 126.5, 0.008895, 0.001815, 1),
    ]


@pytest.mark.parametrize("close", ["0.1", "77777777777.7777", "12345678901234.5678"])
def test_constant_price_equals_moving_averages_at_any_magnitude(spark, close):
    constant_bars = staged(spark, raw_series("F", weekdays(THU, 35), [close] * 35))
    result = marts.ticker_indicators(deduplicate_bars(constant_bars))
    indicators = (
        result.select("sma_7", "sma_30", "golden_cross_signal").distinct().collect()
    )
    assert indicators == [(float(close), float(close), 0)]


def test_signals_and_return_bounds_detect_one_tick_at_large_prices(spark):
    rising_bars = staged(
        spark, raw_series("UP", weekdays(THU, 30), [10**12] * 29 + [f"{10**12}.0001"])
    )
    volatility = marts.volatility(
        marts.daily_returns(rising_bars), marts.moving_averages(rising_bars)
    )
    for result in (
        volatility,
        marts.ticker_indicators(deduplicate_bars(rising_bars)),
        latest_signals(rising_bars),
    ):
        assert result.filter("golden_cross_signal = 1").count() == 1
    assert collect_sorted_rows(
        market_breadth(deduplicate_bars(rising_bars)), "above_average_count"
    )[-2:] == [(0,), (1,)]

    next_closes = {"HALF": 3 * 10**13, "MORE": f"{3 * 10**13}.0001"}
    rows = [
        row
        for ticker in next_closes
        for row in raw_series(ticker, DAYS, [2 * 10**13, next_closes[ticker]])
    ]
    violations = check_return_bounds(marts.daily_returns(staged(spark, rows)))
    assert collect_sorted_rows(violations, "ticker") == [("MORE",)]


def test_returns_without_moving_averages_are_kept_with_zero_signal(panel):
    result = marts.volatility(panel["returns"], panel["averages"].limit(0))
    assert collect_sorted_rows(result, "sma_30", "golden_cross_signal") == [
        (None, 0)
    ] * len(PANEL)


def test_sector_performance_drops_unmapped_tickers(spark, panel):
    sectors = frame(spark, SECTORS, schemas.TICKER_SECTORS)
    assert collect_sorted_rows(marts.sector_performance(panel["returns"], sectors)) == [
        ("Energy", THU, 1, None, None, 0, 0, None, None, None, 0),
        ("Energy", FRI, 1, -0.6, -0.916291, 0, 1, -0.6, -0.6, None, 0),
        ("Energy", TUE, 1, 0.1, 0.09531, 1, 0, 0.1, 0.1, None, 100),
        ("Tech", THU, 2, None, None, 0, 0, None, None, None, 0),
        ("Tech", FRI, 2, 0, -0.005025, 1, 1, 0.1, -0.1, 0.141421, 50),
        ("Tech", MON, 2, 0.05, 0.038481, 1, 1, 0.2, -0.1, 0.212132, 50),
        ("Tech", TUE, 2, 0.25, 0.202733, 1, 0, 0.5, 0, 0.353553, 50),
    ]


def test_breadth_rounds_half_up(spark):
    rows = [
        row
        for i in range(16)
        for row in raw_series(f"T{i}", DAYS, [1, 2 if i == 0 else 1])
    ]
    sectors = frame(
        spark, [(f"T{i}", "", "All", "") for i in range(16)], schemas.TICKER_SECTORS
    )
    result = marts.sector_performance(marts.daily_returns(staged(spark, rows)), sectors)
    assert collect_sorted_rows(result, "breadth_pct") == [(0,), (6.3,)]


def test_returns_ignore_row_order_duplicates_and_ticker_case(spark, panel):
    dirty_rows = [
        {**row, "ticker": f" {row['ticker'].lower()}"} for row in reversed(PANEL)
    ] + PANEL
    assert_same_rows(marts.daily_returns(staged(spark, dirty_rows)), panel["returns"])


def test_return_of_exactly_50_percent_is_within_bounds(panel):
    violations = check_return_bounds(panel["returns"])
    assert collect_sorted_rows(violations, "ticker", "trading_date") == [
        ("CCC", FRI),
        ("ZZZ", FRI),
    ]


def test_rankings_exclude_stale_tickers(panel):
    board = dashboard.signals_board(**panel)
    ranking = dashboard.volatility_ranking(panel["volatility"])
    assert collect_sorted_rows(board, "rank_no", "ticker") == [
        (1, "BBB"),
        (2, "AAA"),
        (3, "CCC"),
    ]
    assert collect_sorted_rows(ranking, "rank_no", "ticker") == [
        (1, "AAA"),
        (2, "BBB"),
        (3, "CCC"),
    ]


def test_signals_board_is_empty_when_mart_is_stale(panel):
    stale_volatility = panel["volatility"].filter(f"trading_date < '{TUE}'")
    assert dashboard.signals_board(
        **{**panel, "volatility": stale_volatility}
    ).isEmpty()


def test_cumulative_return_does_not_recover_after_total_loss(panel):
    cumulative_returns = dashboard.ticker_cumulative_returns(
        panel["returns"], ["ZZZ", "BBB", "UNKNOWN"]
    )
    assert [row[-1] for row in collect_sorted_rows(cumulative_returns)] == [
        0,
        -10,
        8,
        62,
        0,
        -100,
        -100,
    ]
    assert dashboard.ticker_cumulative_returns(panel["returns"], []).isEmpty()


def test_price_chart_is_sorted_by_date(panel):
    chart = dashboard.price_vs_averages(panel["averages"].repartition(4), "BBB")
    assert [row.trading_date for row in chart.collect()] == DAYS
