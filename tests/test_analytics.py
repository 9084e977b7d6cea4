"""Brute-force checks for analytics without reference SQL, and tests for large-group code paths."""

from datetime import date
from math import sqrt

import numpy as np
import pytest

from tests.building import bars, frame, raw_row, raw_series, weekdays
from tests.comparing import (
    assert_same_rows,
    return_matrix,
    collect_sorted_rows,
    run_sql,
    query_reference_input,
)
from tickerloom.analytics import correlation, estimates, groups, queries, similarity
from tickerloom.analytics.history import corporate_actions
from tickerloom.operators.indicators import ordinary_returns
from tickerloom.quality.queries import approx_raw_profile
from tickerloom.schemas import TICKER_SECTORS
from tickerloom.sources.folder import DataFolder
from tickerloom.specs import load_query_sql


def assert_near_quantile(estimate: float, values: np.ndarray, quantile: float) -> None:
    sorted_values = np.sort(values)
    ranks = (
        np.nonzero(np.isclose(sorted_values, estimate, rtol=1e-12, atol=1e-15))[0] + 1
    )
    assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1


def exact_similar_pairs(data_dir: str) -> dict[tuple[str, str], float]:
    vectors = return_matrix(data_dir).fillna(0)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=0)
    cosines = (
        (unit_vectors.T @ unit_vectors).rename_axis(index="a", columns="b").stack()
    )
    return {
        (a, b): cosine for (a, b), cosine in cosines[cosines >= 0.9].items() if a < b
    }


def test_distinguishes_splits_and_dividends_from_bad_ticks(spark):
    days = weekdays(date(2024, 1, 1), 9)
    closes = [100, 100, 50, 50, 500, 50, 50, 49, 49]
    history = raw_series("AAA", days, closes, adjusted_close=49)
    actions = corporate_actions(
        bars(spark, history, "close_price", "adjusted_close_price")
    )
    assert collect_sorted_rows(actions) == [
        ("AAA", days[2], "split", 2, None),
        ("AAA", days[7], "dividend", None, 1),
    ]


@pytest.mark.parametrize(
    ("closes", "adjusted", "expected"),
    [
        ([500, 50, 50, 50, 50, 50], [50] * 6, [(1, "unconfirmed", None, None)]),
        ([50, 50, 50, 50, 50, 500], [50] * 6, [(5, "unconfirmed", None, None)]),
        ([50, 50, 500, 500, 50, 50], [50] * 6, []),
        (
            [100, 100, 50, 49, 49, 49],
            [49] * 6,
            [(2, "split", 2, None), (3, "dividend", None, 1)],
        ),
        ([50, 50, 500, 49, 49, 49], [49] * 6, [(3, "dividend", None, 1)]),
        ([50] * 6, [25, 25, 25, 50, 50, 50], [(3, "restatement", None, None)]),
    ],
    ids=[
        "first bar",
        "last bar",
        "two bad days",
        "split, dividend",
        "tick, dividend",
        "restated",
    ],
)
def test_corporate_actions_require_persistent_adjustment_change(
    spark, closes, adjusted, expected
):
    days = weekdays(date(2024, 1, 1), 6)
    rows = [
        raw_row("A", *bar, adjusted_close=adj_close)
        for *bar, adj_close in zip(days, closes, adjusted)
    ]
    actions = corporate_actions(
        bars(spark, rows, "close_price", "adjusted_close_price")
    )
    assert collect_sorted_rows(actions) == [
        ("A", days[n], *action) for n, *action in expected
    ]


@pytest.mark.parametrize("folder", ["awkward_dir", "market_dir", "large_market_dir"])
def test_default_lsh_reaches_90_percent_recall_across_dataset_sizes(
    spark, request, folder
):
    expected = exact_similar_pairs(request.getfixturevalue(folder))
    actual = queries.approx_similar_tickers(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [expected[a, b] for a, b, _ in actual]
    )
    assert len(actual) >= 0.9 * len(expected)
    assert all(
        similarity.choose_lsh_params(n, 0.9, 0.02, 3000)[0]
        for n in (0, 1, 12_000, 15_000)
    )


def test_lsh_reaches_90_percent_recall_without_false_positives(spark, large_market_dir):
    assert similarity.choose_lsh_params(660, 0.9, 0.02, block_size=40)[0] > 0
    returns = ordinary_returns(DataFolder(spark, large_market_dir).bars())
    actual = similarity.similar_tickers(returns, block_size=40).collect()
    expected = exact_similar_pairs(large_market_dir)
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [expected[a, b] for a, b, _ in actual]
    )
    assert len(expected) >= len(actual) >= 0.9 * len(expected) > 0


def test_splitting_industries_into_blocks_preserves_peers_and_groups(spark, data_dir):
    data = DataFolder(spark, data_dir)
    returns = ordinary_returns(data.bars())
    peers_df = correlation.correlated_peers(returns, data.sectors(), block_size=2)
    groups_df = correlation.correlation_groups(
        data.bars(), data.sectors(), block_size=2
    )
    assert_same_rows(
        peers_df, run_sql(load_query_sql(queries.correlated_peers), data_dir)
    )
    assert_same_rows(
        groups_df, run_sql(load_query_sql(queries.correlation_groups), data_dir)
    )


def test_equally_correlated_peers_are_ranked_by_name(spark):
    tickers = [f"T{number:02}" for number in range(20)]
    days = enumerate(weekdays(date(2024, 1, 1), 60))
    rows = [
        (ticker, day, (n * 7 % 11) / 100)
        for n, day in days
        for ticker in reversed(tickers)
    ]
    returns = frame(
        spark, rows, "ticker string, trading_date date, daily_return_pct double"
    )
    sectors = frame(
        spark, [(ticker, "", "", "Copies") for ticker in tickers], TICKER_SECTORS
    )
    peers_df = correlation.correlated_peers(returns, sectors, block_size=10).where(
        "ticker = 'T02'"
    )
    assert collect_sorted_rows(peers_df, "rank_no", "peer") == list(
        enumerate(tickers[:2] + tickers[3:6], start=1)
    )


def test_ranks_are_unchanged_when_sector_day_spans_partitions(
    spark, data_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data = DataFolder(spark, data_dir)
    ranked_df = groups.sector_relative_strength(data.bars(), data.sectors())
    assert_same_rows(
        ranked_df, run_sql(load_query_sql(queries.sector_relative_strength), data_dir)
    )


def test_return_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    returns = query_reference_input(
        "SELECT sector, date_trunc('month', trading_date)::DATE AS month, daily_return_pct AS r "
        "FROM indicators JOIN sector_members USING (ticker) WHERE r IS NOT NULL",
        data_dir,
    ).groupby(["sector", "month"])
    actual = queries.approx_return_quantiles(spark, data_dir).collect()
    assert {
        (r.sector, r.month_start): r.return_count for r in actual
    } == returns.size().to_dict()
    for row in actual:
        for column, quantile in estimates.QUANTILES.items():
            assert_near_quantile(
                row[column], returns.get_group(row[:2]).r.to_numpy(), quantile
            )


def test_estimates_active_tickers_by_period_and_date_range(spark, data_dir, tmp_path):
    traded_df = query_reference_input("FROM staged WHERE volume > 0", data_dir)
    period_starts = {
        "day": traded_df.trading_date,
        "month": traded_df.trading_date.map(lambda day: day.replace(day=1)),
        "year": traded_df.trading_date.map(lambda day: day.replace(month=1, day=1)),
        "all": np.repeat(traded_df.trading_date.min(), len(traded_df)),
    }

    def get_expected_counts(df) -> tuple:
        return len(df), pytest.approx(df.ticker.nunique(), rel=0.05)

    expected = {
        (grain, start): get_expected_counts(period_df)
        for grain in period_starts
        for start, period_df in traded_df.groupby(period_starts[grain])
    }
    actual = queries.approx_active_tickers(spark, data_dir, str(tmp_path)).collect()
    assert {row[:2]: row[2:] for row in actual} == expected

    start, end = date(2024, 2, 10), date(2024, 5, 7)
    activity_df = spark.read.parquet(str(tmp_path / "daily_activity"))
    in_range_df = traded_df[
        traded_df.trading_date.between(start, end, inclusive="left")
    ]
    assert tuple(
        estimates.active_tickers_between(activity_df, start, end).first()
    ) == get_expected_counts(in_range_df)


def test_raw_profile_matches_exact_statistics_within_tolerance(spark, data_dir):
    raw_df = run_sql("FROM raw_bars", data_dir).to_pandas()
    profiles = approx_raw_profile(spark, data_dir).collect()
    assert [row.column_name for row in profiles] == list(raw_df.columns[2:8])
    for row in profiles:
        values = raw_df[row.column_name].dropna().astype(float)
        assert (row.value_count, row.null_count) == (
            len(values),
            len(raw_df) - len(values),
        )
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)
        assert_near_quantile(row.approx_median, values.to_numpy(), 0.5)
