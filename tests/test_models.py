"""Tests for models using optimality conditions, brute force, or out-of-sample accuracy."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.building import bars, frame, raw_row, weekdays
from tests.comparing import (
    assert_same_rows,
    return_matrix,
    collect_sorted_rows,
    run_sql,
    query_reference_input,
)
from tickerloom.models import (
    anomalies,
    clusters,
    forecasts,
    portfolio,
    queries,
    sector_inference,
)
from tickerloom.models.risk_parity import risk_parity_weights
from tickerloom.operators.indicators import ordinary_returns
from tickerloom.operators.staging import OHLCV
from tickerloom.quality.queries import classify_price_jumps
from tickerloom.sources.folder import TRAINING_END, DataFolder
from tickerloom.specs import load_query_sql, prepend_shared_ctes


def to_pandas_by_ticker(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("ticker").sort_index()


def varying(matrix: pd.DataFrame) -> pd.DataFrame:
    return matrix.loc[:, matrix.nunique() > 1]


def test_minimum_variance_weights_are_optimal(spark, data_dir):
    result = to_pandas_by_ticker(queries.minimum_variance_portfolio(spark, data_dir))
    all_returns, returns = return_matrix(data_dir, min_returns=1), varying(
        return_matrix(data_dir)
    )
    last_days = all_returns.apply(lambda series: series.last_valid_index().toordinal())
    is_trading = last_days >= last_days.quantile(0.5, interpolation="lower") - 30
    returns = returns.loc[:, is_trading].dropna(how="all")
    assert list(result.index) == list(all_returns)
    assert list(result.index[result.excluded_as.isna()]) == list(returns)

    def impute_and_scale(series: pd.Series) -> pd.Series:
        market = returns.mean(axis="columns")
        beta, alpha = np.polyfit(market[series.notna()], series.dropna(), 1)
        residuals = (series - alpha - beta * market).fillna(0) / np.sqrt(
            series.count() - 1
        )
        return residuals + beta * (market - market.mean()) / np.sqrt(len(market) - 1)

    imputed = returns.apply(impute_and_scale)
    weights = result.weight[returns.columns]
    covariance = 0.8 * imputed.T @ imputed + 0.2 * np.diag((imputed**2).sum())
    marginal_risk = covariance @ weights
    variance = weights @ covariance @ weights
    assert (
        weights.min() >= 0 and weights.sum() == pytest.approx(1) == result.weight.sum()
    )
    assert marginal_risk[weights > 0].to_numpy() == pytest.approx(variance)
    assert (marginal_risk[weights == 0] >= variance).all()


def test_minimum_variance_is_less_volatile_than_equal_weight_out_of_sample(
    spark, large_market_dir
):
    history = ordinary_returns(DataFolder(spark, large_market_dir).bars())
    fitted = portfolio.minimum_variance_portfolio(
        history.where(f"trading_date < '{TRAINING_END}'")
    )
    weights = to_pandas_by_ticker(fitted.where("excluded_as IS NULL")).weight
    test_returns = (
        return_matrix(large_market_dir).loc[TRAINING_END:, weights.index].fillna(0)
    )
    assert (test_returns @ weights).std() < 0.8 * test_returns.mean(
        axis="columns"
    ).std()


def test_watchlist_members_have_equal_risk_contributions(spark, data_dir):
    returns = varying(return_matrix(data_dir))
    watchlists = run_sql(
        "SELECT DISTINCT * FROM ticker_lists WHERE list_name ^@ 'desk_'", data_dir
    )
    result = queries.watchlist_risk_parity(spark, data_dir).toArrow().to_pandas()
    members = [
        tuple(row.values())
        for row in watchlists.to_pylist()
        if row["ticker"] in returns
    ]
    assert sorted(zip(result.list_name, result.ticker)) == sorted(members)
    for _, rows in result.groupby("list_name"):
        weights = rows.weight.to_numpy()
        covariance = returns[rows.ticker].dropna(how="all").fillna(0).cov()
        covariance += 1e-6 * np.eye(len(rows))
        contributions = weights * (covariance.to_numpy() @ weights)
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        assert contributions / contributions.mean() == pytest.approx(1, rel=1e-9)


def test_distributed_risk_parity_matches_single_task_weights(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    returns = ordinary_returns(data.bars())
    watchlists = data.lists("desk_1", "desk_2")
    distributed_weights = risk_parity_weights(returns, watchlists, block_size=2)
    assert_same_rows(distributed_weights, risk_parity_weights(returns, watchlists))


def test_factors_match_singular_value_decomposition(spark, data_dir, tmp_path):
    returns = return_matrix(data_dir)
    matrix = (returns - returns.mean()).fillna(0).T.to_numpy()
    _, singular_values, factors = np.linalg.svd(matrix, full_matrices=False)
    result = to_pandas_by_ticker(queries.return_factors(spark, data_dir, str(tmp_path)))
    stored = pd.read_parquet(tmp_path / "factor_values").sort_values("trading_date")
    assert set(result.factor) == {1, 2, 3}
    for factor_id, rows in result.groupby("factor"):
        values = stored[stored.factor == factor_id].value.to_numpy()
        assert abs(values @ factors[factor_id - 1]) == pytest.approx(1)
        assert rows.loading.to_numpy() == pytest.approx(matrix @ values, abs=1e-9)
        explained_variance_ratio = (
            singular_values[factor_id - 1] ** 2 / (matrix**2).sum()
        )
        assert rows.explained_share.to_numpy() == pytest.approx(
            explained_variance_ratio
        )


def garch_loss(returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray) -> tuple:
    variance = long_run_variance = (returns**2).mean()
    loss = 0
    for r in returns:
        loss = loss + (np.log(variance) + r * r / variance) / len(returns)
        variance = (
            (1 - alpha - beta) * long_run_variance + alpha * r * r + beta * variance
        )
    return loss, np.sqrt(252 * variance)


def test_fitted_garch_loss_does_not_exceed_grid_search_minimum(spark, data_dir):
    returns = return_matrix(data_dir, min_returns=120)
    grid = (
        np.array([(a, b) for a in range(20) for b in range(20) if a + b < 20]).T * 0.05
    )
    result = to_pandas_by_ticker(queries.fit_garch_models(spark, data_dir))
    assert (
        result.return_count.to_dict() == returns.loc[:, returns.any()].count().to_dict()
    )
    for ticker, fit in result.iterrows():
        series = returns[ticker].dropna().to_numpy()
        assert min(fit.alpha, fit.beta) >= 0 and fit.alpha + fit.beta <= 0.999
        expected = garch_loss(series, fit.alpha, fit.beta)
        assert (fit.loss, fit.next_volatility) == pytest.approx(expected, rel=1e-10)
        assert fit.loss <= garch_loss(series, *grid)[0].min() + 1e-12


def test_clusters_converge_with_inertia_no_higher_than_median_split(spark, data_dir):
    returns = return_matrix(data_dir)
    features = pd.concat(
        [returns.mean() * 252, returns.std() * np.sqrt(252)], axis="columns"
    )
    points = (features - features.mean()) / features.std()
    result = to_pandas_by_ticker(queries.cluster_risk_profiles(spark, data_dir))
    assert result.iloc[:, :2].to_numpy() == pytest.approx(features.to_numpy(), abs=1e-9)

    def compute_inertia(labels) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = points.groupby(result.cluster_id).mean()
    nearest = centroids.apply(
        lambda centroid: ((points - centroid) ** 2).sum(axis=1), axis=1
    ).idxmin()
    assert (
        set(result.cluster_id) <= {0, 1, 2, 3}
        and (nearest == result.cluster_id).mean() >= 0.95
    )
    assert compute_inertia(result.cluster_id) <= compute_inertia(
        (points > points.median()) @ [1, 2]
    )


def test_finds_four_clusters_when_one_feature_is_constant(spark):
    volatilities = [0.1, 0.11, 0.3, 0.31, 0.6, 0.61, 0.9, 0.91]
    rows = [(f"T{i}", 0.05, volatility) for i, volatility in enumerate(volatilities)]
    profiles = frame(
        spark, rows, "ticker string, annual_return double, annual_volatility double"
    )
    result = to_pandas_by_ticker(
        clusters.assign_clusters(profiles, clusters.fit_clusters(profiles))
    )
    assert list(result.cluster_id[::2]) == list(result.cluster_id[1::2])
    assert set(result.cluster_id) == {0, 1, 2, 3}


def test_sector_inference_beats_majority_baseline_on_held_out_tickers(
    spark, large_market_dir
):
    unambiguous_sectors = query_reference_input(
        "SELECT ticker, min(sector) AS sector FROM sector_members GROUP BY 1 HAVING count(*) = 1",
        large_market_dir,
    )
    labels = unambiguous_sectors.set_index("ticker").sector.reindex(
        return_matrix(large_market_dir).columns
    )
    held_out = labels.dropna().iloc[4::5]
    result = to_pandas_by_ticker(queries.infer_missing_sectors(spark, large_market_dir))
    assert result.known_sector.to_dict() == dict.fromkeys(
        labels.index[labels.isna()]
    ) | dict(held_out)
    baseline_accuracy = (held_out == labels.drop(held_out.index).mode()[0]).mean()
    assert (
        result.predicted_sector[held_out.index] == held_out
    ).mean() > baseline_accuracy + 0.4


def test_predicted_sector_is_null_without_training_labels(spark, awkward_dir):
    data = DataFolder(spark, awkward_dir)
    result = sector_inference.infer_sectors(
        ordinary_returns(data.bars()), data.sectors().limit(0)
    )
    assert collect_sorted_rows(result) == [
        (ticker, None, None) for ticker in return_matrix(awkward_dir)
    ]


OUTCOMES_SQL = """
    SELECT ticker, trading_date, {columns} FROM priced
    WINDOW series AS (PARTITION BY ticker ORDER BY trading_date)
    QUALIFY bar_no > 30 AND trading_date >= DATE '2024-07-01'
        AND lead(bar_no, {horizon}) OVER series IS NOT NULL
"""


@pytest.mark.parametrize(
    ("query", "horizon", "columns"),
    [
        (
            queries.forecast_volatility,
            7,
            "annualized_volatility_7d AS trailing_volatility, "
            "lead(annualized_volatility_7d, 7) OVER series AS realized_volatility",
        ),
        (
            queries.predict_next_direction,
            1,
            "(lead(close_price) OVER series > close_price)::INTEGER AS went_up",
        ),
    ],
    ids=["volatility", "direction"],
)
def test_forecasts_cover_test_period_with_correct_labels(
    spark, awkward_dir, query, horizon, columns
):
    sql = prepend_shared_ctes(OUTCOMES_SQL.format(columns=columns, horizon=horizon))
    result = query(spark, awkward_dir).toArrow()
    assert_same_rows(
        result.drop_columns(result.column_names[-1]), run_sql(sql, awkward_dir)
    )
    forecast = result.columns[-1].to_numpy()
    assert np.isfinite(forecast).all() and forecast.min() >= 0


@pytest.mark.parametrize(
    ("features", "fit"),
    [
        (forecasts.volatility_features, forecasts.fit_volatility_model),
        (forecasts.direction_features, forecasts.fit_direction_model),
    ],
    ids=["volatility", "direction"],
)
def test_features_and_models_have_no_lookahead_bias(spark, awkward_dir, features, fit):
    history = DataFolder(spark, awkward_dir).bars()
    train_filter = f"trading_date < '{TRAINING_END}'"
    full_df = features(history)
    train_df = features(history.where(train_filter))
    model = fit(full_df, TRAINING_END)
    input_columns = ["ticker", "trading_date", *model.columns[1:]]
    assert_same_rows(
        full_df.where(train_filter).select(input_columns),
        train_df.select(input_columns),
    )
    assert model.first() == pytest.approx(fit(train_df, TRAINING_END).first(), rel=1e-6)


@pytest.mark.parametrize("bad_tick_share", [0, 0.01])
def test_volatility_forecast_beats_trailing_and_constant_baselines(
    spark, market_dir, bad_tick_share
):
    # Simulate bad ticks by multiplying this fraction of the close prices by ten.
    is_bad = f"pmod(hash(ticker, trading_date), 1000) < {bad_tick_share} * 1000"
    history = DataFolder(spark, market_dir).bars().withColumn("is_bad", expr(is_bad))
    features_df = forecasts.volatility_features(
        history.withColumn("close_price", expr("close_price * if(is_bad, 10, 1)"))
    )
    model = forecasts.fit_volatility_model(features_df, TRAINING_END)
    test_df = features_df.where(
        f"trading_date >= '{TRAINING_END}' AND outcome_date IS NOT NULL"
    )
    result = forecasts.forecast_volatility(test_df, model).toArrow().to_pandas()
    realized = result.realized_volatility
    errors = [
        (realized - prediction).abs().mean()
        for prediction in (
            result.predicted_volatility,
            result.trailing_volatility,
            realized.median(),
        )
    ]
    assert len(result) > 5000 and errors[0] < 0.95 * min(errors[1:])


def test_direction_forecast_meets_auc_and_log_loss_thresholds(spark, market_dir):
    result = queries.predict_next_direction(spark, market_dir).toArrow().to_pandas()
    result = result.merge(
        query_reference_input("FROM priced", market_dir), on=["ticker", "trading_date"]
    )
    is_up = result.went_up == 1
    up_probability = result.up_probability

    def compute_auc(score: pd.Series) -> float:
        return (score.rank()[is_up].mean() - (is_up.sum() + 1) / 2) / (~is_up).sum()

    assert compute_auc(up_probability) > max(
        0.5, compute_auc(result.daily_return_pct) - 0.02
    )
    assert -np.log(up_probability.where(is_up, 1 - up_probability)).mean() < 0.7


def test_anomaly_scores_detect_injected_errors_missed_by_fixed_threshold(spark):
    rng = np.random.default_rng(3)
    days = weekdays(date(2024, 1, 1), 200)
    rows = {}
    for ticker, volatility, count in [
        ("CALM", 0.005, 200),
        ("WILD", 0.06, 200),
        ("YOUNG", 0.005, 5),
    ]:
        for n, close in enumerate(
            100 * np.exp(np.cumsum(rng.normal(0, volatility, count)))
        ):
            rows[ticker, n] = raw_row(
                ticker, days[n], close, volume=int(rng.uniform(800, 1200))
            )
    rows["CALM", 199] = raw_row(
        "CALM", days[199], float(rows["CALM", 198]["close_px"]) * 1.15
    )
    rows["WILD", 199] = raw_row(
        "WILD", days[199], float(rows["WILD", 198]["close_px"]) * 1.15
    )
    rows["YOUNG", 4] = raw_row("YOUNG", days[4], 145)
    rows["CALM", 50]["volume"] *= 100
    rows["WILD", 60]["low_px"] += 1
    rows["WILD", 70] = raw_row("WILD", days[70], None, volume=None)

    bars_df = bars(spark, list(rows.values()), *OHLCV, "adjusted_close_price")
    measures = anomalies.compute_bar_measures(bars_df)
    scores = anomalies.score_bars(measures, anomalies.fit_anomaly_baseline(measures))
    assert scores.where("anomaly_score >= 0").count() == len(rows)
    assert collect_sorted_rows(
        scores.where("is_anomaly"), "ticker", "trading_date", "reason"
    ) == [
        ("CALM", days[50], "volume_level"),
        ("CALM", days[199], "opening_gap"),
        ("WILD", days[60], "impossible_bar"),
        ("YOUNG", days[4], "opening_gap"),
    ]


def test_anomaly_scores_flag_bad_ticks_but_not_explained_splits(
    spark, large_market_dir
):
    scores = queries.score_bar_anomalies(spark, large_market_dir).toArrow().to_pandas()
    assert len(scores) == len(
        query_reference_input("SELECT ticker FROM bars", large_market_dir)
    )
    jumps = run_sql(load_query_sql(classify_price_jumps), large_market_dir).to_pandas()
    anomaly_rates = jumps.merge(scores).groupby("cause").is_anomaly.mean()
    assert anomaly_rates["bad_tick"] > 0.9 and anomaly_rates["split"] < 0.2
    assert scores.is_anomaly.mean() < 0.02
