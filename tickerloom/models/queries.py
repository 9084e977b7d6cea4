"""Entry points for running the models on a data folder.

Fitted models are saved under ``output_dir``, or a scratch directory if none is given, and read
back for scoring. Existing models are never overwritten.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from tickerloom.models import (
    anomalies,
    clusters,
    factors,
    forecasts,
    garch,
    portfolio,
    risk_parity,
    sector_inference,
)
from tickerloom.operators.indicators import ordinary_returns
from tickerloom.operators.staging import OHLCV
from tickerloom.sources.folder import TRAINING_END, WATCHLIST_PREFIX, DataFolder
from tickerloom.sources.scratch import materialize, create_scratch_dir, store


def minimum_variance_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute long-only minimum-variance weights for the full ticker universe."""
    return portfolio.minimum_variance_portfolio(_load_returns(spark, data_dir))


def watchlist_risk_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal risk contribution weights for each watchlist."""
    ticker_lists = DataFolder(spark, data_dir).read("ticker_lists")
    watchlists = ticker_lists.filter(col("list_name").startswith(WATCHLIST_PREFIX))
    return risk_parity.risk_parity_weights(_load_returns(spark, data_dir), watchlists)


def return_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each ticker's loadings on the top three factors and save the daily factor values."""
    loadings, factor_values = factors.compute_return_factors(
        _load_returns(spark, data_dir)
    )
    _save_model(factor_values, output_dir, "factor_values")
    return loadings


def fit_garch_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit, save and return each ticker's GARCH(1,1) parameters and next-session volatility."""
    return _save_model(
        garch.fit_garch_models(_load_returns(spark, data_dir)),
        output_dir,
        "garch_models",
    )


def forecast_volatility(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted and realized seven-session volatility from ``training_end`` onward."""
    examples = materialize(
        forecasts.volatility_features(DataFolder(spark, data_dir).bars())
    )
    fitted = forecasts.fit_volatility_model(examples, training_end)
    model = _save_model(fitted, output_dir, "volatility_model")
    return forecasts.forecast_volatility(_select_holdout(examples, training_end), model)


def predict_next_direction(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the probability of a higher next close and the label, from ``training_end`` onward."""
    examples = materialize(
        forecasts.direction_features(DataFolder(spark, data_dir).bars())
    )
    fitted = forecasts.fit_direction_model(examples, training_end)
    model = _save_model(fitted, output_dir, "direction_model")
    return forecasts.predict_direction(_select_holdout(examples, training_end), model)


def cluster_risk_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each ticker to one of four clusters by annualized return and volatility."""
    profiles = materialize(
        clusters.compute_risk_profiles(_load_returns(spark, data_dir))
    )
    model = _save_model(clusters.fit_clusters(profiles), output_dir, "risk_clusters")
    return clusters.assign_clusters(profiles, model)


def infer_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict sectors for unmapped tickers and for a 20% holdout of the mapped ones."""
    sectors = DataFolder(spark, data_dir).sectors()
    return sector_inference.infer_sectors(_load_returns(spark, data_dir), sectors)


def score_bar_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each bar against its ticker's baseline, report what deviates and flag anomalies."""
    bars = DataFolder(spark, data_dir).bars(*OHLCV, "adjusted_close_price")
    measures = materialize(anomalies.compute_bar_measures(bars))
    model = _save_model(
        anomalies.fit_anomaly_baseline(measures), output_dir, "normal_bars"
    )
    return anomalies.score_bars(measures, model)


def _load_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ordinary_returns(DataFolder(spark, data_dir).bars())


def _select_holdout(examples: DataFrame, training_end: date) -> DataFrame:
    return examples.filter(
        (col("trading_date") >= training_end) & isnotnull("outcome_date")
    )


def _save_model(model: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    return store(
        model,
        f"{output_dir or create_scratch_dir(model.sparkSession, 'models')}/{name}",
    )
