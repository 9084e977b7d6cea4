"""Volatility and direction forecasts based on each ticker's price history.

Features have no look-ahead. Models train only on bars whose outcome date is before the training
cutoff, and their coefficients are returned as a single-row DataFrame.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    least,
    lit,
    log,
    rint,
    signum,
    tanh,
    try_divide,
    when,
)

from tickerloom.functions.prices import annualize
from tickerloom.functions.windows import cumulative_window
from tickerloom.operators.indicators import (
    FAST_SESSIONS,
    SLOW_SESSIONS,
    bar_number,
    lead_by_ticker,
    previous,
    filter_positive_prices,
)
from tickerloom.operators.marts import ticker_indicators
from tickerloom.operators.rolling import rolling_sums
from tickerloom.schemas import BAR_KEY
from tickerloom.sources.scratch import materialized

VOLATILITY_FEATURES = [
    "log_fast_move",
    "log_slow_move",
    "log_lifetime_move",
    "pending_jump",
]
DIRECTION_FEATURES = [
    "scaled_return",
    "scaled_lead",
    "scaled_trend",
    "jump_sign",
    "is_flat",
]

# Absolute log returns above this threshold are jumps. They are excluded from the averages so that
# one bad tick cannot distort a month of features.
_MAX_MOVE = 0.2
# Added to volatility to avoid log(0) when the price is constant.
_VOLATILITY_FLOOR = 0.02
_MAX_ITERATIONS = 500


def volatility_features(bars: DataFrame) -> DataFrame:
    """Build short-term, monthly and lifetime volatility features and a seven-session target.

    ``pending_jump`` estimates the rise in forward log volatility if the bar's jump reverses.
    """
    trailing_col = f"annualized_volatility_{FAST_SESSIONS}d"
    log_features = {
        f"log_{name}": _log_volatility(annualize(col(name)))
        for name in ("fast_move", "slow_move", "lifetime_move")
    }
    reversal_log_vol = _log_volatility(annualize(F.abs("jump") / FAST_SESSIONS**0.5))
    extra_columns = {
        "pending_jump": greatest(
            reversal_log_vol - log_features["log_lifetime_move"], lit(0.0)
        ),
        "trailing_volatility": col(trailing_col),
        "realized_volatility": lead_by_ticker(trailing_col, FAST_SESSIONS),
    }
    return _build_examples(bars, log_features | extra_columns, horizon=FAST_SESSIONS)


def fit_volatility_model(examples: DataFrame, training_end: date) -> DataFrame:
    """Regress log volatility on past log mean absolute returns, similar to Corsi's HAR model.

    Future bad ticks are unpredictable, so targets are clipped to within a factor of e of a baseline
    estimate. The model then fits the typical outcome, which keeps the absolute error low.
    """
    baseline_weights = {"log_lifetime_move": 1.0, "pending_jump": 1.0}
    baseline = _weighted_sum(baseline_weights)
    label = _clamp(
        _log_volatility(col("realized_volatility")), baseline - 1, baseline + 1
    )
    regression = LinearRegression(solver="normal", regParam=1e-4)
    return _fit(
        regression, examples, training_end, VOLATILITY_FEATURES, label, baseline_weights
    )


def forecast_volatility(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the predicted, trailing and realized volatility for each bar."""
    forecast = greatest(exp(_linear_score(model)) - _VOLATILITY_FLOOR, lit(0.0))
    return examples.select(
        *BAR_KEY,
        "trailing_volatility",
        "realized_volatility",
        forecast.alias("predicted_volatility"),
    )


def direction_features(bars: DataFrame) -> DataFrame:
    """Build volatility-scaled return and moving-average features and a next-close up/down label."""

    def normalize(change: Column) -> Column:
        return tanh(change / (4 * col("lifetime_move") + 1e-4))

    columns = {
        "scaled_return": normalize(col("daily_log_return")),
        "scaled_lead": normalize(log("price_to_sma_7")),
        "scaled_trend": normalize(log(col("sma_7") / col("sma_30"))),
        "jump_sign": signum("jump"),
        "is_flat": (col("fast_move") == 0).cast("double"),
        "went_up": (lead_by_ticker("close_price") > col("close_price")).cast("int"),
    }
    return _build_examples(bars, columns, horizon=1)


def fit_direction_model(examples: DataFrame, training_end: date) -> DataFrame:
    """Fit a logistic regression that predicts whether the next close is higher."""
    regression = LogisticRegression(regParam=1e-3, tol=1e-5, maxIter=_MAX_ITERATIONS)
    return _fit(
        regression, examples, training_end, DIRECTION_FEATURES, col("went_up"), {}
    )


def predict_direction(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Return the probability of a higher close, strictly between 0 and 1, and the actual label."""
    log_odds = _clamp(_linear_score(model), lit(-10.0), lit(10.0))
    probability = 1 / (1 + exp(-log_odds))
    return examples.select(*BAR_KEY, "went_up", probability.alias("up_probability"))


def _build_examples(
    bars: DataFrame, columns: dict[str, Column], horizon: int
) -> DataFrame:
    """Compute ``columns`` and ``outcome_date`` for positive-price bars after the warm-up period.

    ``outcome_date`` is null for a ticker's latest bars, whose outcomes are not yet known.
    """
    log_return = col("daily_log_return")
    abs_return = when(F.abs(log_return) <= _MAX_MOVE, F.abs(log_return))
    abs_return_micros = rint(abs_return * 1e6).cast("bigint")
    window_sizes = {"fast_move": FAST_SESSIONS, "slow_move": SLOW_SESSIONS}
    mean_abs_returns = {
        name: try_divide(f"move_total_{n}", f"move_count_{n}") / 1e6
        for name, n in window_sizes.items()
    }
    mean_abs_returns["lifetime_move"] = avg(abs_return).over(cumulative_window())
    # Ignore a jump that only reverses the previous one, since it restores the original price level.
    is_new_jump = abs_return.isNull() & (
        F.abs(log_return + previous("daily_log_return")) > _MAX_MOVE
    )
    history_columns = {
        **mean_abs_returns,
        "jump": when(is_new_jump, log_return),
        "earlier_bars": bar_number() - 1,
    }
    return (
        rolling_sums(
            ticker_indicators(filter_positive_prices(bars)),
            "move",
            abs_return_micros,
            list(window_sizes.values()),
        )
        .withColumns(history_columns)
        .fillna(0, list(history_columns))
        .withColumns(
            {**columns, "outcome_date": lead_by_ticker("trading_date", horizon)}
        )
        .filter(col("earlier_bars") >= SLOW_SESSIONS)
        .select(*BAR_KEY, "outcome_date", *columns)
    )


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    training_end: date,
    features: Sequence[str],
    label: Column,
    default_coefficients: dict[str, float],
) -> DataFrame:
    """Fit the intercept and feature coefficients, using the defaults if the training set is empty."""
    train_df = examples.filter(col("outcome_date") < training_end)
    coefficients = dict.fromkeys(["intercept", *features], 0.0) | default_coefficients
    with materialized(train_df.select(*features, label.alias("label"))) as labelled_df:
        if not labelled_df.isEmpty():
            model = estimator.fit(
                labelled_df.withColumn("features", array_to_vector(array(*features)))
            )
            if model.summary.totalIterations >= _MAX_ITERATIONS:
                raise ArithmeticError(
                    f"the fit did not settle in {_MAX_ITERATIONS} iterations"
                )
            coefficients = dict(
                zip(coefficients, [model.intercept, *model.coefficients])
            )
    columns = [lit(float(value)).alias(name) for name, value in coefficients.items()]
    return examples.sparkSession.range(1, numPartitions=1).select(*columns)


def _linear_score(model: DataFrame) -> Column:
    coefficients = model.first().asDict()
    return coefficients.pop("intercept") + _weighted_sum(coefficients)


def _weighted_sum(weights: dict[str, float]) -> Column:
    return sum(col(name) * weight for name, weight in weights.items())


def _log_volatility(volatility: Column) -> Column:
    return log(volatility + _VOLATILITY_FLOOR)


def _clamp(value: Column, low: Column, high: Column) -> Column:
    return least(greatest(value, low), high)
