"""Portfolio optimization without building a ticker-by-ticker covariance matrix.

Both problems minimize ``|X'w|^2 / 2 + sum(cost(w[i]))``, where row i of X holds ticker i's
centred returns by date. Given the portfolio's daily returns ``y = X'w``, each ticker's optimal
weight can be computed independently from its exposure ``X[i] @ y``. Newton's method therefore
solves for ``y``, which has one entry per date, and each step is a distributed sum over tickers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    avg,
    col,
    inline,
    lit,
    when,
)

from tickerloom.functions.sketches import quantiles
from tickerloom.operators.series import (
    SeriesBlock,
    map_series,
    pack_series,
    sum_over_series,
)
from tickerloom.sources.scratch import materialize

MIN_RETURNS = 60
MAX_TRIALS = 2000
_ZERO_VARIANCE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MinimumVariance:
    """Long-only minimum variance, with covariances shrunk toward zero by ``shrinkage``.

    With more tickers than dates, the sample covariance is singular and can imply zero risk.
    ``market`` is the mean return on each calendar date. Missing returns are imputed from the market
    return and the ticker's beta; otherwise a short history would look like a perfect hedge.
    """

    shrinkage: float
    market: np.ndarray

    def design(self, block: SeriesBlock, calendar: np.ndarray) -> np.ndarray:
        returns = block.centred_on_calendar(calendar)
        observed = block.on_calendar(calendar)[1]
        centred_market = (
            self.market - (observed @ self.market / block.lengths)[:, None]
        ) * observed
        market_sum_squares = np.maximum(
            (centred_market**2).sum(axis=1), _ZERO_VARIANCE_TOLERANCE
        )
        beta = ((returns * centred_market).sum(axis=1) / market_sum_squares)[:, None]
        systematic = (
            beta * (self.market - self.market.mean()) / np.sqrt(len(calendar) - 1)
        )
        idiosyncratic = (returns - beta * centred_market) / np.sqrt(block.lengths - 1)[
            :, None
        ]
        return (systematic + idiosyncratic) * np.sqrt(1 - self.shrinkage)

    def respond(
        self, design: np.ndarray, exposure: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each ticker's optimal weight, cost and sensitivity (``-d weight / d exposure``)."""
        ridge = (design**2).sum(axis=1) * self.shrinkage / (1 - self.shrinkage)
        weight = np.maximum(1 - exposure, 0) / ridge
        return weight, ridge * weight**2 / 2 - weight, (weight > 0) / ridge


@dataclass(frozen=True)
class RiskParity:
    """Equal risk contributions, with missing returns as 0 and ``ridge`` added to each variance."""

    ridge: float = 1e-6

    def design(self, block: SeriesBlock, calendar: np.ndarray) -> np.ndarray:
        returns, _ = block.on_calendar(calendar)
        return (returns - returns.mean(axis=1, keepdims=True)) / np.sqrt(
            len(calendar) - 1
        )

    def respond(
        self, design: np.ndarray, exposure: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the weight solving ``w * (exposure + ridge * w) = 1``, its cost and sensitivity."""
        sqrt_discriminant = np.sqrt(exposure**2 + 4 * self.ridge)
        stable_sum = sqrt_discriminant + np.abs(exposure)
        weight = np.where(exposure > 0, 2 / stable_sum, stable_sum / (2 * self.ridge))
        return (
            weight,
            self.ridge * weight**2 / 2 - np.log(weight),
            weight / sqrt_discriminant,
        )


Problem = MinimumVariance | RiskParity


class Descent(NamedTuple):
    """State of the damped Newton solver for the convex dual, kept between passes over the tickers.

    ``y`` is the next trial point, offset by ``step`` from the last accepted point. On convergence,
    ``y`` is the minimizer and ``total`` holds the sum of the weights.
    """

    y: np.ndarray
    step: np.ndarray | None = None
    objective: float = np.inf
    expected_gain: float = 0.0
    total: float | None = None

    def advance(self, sums: np.ndarray) -> "Descent":
        """Return the next state, given :func:`newton_terms` at ``y`` summed over all tickers."""
        y, scale = self.y, 1 + self.y @ self.y
        gradient = y + sums[:, -3]
        objective = y @ y / 2 + sums[0, -2]
        # A gain this small is within the objective's rounding error, so backtracking is unnecessary.
        is_gain_negligible = self.expected_gain <= 1e-9 * scale
        if (
            not is_gain_negligible
            and objective > self.objective - 1e-4 * self.expected_gain
        ):
            half_step = self.step / 2
            return Descent(
                y - half_step, half_step, self.objective, self.expected_gain / 2
            )
        step = np.linalg.solve(np.eye(len(y)) + sums[:, : len(y)], -gradient)
        if -gradient @ step <= 1e-20 * scale:
            return Descent(y, total=sums[0, -1])
        return Descent(y + step, step, objective, -gradient @ step)


def minimum_variance_portfolio(
    returns: DataFrame,
    shrinkage: float = 0.2,
    min_returns: int = MIN_RETURNS,
    max_idle_days: int = 30,
) -> DataFrame:
    """Compute long-only minimum-variance weights for all tickers. They sum to 1, and many are 0.

    ``excluded_as`` gives the reason a ticker is ineligible: it has too few returns, its returns are
    constant, or its last return is more than ``max_idle_days`` before the median last return date.
    """
    series = materialize(pack_series(returns))
    last_day = array_max("days")
    exclusion_reason = (
        when(F.size("days") < min_returns, "short_history")
        .when(~is_non_constant(), "constant")
        .when(
            last_day + max_idle_days < series.agg(quantiles(last_day, 0.5)).first()[0],
            "stale",
        )
    )
    candidates = series.filter(exclusion_reason.isNull())
    market = (
        candidates.select(inline(arrays_zip("days", "values")))
        .groupBy("days")
        .agg(avg("values"))
        .toArrow()
        .sort_by("days")
    )
    calendar, market_returns = map(np.asarray, market.columns)
    weights = _solve_distributed(
        candidates, calendar, MinimumVariance(shrinkage, market_returns)
    )
    excluded = series.filter(exclusion_reason.isNotNull()).select(
        col("key").alias("ticker"),
        lit(0.0).alias("weight"),
        exclusion_reason.alias("excluded_as"),
    )
    return weights.unionByName(excluded, allowMissingColumns=True)


def is_non_constant() -> Column:
    return array_min("values") < array_max("values")


def _solve_distributed(
    series: DataFrame, calendar: np.ndarray, problem: Problem
) -> DataFrame:
    """Solve for the weights, scanning the materialized series once per Newton step."""

    def aggregate_terms(y: np.ndarray) -> np.ndarray:
        return sum_over_series(
            series,
            lambda block: newton_terms(problem, problem.design(block, calendar), y),
        )

    optimum, total_weight = (
        minimize(aggregate_terms, len(calendar)) if len(calendar) else (None, None)
    )

    def compute_weights(block: SeriesBlock) -> dict:
        design = problem.design(block, calendar)
        weight, *_ = problem.respond(design, design @ optimum)
        return {"ticker": block.keys, "weight": weight / total_weight}

    return map_series(series, compute_weights, "ticker string, weight double")


def newton_terms(problem: Problem, design: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return these tickers' Newton terms, packed into one matrix for a single aggregation.

    The Hessian contribution is followed by three columns: the gradient, the objective and the total
    weight. The last two are scalars repeated in every row.
    """
    exposure = design @ y
    weight, cost, sensitivity = problem.respond(design, exposure)
    hessian_factor = design[weight > 0] * np.sqrt(sensitivity[weight > 0])[:, None]
    scalars = np.tile([-(exposure @ weight + cost.sum()), weight.sum()], (len(y), 1))
    return np.column_stack(
        [hessian_factor.T @ hessian_factor, -weight @ design, scalars]
    )


def minimize(
    compute_terms: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[np.ndarray, float]:
    """Run damped Newton descent from zero and return the minimizer and its total weight."""
    state = Descent(np.zeros(size))
    for _ in range(MAX_TRIALS):
        state = state.advance(compute_terms(state.y))
        if state.total is not None:
            return state.y, state.total
    raise ArithmeticError(f"the weights did not settle in {MAX_TRIALS} trials")
