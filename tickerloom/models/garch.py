"""Per-ticker GARCH(1,1) models, with the long-run variance fixed at the sample variance."""

import numpy as np
from pyspark.sql import DataFrame

from tickerloom.functions.prices import SESSIONS_PER_YEAR
from tickerloom.operators.series import (
    SeriesBlock,
    has_nonzero_return,
    map_series,
    pack_series,
)

MAX_PERSISTENCE = 0.999
_GRID_STEP = 0.05
_REFINEMENTS = 8
# Number of tickers evaluated together, sized so their candidate models fit in the CPU cache.
_TICKER_BATCH_SIZE = 64
# Variances are accumulated as a product, and its logarithm is taken once per this many sessions.
_LOG_CHUNK_SESSIONS = 32


def fit_garch_models(returns: DataFrame, min_returns: int = 120) -> DataFrame:
    """Return each ticker's fitted ``alpha`` and ``beta``, loss and next-session volatility.

    The loss is the mean of ``ln(h) + r^2 / h``. It can have several local minima, so the search
    evaluates the full grid of feasible pairs before refining around the best one.
    """
    series = pack_series(returns, min_length=min_returns).filter(has_nonzero_return())
    return map_series(
        series,
        _fit_block,
        "ticker string, return_count bigint, alpha double, beta double, loss double, "
        "next_volatility double",
    )


def _fit_block(block: SeriesBlock) -> dict:
    squared_returns = block.in_sequence()[0] ** 2
    long_run_variance = squared_returns.sum(axis=1) / block.lengths
    fits = np.empty((4, len(squared_returns)))
    longest_first = np.argsort(-block.lengths)
    for start in range(0, len(squared_returns), _TICKER_BATCH_SIZE):
        rows = longest_first[start : start + _TICKER_BATCH_SIZE]
        fits[:, rows] = _grid_search(
            squared_returns[rows] / long_run_variance[rows, None], block.lengths[rows]
        )
    alpha, beta, loss, next_variance = fits
    return {
        "ticker": block.keys,
        "return_count": block.lengths,
        "alpha": alpha,
        "beta": beta,
        "loss": loss + np.log(long_run_variance),
        "next_volatility": np.sqrt(
            SESSIONS_PER_YEAR * next_variance * long_run_variance
        ),
    }


def _grid_search(squared_returns: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """Return the best alpha and beta for each row, with their loss and final variance."""

    def select_best(alpha: np.ndarray, beta: np.ndarray) -> list[np.ndarray]:
        loss, variance = _compute_losses(squared_returns, lengths, alpha, beta)
        best_idx = np.arange(len(loss)), loss.argmin(axis=1)
        return [alpha[best_idx], beta[best_idx], loss[best_idx], variance[best_idx]]

    steps = round(1 / _GRID_STEP)
    grid = np.array([(a, b) for a in range(steps) for b in range(steps - a)]) / steps
    fit = select_best(*(np.tile(axis, (len(squared_returns), 1)) for axis in grid.T))

    offsets = np.array([(a, b) for a in (0, -1, 1) for b in (0, -1, 1)])
    # Leave a small margin so that rounding cannot push alpha + beta above the limit.
    limit = MAX_PERSISTENCE - 1e-12
    for refinement in range(_REFINEMENTS):
        step_size = _GRID_STEP * 0.6 ** (refinement + 1)
        alpha = np.clip(fit[0][:, None] + step_size * offsets[:, 0], 0, limit)
        fit = select_best(
            alpha,
            np.clip(fit[1][:, None] + step_size * offsets[:, 1], 0, limit - alpha),
        )
    return fit


def _compute_losses(
    squared_returns: np.ndarray,
    lengths: np.ndarray,
    alpha: np.ndarray,
    beta: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the loss and final variance per row and candidate, in units of long-run variance.

    Rows must be sorted by descending length so that the active rows always form a prefix.
    """
    omega = 1 - alpha - beta
    variance = np.ones(alpha.shape)
    product = np.ones(alpha.shape)
    total = np.zeros(alpha.shape)
    for session in range(lengths[0]):
        active = slice(np.count_nonzero(lengths > session))
        squared_return = squared_returns[active, session, None]
        total[active] += squared_return / variance[active]
        product[active] *= variance[active]
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * variance[active]
        )
        if session % _LOG_CHUNK_SESSIONS == 0:
            total += np.log(product)
            product.fill(1)
    return (total + np.log(product)) / lengths[:, None], variance
