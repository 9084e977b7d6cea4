"""Extract common factors from ticker returns using principal component analysis (PCA)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.operators.series import (
    SeriesBlock,
    map_series,
    pack_series,
    series_calendar,
    sum_over_series,
)
from tickerloom.sources.scratch import materialize

# Components below this explained variance ratio are numerical noise beyond the matrix's rank.
_MIN_EXPLAINED_VARIANCE_RATIO = 1e-12


def compute_return_factors(
    returns: DataFrame, n_factors: int = 3, min_returns: int = 60
) -> tuple[DataFrame, DataFrame]:
    """Return each ticker's loadings on the top factors, and each factor's value per date.

    The returns matrix is tall and skinny: any number of tickers, but a bounded number of dates.
    One pass accumulates the date-by-date Gram matrix, whose eigenvectors are the factors. A second
    pass projects the returns onto them.
    """
    series = materialize(pack_series(returns, min_length=min_returns))
    calendar = series_calendar(series)

    def compute_gram(block: SeriesBlock) -> np.ndarray:
        centred = block.centred_on_calendar(calendar)
        return centred.T @ centred

    gram = sum_over_series(series, compute_gram) if len(calendar) else np.zeros((0, 0))
    variance_ratios, factors = _top_principal_components(gram, n_factors)
    factor_ids = np.arange(1, len(variance_ratios) + 1, dtype=np.int32)

    def compute_loadings(block: SeriesBlock) -> dict:
        return {
            "ticker": np.repeat(block.keys, len(factor_ids)),
            "factor": np.tile(factor_ids, len(block.keys)),
            "loading": (block.centred_on_calendar(calendar) @ factors).ravel(),
            "explained_share": np.tile(variance_ratios, len(block.keys)),
        }

    factor_values = pa.table(
        {
            "factor": np.tile(factor_ids, len(calendar)),
            "trading_date": pa.array(np.repeat(calendar, len(factor_ids)), pa.date32()),
            "value": factors.ravel(),
        }
    )
    schema = "ticker string, factor int, loading double, explained_share double"
    return map_series(
        series, compute_loadings, schema
    ), returns.sparkSession.createDataFrame(factor_values)


def _top_principal_components(
    gram: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the explained variance ratios and unit eigenvectors of the top components.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    eigvals, eigvecs = np.linalg.eigh(gram)
    top_indices = [
        i
        for i in np.argsort(-eigvals)[:n_components]
        if eigvals[i] > _MIN_EXPLAINED_VARIANCE_RATIO * gram.trace()
    ]
    signs = [np.sign(eigvecs[np.abs(eigvecs[:, i]).argmax(), i]) for i in top_indices]
    return eigvals[top_indices] / gram.trace(), eigvecs[:, top_indices] * signs
