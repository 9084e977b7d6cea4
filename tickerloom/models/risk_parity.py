"""Risk parity for any number of watchlists of any size.

Each list is split into blocks of bounded size, which are solved independently to initialize the
solver. Each pass then runs one Newton step for all lists that have not converged. A typical list
fits in a single block and converges on the first pass.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.models.portfolio import (
    MAX_TRIALS,
    MIN_RETURNS,
    Descent,
    RiskParity,
    minimize,
    newton_terms,
    is_non_constant,
)
from tickerloom.operators.salting import salted_join
from tickerloom.operators.series import SERIES_PER_BLOCK, SeriesBlock, pack_series
from tickerloom.sources.scratch import materialize

_PROBLEM = RiskParity()
_INITIAL_STATE_SCHEMA = "list_name string, calendar array<int>, y array<double>"
_SEARCH_STATE_SCHEMA = f"{_INITIAL_STATE_SCHEMA}, step array<double>, objective double, expected_gain double, total double"
_NEWTON_TERMS_SCHEMA = (
    f"{_SEARCH_STATE_SCHEMA}, factor array<double>, others array<double>"
)
_WEIGHTS_SCHEMA = "list_name string, ticker array<string>, weight array<double>"


def risk_parity_weights(
    returns: DataFrame,
    watchlists: DataFrame,
    min_returns: int = MIN_RETURNS,
    block_size: int = SERIES_PER_BLOCK,
) -> DataFrame:
    """Compute positive weights that equalize risk contributions within each watchlist."""
    series = pack_series(returns, min_length=min_returns).where(is_non_constant())
    blocks = materialize(_build_member_blocks(series, watchlists, block_size))
    active_states = materialize(
        _reduce_by_list(
            _map_blocks(blocks, _solve_single_block, _INITIAL_STATE_SCHEMA),
            _starting_point,
        )
    )
    converged_states = []
    for _ in range(MAX_TRIALS):
        terms = _map_blocks(
            blocks.join(active_states, "list_name"),
            _compute_block_terms,
            _NEWTON_TERMS_SCHEMA,
        )
        next_states = materialize(_reduce_by_list(terms, _advance_descent))
        converged_states.append(next_states.where(isnotnull("total")))
        active_states = next_states.where(isnull("total"))
        if active_states.isEmpty():
            solved_blocks = blocks.join(
                reduce(DataFrame.unionByName, converged_states), "list_name"
            )
            weights = _map_blocks(solved_blocks, _compute_weights, _WEIGHTS_SCHEMA)
            return weights.select("list_name", inline(arrays_zip("ticker", "weight")))
    raise ArithmeticError(f"the weights did not settle in {MAX_TRIALS} trials")


def _build_member_blocks(
    series: DataFrame, watchlists: DataFrame, block_size: int
) -> DataFrame:
    entries = watchlists.select("list_name", col("ticker").alias("key")).distinct()
    block_counts = entries.groupBy("list_name").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    block_assignments = entries.join(materialize(block_counts), "list_name").select(
        *entries.columns, pmod(xxhash64("key"), "blocks").alias("block")
    )
    members = collect_list(struct(*series.columns)).alias("members")
    return (
        salted_join(series, block_assignments, "key")
        .groupBy("list_name", "block")
        .agg(members)
    )


def _solve_single_block(row: dict) -> dict:
    calendar = np.unique(row["members"].days)
    # QR decomposition preserves the covariances while using at most one column per member.
    q, r = np.linalg.qr(_PROBLEM.design(row["members"], calendar).T)
    optimum, _ = minimize(partial(newton_terms, _PROBLEM, r.T), len(r))
    return row | {"calendar": calendar, "y": q @ optimum}


def _starting_point(blocks: Iterator[dict]) -> dict:
    """Initialize the solver from summed block portfolios, rescaled assuming perfect correlation."""
    calendar, y = np.zeros(0, np.int32), np.zeros(0)
    for block_count, row in enumerate(blocks, 1):
        calendar, date_indices = np.unique(
            np.append(calendar, row["calendar"]), return_inverse=True
        )
        y = np.bincount(date_indices, np.append(y, row["y"]))
    return row | {"calendar": calendar} | Descent(y / np.sqrt(block_count))._asdict()


def _compute_block_terms(row: dict) -> dict:
    """Compute a block's Newton terms, storing the Hessian as a factor no larger than the block."""
    design = _PROBLEM.design(row["members"], row["calendar"])
    *_, sensitivity = _PROBLEM.respond(design, design @ row["y"])
    hessian_factor = np.linalg.qr(design * np.sqrt(sensitivity)[:, None], mode="r")
    other_terms = newton_terms(_PROBLEM, design, row["y"])[:, -3:]
    return row | {"factor": hessian_factor.ravel(), "others": other_terms.ravel()}


def _advance_descent(blocks: Iterator[dict]) -> dict:
    sums = 0
    for row in blocks:
        hessian_factor = row["factor"].reshape(-1, len(row["y"]))
        sums += np.hstack(
            [hessian_factor.T @ hessian_factor, row["others"].reshape(-1, 3)]
        )
    return (
        row | Descent(*[row[name] for name in Descent._fields]).advance(sums)._asdict()
    )


def _compute_weights(row: dict) -> dict:
    design = _PROBLEM.design(row["members"], row["calendar"])
    weight, *_ = _PROBLEM.respond(design, design @ row["y"])
    return row | {"ticker": row["members"].keys, "weight": weight / row["total"]}


def _map_blocks(
    blocks: DataFrame, map_fn: Callable[[dict], dict], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist([map_fn(row)], arrow_schema)
            for row in _iter_rows(batches)
        )

    return blocks.mapInArrow(map_batches, schema)


def _reduce_by_list(
    blocks: DataFrame, reduce_fn: Callable[[Iterator[dict]], dict]
) -> DataFrame:
    """Stream each list's block results through ``reduce_fn``, which keeps only a running sum."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(_SEARCH_STATE_SCHEMA))

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist([reduce_fn(_iter_rows(batches))], arrow_schema)

    return blocks.groupBy("list_name").applyInArrow(
        reduce_batches, _SEARCH_STATE_SCHEMA
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def convert_cell(name: str, cell: pa.Scalar) -> object:
        if name == "members":
            return SeriesBlock.from_arrow(pa.RecordBatch.from_struct_array(cell.values))
        is_list = isinstance(cell, pa.ListScalar) and cell.is_valid
        return cell.values.to_numpy() if is_list else cell.as_py()

    for batch in batches:
        for cells in zip(*batch.columns):
            yield {
                name: convert_cell(name, cell)
                for name, cell in zip(batch.schema.names, cells)
            }
