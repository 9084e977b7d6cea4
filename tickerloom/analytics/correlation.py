"""Exact pairwise correlations, computed over the overlapping dates of each pair of series."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, lit, row_number, size, when

from tickerloom.functions.prices import is_jump
from tickerloom.operators.components import connected_components
from tickerloom.operators.indicators import (
    close_to_close_returns,
    filter_positive_prices,
)
from tickerloom.operators.sectors import SECTOR_KEY, members
from tickerloom.operators.series import SeriesBlock, pack_series
from tickerloom.operators.tiles import BLOCK_SIZE, Tile, map_tiles
from tickerloom.sources.scratch import materialize

MIN_PEER_DAYS = 60
MIN_SECTOR_DAYS = 30
# A variance below this fraction of its sum of squares suffers from catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-4


def sector_correlations(
    returns: DataFrame, sectors: DataFrame, min_days: int = MIN_SECTOR_DAYS
) -> DataFrame:
    """Correlate the daily mean returns of each sector pair, giving null if either is constant."""

    def correlate_pairs(tile: Tile) -> dict:
        days, correlation = pearson(tile, min_days)
        left, right = tile.distinct_pairs(days >= min_days)
        sector_a, sector_b = tile.ordered_keys(left, right)
        return {
            "sector_a": sector_a,
            "sector_b": sector_b,
            "common_days": days[left, right],
            "correlation": np.ma.masked_invalid(correlation[left, right]),
        }

    sector_returns = (
        returns.join(members(sectors), "ticker")
        .groupBy(*SECTOR_KEY)
        .agg(avg("daily_return_pct").alias("daily_return_pct"))
    )
    schema = "sector_a string, sector_b string, common_days bigint, correlation double"
    return map_tiles(
        materialize(pack_series(sector_returns, key="sector")),
        None,
        correlate_pairs,
        schema,
    )


def correlated_peers(
    returns: DataFrame,
    sectors: DataFrame,
    peers: int = 5,
    min_days: int = MIN_PEER_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each ticker's most correlated peers among tickers that share an industry with it.

    Each tile emits only its local top-k per ticker. The global top-k is always a subset of these.
    """

    def find_tile_candidates(tile: Tile) -> dict:
        days, correlation = pearson(tile, min_days)
        top_peers = [_select_top_peers(tile.left, tile.right, days, correlation, peers)]
        if not tile.is_diagonal:
            top_peers.append(
                _select_top_peers(tile.right, tile.left, days.T, correlation.T, peers)
            )
        return {
            name: np.concatenate([side[name] for side in top_peers])
            for name in top_peers[0]
        }

    candidates = map_tiles(
        pack_series(returns, min_length=min_days),
        _industry_memberships(sectors),
        find_tile_candidates,
        "ticker string, peer string, common_days bigint, correlation double, score double",
        block_size,
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("score"), "peer")
    return (
        # Deduplicate pairs, which appear once for each industry the two tickers share.
        candidates.groupBy("ticker", "peer")
        .agg(
            *[
                F.max(name).alias(name)
                for name in ("common_days", "correlation", "score")
            ]
        )
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= peers)
        .select("ticker", "rank_no", "peer", "common_days", "correlation")
    )


def correlation_groups(
    bars: DataFrame,
    sectors: DataFrame,
    threshold: float = 0.8,
    min_days: int = MIN_PEER_DAYS,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group tickers into connected components of highly correlated industry peers.

    Each tile emits at most one edge per ticker, to the smallest ticker in its local component.
    This yields the same components as the full edge set, however dense the graph is.
    """

    def build_spanning_edges(tile: Tile) -> dict:
        _, correlation = pearson(tile, min_days)
        keys, node_ids = np.unique(
            np.append(tile.left.keys, tile.right.keys), return_inverse=True
        )
        left, right = tile.distinct_pairs(correlation >= threshold)
        root = _label_components(
            len(keys), node_ids[left], node_ids[len(tile.left.keys) + right]
        )
        is_non_root = root != np.arange(len(keys))
        return {"node": keys[is_non_root], "root": keys[root[is_non_root]]}

    # Set jumps to null instead of dropping them, so a ticker without returns still gets a row.
    non_jump_return = when(~is_jump(), col("daily_return_pct"))
    returns = close_to_close_returns(filter_positive_prices(bars)).withColumn(
        "ordinary", non_jump_return
    )
    series = materialize(pack_series(returns, "ordinary", min_length=0))
    edges = map_tiles(
        series.filter(size("days") >= min_days),
        _industry_memberships(sectors),
        build_spanning_edges,
        "node string, root string",
        block_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "ticker")
    non_root_counts = roots.groupBy(col("root").alias("group_ticker")).count()
    return (
        series.select(col("key").alias("ticker"))
        .join(roots, "ticker", "left")
        .withColumn("group_ticker", coalesce("root", "ticker"))
        .join(non_root_counts, "group_ticker", "left")
        .select(
            "ticker",
            "group_ticker",
            (coalesce("count", lit(0)) + 1).alias("group_size"),
        )
    )


def pearson(tile: Tile, min_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and Pearson correlation for each left/right pair of series.

    The correlation is NaN for self-pairs, fewer than ``min_days`` common days, or constant series.
    """
    calendar = tile.calendar()
    x, has_x = _center_on_median(tile.left, calendar)
    y, has_y = _center_on_median(tile.right, calendar)
    days = has_x @ has_y.T
    sum_x, sum_sq_x = x @ has_y.T, (x * x) @ has_y.T
    sum_y = sum_x.T if tile.is_diagonal else has_x @ y.T
    sum_sq_y = sum_sq_x.T if tile.is_diagonal else has_x @ (y * y).T
    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / days
        sq_dev_y = sum_sq_y - sum_y**2 / days
        correlation = (x @ y.T - sum_x * sum_y / days) / np.sqrt(sq_dev_x * sq_dev_y)

    is_defined = (days >= min_days) & (sum_sq_x > 0) & (sum_sq_y > 0)
    if tile.is_diagonal:
        np.fill_diagonal(is_defined, False)
    correlation[~is_defined] = np.nan
    is_unstable = (sq_dev_x < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        sq_dev_y < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for i, j in zip(*np.nonzero(is_defined & is_unstable)):
        overlap = has_x[i] * has_y[j] > 0
        is_constant = np.ptp(x[i, overlap]) == 0 or np.ptp(y[j, overlap]) == 0
        correlation[i, j] = (
            np.nan if is_constant else np.corrcoef(x[i, overlap], y[j, overlap])[0, 1]
        )
    return days.astype(np.int64), correlation.clip(-1, 1)


def _center_on_median(
    block: SeriesBlock, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Center each series on its median, so a constant series becomes exactly zero."""
    values, present = block.on_calendar(calendar)
    sorted_values = np.sort(np.where(present, values, np.inf), axis=1)
    median = sorted_values[np.arange(len(values)), block.lengths // 2]
    return (values - median[:, None]) * present, present.astype(float)


def _select_top_peers(
    tickers: SeriesBlock,
    candidates: SeriesBlock,
    days: np.ndarray,
    correlation: np.ndarray,
    k: int,
) -> dict:
    """Select each ticker's top ``k`` peers, ranked at nine decimals. The smallest key wins ties."""
    scores = np.nan_to_num(np.ascontiguousarray(correlation).round(9), nan=-np.inf)
    remaining, rows, columns = scores.copy(), [], []
    for _ in range(k):
        best = remaining.argmax(axis=1)
        has_peer = np.nonzero(remaining[np.arange(len(best)), best] > -np.inf)[0]
        rows.append(has_peer)
        columns.append(best[has_peer])
        remaining[has_peer, best[has_peer]] = -np.inf
    indices = np.concatenate(rows), np.concatenate(columns)
    return {
        "ticker": tickers.keys[indices[0]],
        "peer": candidates.keys[indices[1]],
        "common_days": days[indices],
        "correlation": correlation[indices],
        "score": scores[indices],
    }


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        edge_roots = root[src], root[dst]
        np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (root != root[root]).any():
            root = root[root]
    return root


def _industry_memberships(sectors: DataFrame) -> DataFrame:
    return members(sectors, "industry").toDF("key", "group")
