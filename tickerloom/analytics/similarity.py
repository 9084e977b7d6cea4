"""Find tickers with near-identical returns using locality-sensitive hashing (LSH).

Random-hyperplane hashing (Charikar, 2002) assigns similar return series to the same bucket with
high probability, and exact similarity is computed only within buckets. Large buckets are split
into tiles, never truncated or skipped.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerloom.operators.series import (
    SeriesBlock,
    has_nonzero_return,
    map_series,
    pack_series,
    series_calendar,
)
from tickerloom.operators.tiles import BLOCK_SIZE, Tile, map_tiles
from tickerloom.sources.scratch import materialize

# Probability that two unrelated tickers fall on the same side of a hyperplane. It exceeds 0.5
# because all tickers are correlated with the market.
_BASELINE_BIT_AGREEMENT = 0.6
_MIN_BITS = 4


def similar_tickers(
    returns: DataFrame,
    threshold: float = 0.9,
    min_returns: int = 60,
    miss_rate: float = 0.02,
    block_size: int = 2 * BLOCK_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find and score ticker pairs whose returns have a cosine similarity of at least ``threshold``.

    There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs are missed less often.
    """
    nonzero_series = pack_series(returns, min_length=min_returns).filter(
        has_nonzero_return()
    )
    series = materialize(nonzero_series)
    bits, bands = choose_lsh_params(series.count(), threshold, miss_rate, block_size)
    buckets = materialize(_assign_lsh_buckets(series, bits, bands, seed))

    def find_similar_pairs(tile: Tile) -> dict:
        calendar = tile.calendar()
        cosine = (
            _to_unit_vectors(tile.left, calendar)
            @ _to_unit_vectors(tile.right, calendar).T
        )
        pairs = tile.distinct_pairs(cosine >= threshold)
        ticker_a, ticker_b = tile.ordered_keys(*pairs)
        return {
            "ticker_a": ticker_a,
            "ticker_b": ticker_b,
            "similarity": cosine[pairs].clip(max=1),
        }

    schema = "ticker_a string, ticker_b string, similarity double"
    matches = map_tiles(series, buckets, find_similar_pairs, schema, block_size)
    return matches.groupBy("ticker_a", "ticker_b").agg(
        F.max("similarity").alias("similarity")
    )


def choose_lsh_params(
    num_tickers: int, threshold: float, miss_rate: float, block_size: int
) -> tuple[int, int]:
    """Choose enough bits to limit buckets to about one block, and bands to meet ``miss_rate``."""
    num_blocks = max(num_tickers / block_size, 1)
    bits = max(
        math.ceil(math.log(num_blocks) / -math.log(_BASELINE_BIT_AGREEMENT)), _MIN_BITS
    )
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(
        math.log(miss_rate) / math.log(max(1 - collision_prob, miss_rate))
    )


def _assign_lsh_buckets(
    series: DataFrame, bits: int, bands: int, seed: int
) -> DataFrame:
    """Assign each series one bucket per band, keyed by band index and hyperplane sign bits."""
    calendar = series_calendar(series)

    def hash_block(block: SeriesBlock) -> dict:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (len(calendar), bands * bits)
        )
        sign_bits = (_to_unit_vectors(block, calendar) @ hyperplanes > 0).reshape(
            -1, bands, bits
        )
        bucket_ids = sign_bits @ (1 << np.arange(bits)) + (np.arange(bands) << bits)
        return {"key": np.repeat(block.keys, bands), "group": bucket_ids.ravel()}

    return map_series(series, hash_block, "key string, group bigint")


def _to_unit_vectors(block: SeriesBlock, calendar: np.ndarray) -> np.ndarray:
    vectors, _ = block.on_calendar(calendar)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
