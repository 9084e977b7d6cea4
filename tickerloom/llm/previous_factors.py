"""NumPy routines for substring deduplication: selecting suffixes, sorting them, and computing
their longest previous factors (LPF).

A window is the first ``length`` bytes of a suffix. Suffixes are only compared up to that length.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_TILE_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class Segments(NamedTuple):
    """Runs of consecutive windows that share an anchor. Offsets index the concatenated texts."""

    text: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


class Factors(NamedTuple):
    """Longest match lengths per suffix, in bytes: ``previous`` with an earlier suffix, and
    ``copied`` with a later suffix that references it."""

    previous: np.ndarray
    copied: np.ndarray


def longest_previous_factors(data: bytes, starts: np.ndarray, length: int) -> Factors:
    """Compute the LPF of the suffixes of ``data`` at ascending ``starts``, capped at ``length``.

    See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications"
    (2008): a suffix's best earlier match is its previous or next smaller value in the suffix array.
    """
    windows = sliding_window_view(np.frombuffer(data, np.uint8), length)
    suffix_array = windows[starts].view(f"S{length}").ravel().argsort(kind="stable")

    # lcp[i] is the longest common prefix length of suffixes ranked i - 1 and i, and 0 at both ends.
    lcp = np.zeros(len(starts) + 1, np.int32)
    for tile_start in range(0, len(starts) - 1, _TILE_SIZE):
        sorted_windows = windows[
            starts[suffix_array[tile_start : tile_start + _TILE_SIZE + 1]]
        ]
        mismatches = np.ones((len(sorted_windows) - 1, length + 1), bool)
        np.not_equal(sorted_windows[:-1], sorted_windows[1:], out=mismatches[:, :-1])
        lcp[tile_start + 1 : tile_start + len(sorted_windows)] = mismatches.argmax(
            axis=1
        )

    factors = Factors(*np.zeros((2, len(starts)), np.int32))
    for positions, prefix_lengths in (suffix_array, lcp[:-1]), (
        suffix_array[::-1],
        lcp[:0:-1],
    ):
        nearest, match_lengths = _previous_smaller(positions, prefix_lengths)
        np.maximum.at(factors.previous, positions, match_lengths)
        np.maximum.at(factors.copied, positions[nearest], match_lengths)
    return factors


def anchored_segments(
    data: bytes, offsets: np.ndarray, length: int, anchor_length: int
) -> Segments:
    """Group the windows of each text into segments. ``offsets`` marks the text boundaries.

    A window's anchor is its minimizer: the substring of ``anchor_length`` bytes with the smallest
    hash. It depends only on the window's contents, so identical windows have identical anchors,
    and adjacent windows usually share one.
    """
    anchor_offsets = _anchor_offsets(data, length, anchor_length)
    boundaries = np.flatnonzero(anchor_offsets[1:] != anchor_offsets[:-1] - 1) + 1
    starts = np.union1d(boundaries, offsets[offsets < len(anchor_offsets)])
    text_ids = offsets.searchsorted(starts, "right") - 1
    ends = np.minimum(
        np.append(starts, len(anchor_offsets))[1:], offsets[text_ids + 1] - length + 1
    )
    valid = ends > starts
    starts = starts[valid]
    return Segments(
        text_ids[valid], starts, ends[valid] - starts, starts + anchor_offsets[starts]
    )


def _anchor_offsets(data: bytes, length: int, anchor_length: int) -> np.ndarray:
    """Return the anchor's offset within each window, choosing the leftmost on ties."""
    offsets = np.empty(max(len(data) - length + 1, 0), np.min_scalar_type(-length))
    n_candidates = length - anchor_length + 1
    # Hash each candidate on at most its first eight bytes.
    prefixes = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    mask = np.uint64(256 ** min(anchor_length, 8) - 1)
    indices = np.arange(_TILE_SIZE + n_candidates, dtype=np.uint64)
    for start in range(0, len(offsets), _TILE_SIZE):
        count = min(_TILE_SIZE, len(offsets) - start)
        hashes = (
            prefixes[start : start + count + n_candidates - 1] & mask
        ) * _HASH_MULTIPLIER
        minima = hashes & ~_LOW_32_BITS_MASK | indices[: len(hashes)]
        span = 1
        while span < n_candidates:
            step = min(span, n_candidates - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        offsets[start : start + count] = (minima & _LOW_32_BITS_MASK) - indices[:count]
    return offsets


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each rank, return the nearest lower rank with a smaller position, and their LCP length.

    Uses vectorized pointer jumping, stopping early for ranks whose common prefix becomes empty.
    """
    nearest = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    ranks = np.arange(len(positions))
    while ranks.size:
        ranks = ranks[
            (match_lengths[ranks] > 0) & (positions[nearest[ranks]] > positions[ranks])
        ]
        skipped = nearest[ranks]
        match_lengths[ranks] = np.minimum(match_lengths[ranks], match_lengths[skipped])
        nearest[ranks] = nearest[skipped]
    return nearest, match_lengths
