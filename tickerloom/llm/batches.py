"""Arrow batches inside a task: cutting them to size, and splitting their texts into words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Text is worked on in chunks of about this size, which bounds the temporary arrays.
CHUNK_BYTES = 2 << 20

_SPACE = ord(" ")


def _make_translation_table(separators: Iterable[int]) -> bytes:
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators))


# An alphabet maps each byte to its normal form, or to a space if it separates words.
NON_SPACE = _make_translation_table(b" \t\n\v\f\r")
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = _make_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
).lower()


class WordBatch(NamedTuple):
    """The words of several texts. Text ``i`` has those from ``bounds[i]`` to ``bounds[i + 1]``."""

    values: pa.LargeBinaryArray
    bounds: np.ndarray
    # Byte offsets of the words and of the texts, as if the texts stood one after another.
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def split_words(
    texts: pa.Array, alphabet: bytes, cut_before: np.ndarray | None = None
) -> WordBatch:
    """Split binary texts at separators, and at any further byte offsets in ``cut_before``."""
    data, offsets = flatten_binary_array(texts)
    normal = data.translate(alphabet)
    in_word = np.frombuffer(normal, np.uint8) != _SPACE
    continues = np.zeros(len(normal) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[offsets if cut_before is None else np.append(offsets, cut_before)] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    ends = np.flatnonzero(in_word & ~continues[1:]) + 1
    buffers = [
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(normal.translate(None, b" ")),
    ]
    values = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    return WordBatch(values, np.searchsorted(starts, offsets), starts, ends, offsets)


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The values of a binary array without nulls, joined, and the offsets that part them."""
    offsets = _value_offsets(values)
    size = int(offsets[-1] - offsets[0])
    data = (
        values.buffers()[2].slice(int(offsets[0]), size).to_pybytes() if size else b""
    )
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Runs of whole texts: as many as fit into ``size`` bytes, or one that is longer."""
    offsets = _value_offsets(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``key``: after ``rows`` rows, at the next change of key."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        keys = rest[key].to_numpy()
        while len(keys) > rows and keys[rows - 1] != keys[-1]:
            cut = int(np.searchsorted(keys, keys[rows - 1], "right"))
            yield rest[:cut]
            rest, keys = rest[cut:], keys[cut:]
    if rest:
        yield rest


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start if they are laid end to end, and where the last ends."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def offsets_to_run_ids(bounds: np.ndarray) -> np.ndarray:
    """For each element of runs that are laid end to end, the number of its run."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, joined."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def _value_offsets(values: pa.Array) -> np.ndarray:
    if not len(values):
        return np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    offsets = np.frombuffer(values.buffers()[1], width, values.offset + len(values) + 1)
    return offsets[values.offset :].astype(np.int64)
