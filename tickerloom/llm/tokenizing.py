"""Encode text as token ids using the ``tokenizers`` library."""

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tickerloom.llm.batches import (
    NON_SPACE,
    chunks,
    flatten_binary_array,
    lengths_to_offsets,
    split_words,
)

_REMEMBERED_WORDS = 1_500_000
_WORDS_PER_CALL = 500
_ID_BYTES = 4
# Sized so that each chunk's temporary arrays fit in the CPU cache and their memory is reused.
_SPLIT_CHUNK_SIZE = 128 << 10

# Concatenated token ids for a batch of words, and the end offset of each word.
_WordIds = tuple[np.ndarray, np.ndarray]


class TextEncoder:
    """Encodes each text as a whole, without special tokens, padding or truncation."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary array of texts into concatenated token ids and per-text offsets."""
        encoded = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
        return _concat_arrays(encoded), lengths_to_offsets(
            np.array([len(ids) for ids in encoded], int)
        )

    def _ids(self, text: bytes) -> list[int]:
        texts = [text.decode(errors="replace")]
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word, which makes encoding several times faster.

    The output matches :class:`TextEncoder` only if the tokenizer splits on and discards whitespace,
    and never merges a letter with a following period or comma.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        # Uncached words are encoded in batches, with a separator token that cannot occur in a word.
        self.tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._divider = self.tokenizer.token_to_id("\n")
        self._ends_word = _word_end_mask(self.tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if (
            len(self._words) > _REMEMBERED_WORDS
            or len(self._word_ids) > 8 * _REMEMBERED_WORDS
        ):
            self._forget()
        chunk_slices = list(chunks(texts, _SPLIT_CHUNK_SIZE))
        words, word_offsets = _dictionary_encode_words(
            texts[chunk] for chunk in chunk_slices
        )
        cache_indices = self._entries(words.dictionary)

        # View each word's ids as one binary value so they are copied in bulk.
        buffers = [None, pa.py_buffer(self._byte_bounds), pa.py_buffer(self._word_ids)]
        word_ids = pa.Array.from_buffers(
            pa.large_binary(), len(self._words), buffers
        ).take(cache_indices)
        ids = array("I")
        lengths = np.zeros(len(texts), np.int64)
        for chunk in chunk_slices:
            bounds = word_offsets[chunk.start : chunk.stop + 1]
            data, offsets = flatten_binary_array(
                word_ids.take(words.indices[bounds[0] : bounds[-1]])
            )
            ids.frombytes(data)
            lengths[chunk] = np.diff(offsets[bounds - bounds[0]]) // _ID_BYTES
        return np.asarray(ids), lengths_to_offsets(lengths)

    def _entries(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses."""
        # Build the hash table from the batch's words, which uses less memory than the full cache.
        positions = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)

        misses = np.flatnonzero(cache_indices < 0)
        new_words = distinct_words.take(misses)
        is_alpha = (
            word.decode(errors="replace").isalpha() for word in new_words.to_pylist()
        )
        fast_path = np.fromiter(is_alpha, bool, len(new_words)) & self._ends_word.any()
        for mask, encode in (fast_path, self._encode_plain), (
            ~fast_path,
            self._encode_divided,
        ):
            cache_indices[misses[mask]] = len(self._words) + np.arange(mask.sum())
            self._remember(new_words.filter(mask), encode)
        return cache_indices

    def _remember(
        self, new_words: pa.Array, encode: Callable[[list[bytes]], _WordIds]
    ) -> None:
        for start in range(0, len(new_words), _WORDS_PER_CALL):
            ids, ends = encode(new_words[start : start + _WORDS_PER_CALL].to_pylist())
            self._byte_bounds.frombytes(
                ((len(self._word_ids) + ends) * _ID_BYTES).tobytes()
            )
            self._word_ids.frombytes(ids.tobytes())
        self._words = pa.chunked_array([*self._words.chunks, new_words])

    def _encode_plain(self, words: list[bytes]) -> _WordIds:
        """Encode alphabetic words, splitting on end-of-word tokens (twice as fast as separators).

        Each word has at least one such token, so matching counts imply exactly one per word.
        Otherwise, fall back to separator tokens.
        """
        ids = np.array(self._ids(b" ".join(words)), np.uint32)
        ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (ids, ends) if len(ends) == len(words) else self._encode_divided(words)

    def _encode_divided(self, words: list[bytes]) -> _WordIds:
        ids = np.array(self._ids(b"\n".join(words) + b"\n"), np.uint32)
        is_separator = ids == self._divider
        return ids[~is_separator], np.flatnonzero(is_separator) - np.arange(len(words))

    def _forget(self) -> None:
        self._words = pa.chunked_array([], pa.large_binary())
        # Unlike NumPy arrays, these can grow in place.
        self._word_ids, self._byte_bounds = array("I"), array("q", [0])


def _word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask of end-of-word token ids, all false if the model has no end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix:
        mask[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return mask


def _dictionary_encode_words(
    text_chunks: Iterable[pa.Array],
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split the texts into words and return them dictionary-encoded, with per-text offsets."""
    values = [pa.array([], pa.large_binary())]
    counts = [np.zeros(0, np.int64)]
    for texts in text_chunks:
        words = split_words(
            texts, NON_SPACE, cut_before=_find_marks_after_letters(texts)
        )
        values.append(words.values)
        counts.append(np.diff(words.bounds))
    return pa.concat_arrays(values).dictionary_encode(), lengths_to_offsets(
        np.concatenate(counts)
    )


def _find_marks_after_letters(texts: pa.Array) -> np.ndarray:
    data = np.frombuffer(flatten_binary_array(texts)[0], np.uint8)
    positions = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return positions[
        (data[positions - 1] >= ord("a")) & (data[positions - 1] <= ord("z"))
    ]


def _concat_arrays(arrays: Iterable[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint32), *arrays])
