"""A word-level generalised suffix automaton over benchmark items.

Based on Blumer et al., "Complete inverted files for efficient text retrieval and analysis" (1987).
It accepts every contiguous word sequence in any item, using at most two states per word.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from tickerloom.llm.batches import WordBatch, offsets_to_run_ids

_ROOT = 0


class Match(NamedTuple):
    """A matching window of ``size`` words ending at ``end`` (exclusive).

    ``matched`` is the length in words of the longest single-item match ending at that position.
    """

    end: int
    size: int
    matched: int
    item_ids: set[str]


class SuffixAutomaton:
    """Matches any ``window`` consecutive words of an item, or the entire item if it is shorter."""

    def __init__(self, item_ids: Sequence[str], words: WordBatch, window: int):
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        items = [tokens[start:end].tolist() for start, end in pairwise(words.bounds)]
        self.window = window
        self.vocabulary = encoded.dictionary
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            state = _ROOT
            for token in item:
                state = self._extend(state, token)
        self._label_states(item_ids, items)

        item_idx = offsets_to_run_ids(words.bounds)
        self.pairs = pc.unique(self._pair_keys(tokens)[item_idx[1:] == item_idx[:-1]])
        # Shortest window length containing each token. Out-of-vocabulary words use the last entry.
        self.shortest = np.full(len(self.vocabulary) + 1, window + 1)
        np.minimum.at(
            self.shortest, tokens, np.minimum(np.diff(words.bounds), window)[item_idx]
        )

    def to_bytes(self) -> bytes:
        """Serialize only the tables, since the class may not be importable on executors."""
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> "SuffixAutomaton":
        automaton = cls.__new__(cls)
        vars(automaton).update(pickle.loads(data))
        return automaton

    def matches(self, words: WordBatch) -> Iterator[Match]:
        """Stream texts through the automaton, tracking the longest match that ends at each word."""
        tokens = pc.index_in(words.values, self.vocabulary).fill_null(-1).to_numpy()
        for start, stop in self._live_stretches(tokens.astype(np.int64), words.bounds):
            state, match_len = _ROOT, 0
            for end, token in enumerate(tokens[start:stop].tolist(), start + 1):
                while token not in self.moves[state]:
                    state = self.link[state]
                    match_len = self.length[state]
                state = self.moves[state][token]
                match_len = match_len + 1
                if match_len >= self.window:
                    item_ids = self.window_items[self.window_state[state]]
                    yield Match(end, self.window, match_len, item_ids)
                suffix = self.short_state[state]
                while suffix != _ROOT:
                    if self.length[suffix] <= match_len:
                        yield Match(
                            end,
                            self.length[suffix],
                            match_len,
                            self.short_items[suffix],
                        )
                    suffix = self.short_state[self.link[suffix]]

    def _live_stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the candidate token spans that are long enough to contain a window.

        A match cannot cross a bigram that appears in no item, so the stream is split at those
        bigrams. Nearly all resulting spans are too short to match and can be skipped.
        """
        both_in_vocab = np.flatnonzero((tokens[1:] >= 0) & (tokens[:-1] >= 0))
        is_known_bigram = np.asarray(
            pc.is_in(self._pair_keys(tokens)[both_in_vocab], self.pairs)
        )
        continues_span = np.zeros(len(tokens) + 1, bool)
        continues_span[both_in_vocab[is_known_bigram] + 1] = True
        continues_span[bounds] = False
        span_bounds = np.flatnonzero(~continues_span)
        min_lengths = np.minimum.reduceat(self.shortest[tokens], span_bounds[:-1])
        candidates = np.flatnonzero(np.diff(span_bounds) >= min_lengths)
        return zip(
            span_bounds[candidates].tolist(), span_bounds[candidates + 1].tolist()
        )

    def _pair_keys(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * len(self.vocabulary) + tokens[1:]

    def _extend(self, last: int, token: int) -> int:
        """Append ``token`` to the item prefix ending in state ``last`` and return the end state."""
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state(self.length[last] + 1, {}, _ROOT)
        while last >= 0 and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last >= 0:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Find or clone the state whose longest string is that of ``state`` plus ``token``."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            self.length[state] + 1, dict(self.moves[target]), self.link[target]
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, length: int, transitions: dict[int, int], suffix_link: int
    ) -> int:
        self.length.append(length)
        self.moves.append(transitions)
        self.link.append(suffix_link)
        return len(self.length) - 1

    def _label_states(self, item_ids: Sequence[str], items: list[list[int]]) -> None:
        """Map each state to the states of its trailing window and its longest short-item suffix."""
        states_by_length = sorted(
            range(1, len(self.length)), key=self.length.__getitem__
        )
        self.window_state = list(range(len(self.length)))
        for state in states_by_length:
            if self.length[self.link[state]] >= self.window:
                self.window_state[state] = self.window_state[self.link[state]]

        self.window_items, self.short_items = defaultdict(set), defaultdict(set)
        for item_id, item in zip(item_ids, items):
            state = _ROOT
            for prefix_len, token in enumerate(item, 1):
                state = self.moves[state][token]
                if prefix_len >= self.window:
                    self.window_items[self.window_state[state]].add(item_id)
            if 0 < len(item) < self.window:
                self.short_items[state].add(item_id)

        self.short_state = list(range(len(self.length)))
        for state in states_by_length:
            if state not in self.short_items:
                self.short_state[state] = self.short_state[self.link[state]]
