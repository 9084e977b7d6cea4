"""A log-bilinear trigram language model trained with noise-contrastive estimation (NCE).

Based on Mnih and Teh, "A fast and simple algorithm for training neural probabilistic language
models" (2012). The predicted embedding is the position-weighted sum of the two context embeddings.
A token's score is the dot product of its embedding with the predicted embedding, plus a bias.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

# Mini-batch size, examples per group, and number of noise samples shared within each group.
_STEP, _GROUP, _NOISE = 1024, 64, 16
# Tokens expected more often than this per batch get a lower learning rate to avoid overshooting.
_STEADY_COUNT = 8
_BLOCK = 2048


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model over trigrams, given as rows of two context IDs and a target ID."""

    # Unigram distribution of the targets, used as the noise distribution and the bias baseline.
    unigram: np.ndarray
    context_shares: np.ndarray
    # Context embeddings, target embeddings (bias in column 0), then two rows of position weights.
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls,
        unigram: np.ndarray,
        context_shares: np.ndarray,
        embedding_dim: int,
        seed: int,
    ) -> "LogBilinear":
        """Initialize a model that predicts the unigram distribution for every context."""
        n_rows = len(context_shares) + len(unigram) + 2
        model = cls(
            unigram, context_shares, np.zeros((n_rows, embedding_dim), np.float32)
        )
        contexts, _, position_weights = model._tables()
        contexts[:] = np.random.default_rng(seed).normal(0, 0.1, contexts.shape)
        position_weights[:, 1:] = 1
        return model

    def trained(
        self, blocks: Iterator[np.ndarray], learning_rate: float, seed: int
    ) -> tuple["LogBilinear", int]:
        """Train a copy for one pass over ``blocks`` and return it with the trigram count."""
        # An unpickled array has its own dtype object, which makes np.add.at much slower.
        model = replace(self, parameters=self.parameters.copy().view(np.float32))
        n_seen = 0
        frequencies = np.concatenate([2 * self.context_shares, self.unigram, [1, 1]])
        rates = (learning_rate / (1 + frequencies * _STEP / _STEADY_COUNT)).astype(
            np.float32
        )
        for trigrams in blocks:
            rng = np.random.default_rng([seed, int(trigrams.sum())])
            # Pad an incomplete final batch by repeating examples.
            n_steps = math.ceil(len(trigrams) / _STEP)
            batch_indices = np.resize(rng.permutation(len(trigrams)), (n_steps, _STEP))
            noise = rng.choice(
                len(self.unigram),
                (len(batch_indices), _STEP // _GROUP, _NOISE),
                p=self.unigram,
            )
            for batch, batch_noise in zip(trigrams.take(batch_indices, axis=0), noise):
                model._step(batch, batch_noise, rates)
            n_seen += len(trigrams)
        return model, n_seen

    def log_normalisers(self) -> np.ndarray:
        """Compute the log-sum-exp of all target scores for every pair of context tokens.

        A score is the sum of one term per context token, so summing over targets for all pairs
        reduces to a matrix multiplication, computed here in blocks of targets.
        """
        contexts, targets, position_weights = self._tables()
        log_sums = np.full((len(contexts), len(contexts)), -np.inf, np.float32)
        biases = (np.log(self.unigram) + targets[:, 0]).astype(np.float32)
        for start in range(0, len(targets), _BLOCK):
            block = slice(start, start + _BLOCK)
            terms = (contexts * position_weights[:, None]) @ targets[block].T + biases[
                block
            ] / 2
            maxima = terms.max(axis=2, keepdims=True)
            exp_far, exp_near = np.exp(terms - maxima)
            log_sums = np.logaddexp(
                log_sums, np.log(exp_far @ exp_near.T) + maxima[0] + maxima[1].T
            )
        return log_sums

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each target given its context."""
        contexts, targets, position_weights = self._tables()
        far_terms, near_terms = contexts * position_weights[:, None]
        near_terms[:, 0] = 1
        far, near, target = trigrams.T
        scores = np.log(self.unigram)[target] - log_normalisers[far, near]
        for start in range(0, len(trigrams), _BLOCK):
            block = slice(start, start + _BLOCK)
            predicted = far_terms.take(far[block], axis=0) + near_terms.take(
                near[block], axis=0
            )
            scores[block] += np.einsum(
                "ij,ij->i", predicted, targets.take(target[block], axis=0)
            )
        return scores

    def _tables(self) -> list[np.ndarray]:
        return np.split(self.parameters, [len(self.context_shares), -2])

    def _step(self, trigrams: np.ndarray, noise: np.ndarray, rates: np.ndarray) -> None:
        """Take one gradient ascent step on the NCE log-likelihood."""
        params = self.parameters
        target_offset = len(self.context_shares)
        rows = [*trigrams.T[:2], trigrams[:, 2] + target_offset, noise + target_offset]
        far, near, positives, negatives = (
            params.take(indices, axis=0) for indices in rows
        )
        predicted = far * params[-2] + near * params[-1]
        predicted[:, 0] = 1
        grouped = predicted.reshape(len(noise), _GROUP, -1)

        # Biases are relative to the noise, so the odds of a true target are exp(score) / _NOISE.
        pos_grad = (
            _NOISE
            / (_NOISE + np.exp(np.einsum("ij,ij->i", predicted, positives)))[:, None]
        )
        neg_grad = _NOISE / (_NOISE + np.exp(grouped @ negatives.mT)) - 1
        error = pos_grad * positives + (neg_grad @ negatives).reshape(positives.shape)
        error[:, 0] = 0

        grads = [
            error * params[-2],
            error * params[-1],
            pos_grad * predicted,
            neg_grad.mT @ grouped,
        ]
        params[-2] += rates[-2] * np.einsum("ij,ij->j", error, far)
        params[-1] += rates[-1] * np.einsum("ij,ij->j", error, near)
        embedding_dim = params.shape[1]
        for indices, grad in zip(rows, grads):
            flat_indices = indices[..., None] * embedding_dim + np.arange(embedding_dim)
            np.add.at(
                params.ravel(),
                flat_indices.ravel(),
                (rates[indices, None] * grad).ravel(),
            )
