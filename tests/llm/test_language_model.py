import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    lower_ascii,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickerloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tickerloom.llm.log_bilinear import LogBilinear


def tokenize_text(text):
    return [word.encode() for word in split_words(lower_ascii(text))] + [b""]


def softmax_score(model, counts, text):
    """Compute the log10 probability of a text using a full softmax at each token."""
    lexicon, network = model.lexicon, model.network
    ranks = {token: rank for rank, token in enumerate(lexicon.tokens.to_pylist())}
    contexts, targets, positions = np.split(
        network.parameters, [len(network.context_shares), -2]
    )

    def get_token_id(token, vocab_size):
        token_rank = ranks.get(token, vocab_size)
        return (
            token_rank
            if token_rank < vocab_size
            else vocab_size + int.from_bytes(token[-2:]) % 251
        )

    smoothed_counts = Counter(range(lexicon.target_words, len(targets)))
    for token, count in counts.items():
        smoothed_counts[get_token_id(token, lexicon.target_words)] += count + 1
    log_prob, prev2_id, prev1_id = 0.0, 0, 0
    for token in tokenize_text(text):
        predicted = (
            contexts[prev2_id] * positions[0] + contexts[prev1_id] * positions[1]
        )
        weights = network.unigram * np.exp(targets @ predicted + targets[:, 0])
        target_id = get_token_id(token, lexicon.target_words)
        log_prob += math.log10(
            weights[target_id]
            / weights.sum()
            * (counts[token] + 1)
            / smoothed_counts[target_id]
        )
        prev2_id = prev1_id
        prev1_id = get_token_id(token, lexicon.context_words)
    return log_prob


@pytest.mark.parametrize("head_words", [0, 300, 100_000])
def test_scores_match_brute_force_for_any_head_vocabulary_size(spark, head_words):
    train_rows = [(n, generate_text(n, 300)) for n in range(30)] + [
        *EDGE_CASE_ROWS,
        (50, "x" * 99 + " THE The é"),
    ]
    rows = [
        *train_rows,
        (60, generate_text(60, 200)),
        (61, "never seen before " + "x" * 99),
    ]
    config = TrainingConfig(
        target_words=50, context_words=20, head_words=head_words, stages=2
    )
    model = train_language_model(documents(spark, train_rows), config)
    counts = Counter(token for _, text in train_rows for token in tokenize_text(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    def build_expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokenize_text(text)]
        unigram = sum(
            math.log10((n + 1) / (counts.total() + len(counts) + 1))
            for n in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram,
            softmax_score(model, counts, text),
        )

    actual = normalize_rows(
        score_documents(with_conflicting_columns(documents(spark, rows)), model)
    )
    expected = normalize_rows(build_expected_row(*row) for row in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-10
    )
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], rel=1e-5
    )


def test_probabilities_sum_to_one_in_every_context():
    rng = np.random.default_rng(0)
    network = LogBilinear.untrained(
        rng.dirichlet(np.ones(5000)), np.full(3, 1 / 3), 8, seed=0
    )
    trigrams = np.column_stack(
        [rng.integers(0, 3, (9000, 2)), rng.integers(0, 40, 9000)]
    )
    network, n_examples = network.trained(iter([trigrams]), 0.02, seed=0)
    all_trigrams = np.indices((3, 3, 5000)).reshape(3, -1).T
    probs = np.exp(network.log_probabilities(all_trigrams, network.log_normalisers()))
    assert n_examples == 9000 and probs.reshape(9, -1).sum(axis=1) == pytest.approx(
        1, rel=1e-5
    )


def test_learns_word_order_despite_skewed_token_frequencies(spark):
    def generate_word_sequence(seed):
        start = random.Random(seed).randrange(60)
        return [f"w{(start + step) % 60}" for step in range(200)]

    rows = [(n, " ".join(generate_word_sequence(n))) for n in range(1500)] + [
        (-1, "spam " * 600_000)
    ]
    model = train_language_model(documents(spark, rows))
    eval_df = documents(
        spark,
        [
            (1, " ".join(generate_word_sequence(-5))),
            (2, " ".join(generate_word_sequence(-5)[::-1])),
        ],
    )
    forward_row, reversed_row = (
        score_documents(eval_df, model).orderBy("doc_id").collect()
    )
    assert forward_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert forward_row.score > forward_row.unigram_score / 2 > reversed_row.score


def test_handles_empty_inputs(spark):
    model = train_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    row = score_documents(documents(spark, [(1, "new words")]), model).first()
    assert row[:4] == (1, 3, 0, 0.0) and -20 < row.score < 0
