"""Tests for the rule-based quality filter and the quality classifier."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tickerloom.llm.additive_model import BoostingConfig, fit_additive_model
from tickerloom.llm.quality_classifier import classify_quality
from tickerloom.llm.quality_rules import Rule, drop_low_quality, evaluate_quality_rules
from tickerloom.llm.queries import read_table

# Synthetic texts, each deliberately corrupted to violate exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 9),
    "repeated_words": f"{generate_text(2, 60)} {generate_text(3, 10)} {generate_text(3, 10)}",
    "word_length": " ".join(
        f"{word}wordwordword" for word in generate_text(4, 30).split()
    ),
    "symbols": generate_text(5, 40).replace(" the", " ###the"),
    "capitals": generate_text(6, 60).upper(),
    "few_stop_words": " ".join(
        word for word in generate_text(7, 90).split() if len(word) > 3
    ),
    "repeated_lines": "\n".join([generate_text(8, 200), *["buy now"] * 5]),
    "bullet_lines": "\n".join(f"- {generate_text(n, 8)}" for n in range(12)),
    "ellipsis_lines": "\n".join(f"{generate_text(n, 8)}... " for n in range(12)),
}


def test_text_statistics_match_brute_force(spark):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("aab#é  \n\n\t", k=3 * n))) for n in range(120)]
    rows += [
        *EDGE_CASE_ROWS,
        (500, f"{generate_text(1, 150_000)}\n{generate_text(1, 50)}"),
        (501, "spam " * 50_000),
    ]

    def compute_expected_stats(doc_id, text):
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        ngram_counts = Counter(ngrams)
        repeated_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        n_dup_lines = len(lines) - len(set(lines))
        return (
            doc_id,
            len(words),
            len("".join(words)),
            n_symbols,
            n_dup_lines,
            len(repeated_positions),
        )

    result_df = evaluate_quality_rules(documents(spark, rows)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert normalize_rows(result_df) == normalize_rows(
        compute_expected_stats(*row) for row in rows
    )


def test_each_rule_flags_its_violation_and_passes_clean_text(spark):
    clean_rows = [
        (100, generate_text(1, 10)),
        (None, generate_text(2, 500)),
        (101, generate_text(3, 80)),
        (101, generate_text(3, 80)),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*enumerate(LOW_QUALITY_TEXTS.values()), *clean_rows, (99, None)]
        )
    )
    violations = dict(
        evaluate_quality_rules(docs).select("doc_id", "broken_rules").collect()
    )
    assert [violations[n] for n in range(len(LOW_QUALITY_TEXTS))] == [
        [name] for name in LOW_QUALITY_TEXTS
    ]
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert normalize_rows(filtered_df.select("doc_id", "text")) == normalize_rows(
        clean_rows
    )


def test_threshold_is_inclusive(spark):
    docs = documents(spark, [(1, "# b c d e"), (2, "## b c d e")])
    assert (
        drop_low_quality(
            docs, [Rule("symbols", "n_symbols", "n_words", high=0.2)]
        ).count()
        == 1
    )
    assert drop_low_quality(docs, []).count() == 2
    assert evaluate_quality_rules(docs.limit(0)).count() == 0


def test_rules_run_without_python_udfs_or_shuffles(spark, market_dir):
    plan = get_physical_plan(
        evaluate_quality_rules(read_table(spark, market_dir, "documents"))
    )
    assert "Exchange" not in plan and "Python" not in plan and plan.count("split(") == 1


def test_learning_xor_requires_interaction_term():
    features = np.random.default_rng(0).normal(size=(4000, 4))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def fit_and_evaluate(n_pairs):
        model = fit_additive_model(
            features[:3000], labels[:3000] * 1.0, BoostingConfig(30, n_pairs)
        )
        return model, np.mean((model.predict(features[3000:]) > 0.5) == labels[3000:])

    model, accuracy = fit_and_evaluate(n_pairs=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(n_pairs=0)[1] < 0.6


def test_classifier_trains_on_bounded_sample_and_scores_edge_cases(spark):
    rows = [
        (n, generate_text(n, 40) if n % 3 else generate_text(n, 40).upper())
        for n in range(400)
    ]
    label_rows = [(n, int(n % 3 > 0)) for n in range(300)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (4, 7),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, *EDGE_CASE_ROWS, (999, generate_text(1, 100_000))])
    )
    labels = frame(spark, label_rows, "doc_id long, quality int")
    scores = classify_quality(docs, labels, max_examples=150).collect()
    assert len(scores) == docs.count() and all(0 <= score <= 1 for _, score in scores)
    assert all((dict(scores)[n] > 0.7) == (n % 3 > 0) for n in range(300, 400))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_scores_default_to_half_without_labels(spark, rows):
    scores = classify_quality(
        documents(spark, rows), frame(spark, [], "doc_id long, quality int")
    )
    assert [row.score for row in scores.collect()] == [0.5] * len(rows)
