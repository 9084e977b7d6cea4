"""Score document quality with an additive model trained on labelled documents.

Feature extraction and scoring are distributed. Only model fitting runs on the driver, using at
most ``max_examples`` labelled rows. A document's score depends only on its text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, avg, col

from tickerloom.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tickerloom.llm.frames import bounded_sample, text_of
from tickerloom.llm.text_counts import once, ratio, text_counts
from tickerloom.sources.scratch import materialize

MAX_EXAMPLES = 100_000

# Each feature is a (numerator, denominator) pair of counts. None means the raw count is used.
FEATURES = (
    ("n_words", None),
    ("word_chars", "n_words"),
    ("n_distinct_words", "n_words"),
    ("n_stop_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_symbols", "n_words"),
    ("n_sentence_marks", "n_words"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_words", "n_lines"),
    ("n_dup_lines", "n_lines"),
    ("n_closed_lines", "n_lines"),
)


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train on ``labels`` and return each row's ``doc_id`` and a ``score`` from 0 to 1."""
    features = materialize(text_features(docs))
    return score_quality(
        features, fit_quality_model(features, labels, max_examples, config)
    )


def text_features(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and an array of :data:`FEATURES`, all 0 for a text with no words."""
    counts = text_counts(
        text_of(), [name for feature in FEATURES for name in feature if name]
    )
    values = once(
        counts, lambda stats: array(*[ratio(stats, *feature) for feature in FEATURES])
    )
    return docs.select("doc_id", values.alias("features"))


def fit_quality_model(
    features: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model to the ``quality`` labels, ignoring nulls and values other than 0 or 1.

    Multiple labels for the same ``doc_id`` are averaged. With no labels, every score is 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1))
    targets = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    examples = bounded_sample(features.join(targets, "doc_id"), max_examples).toArrow()
    feature_matrix = _to_feature_matrix(examples["features"].combine_chunks())
    return fit_additive_model(feature_matrix, examples["quality"].to_numpy(), config)


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the predicted probability that the text is high quality."""

    @arrow_udf("double")
    def predict_scores(batch: pa.Array) -> pa.Array:
        return pa.array(model.predict(_to_feature_matrix(batch)))

    return features.select("doc_id", predict_scores("features").alias("score"))


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))
