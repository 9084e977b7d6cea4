"""Test that a save/load round trip preserves model predictions. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, documents, normalize_rows, generate_text
from tickerloom.llm import model_files
from tickerloom.llm.additive_model import BoostingConfig, fit_additive_model
from tickerloom.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_language_model,
)
from tickerloom.llm.quality_classifier import FEATURES
from tickerloom.llm.url_filter import ALLOW, BLOCK, MinedRule

RULES = [
    MinedRule(BLOCK, ("host:z", "path:é"), 1.0, 0.1),
    MinedRule(ALLOW, ("host:a",), 0.9, 0.5),
]
RULE_WITH_SUBSTITUTES = MinedRule(
    BLOCK, ("host:b", "path:c"), 1.0, 0.2, ((), ("path:d", "path:e"))
)


@pytest.mark.parametrize("n_examples", [0, 500])
def test_quality_model_round_trip(spark, tmp_path, n_examples):
    features = np.random.default_rng(0).normal(size=(1000, len(FEATURES)))
    features[:, 2] = 1
    labels = 1.0 * (features[:, 1] * features[:, 3] > features[:, 0])
    model = fit_additive_model(
        features[:n_examples], labels[:n_examples], BoostingConfig(5, 2, 5)
    )
    path = str(tmp_path / "model")
    incompatible_path = str(tmp_path / "foreign")
    model_files.save_quality_model(spark, model, path)
    loaded = model_files.load_quality_model(spark, path)
    assert np.array_equal(loaded.predict(features), model.predict(features))

    with pytest.raises(AnalysisException, match="already exists"):
        model_files.save_quality_model(spark, model, path)
    saved_df = spark.read.parquet(path)
    unknown_feature_df = saved_df.withColumns(
        {"place": lit(99), "features": lit(["n_emojis"])}
    )
    saved_df.union(unknown_feature_df).write.parquet(incompatible_path)
    with pytest.raises(ValueError, match="n_emojis"):
        model_files.load_quality_model(spark, incompatible_path)


@pytest.mark.parametrize("rules", [[], RULES, [RULE_WITH_SUBSTITUTES, *RULES]])
def test_url_rules_round_trip(spark, tmp_path, rules):
    model_files.save_url_rules(spark, rules, str(tmp_path / "rules"))
    assert model_files.load_url_rules(spark, str(tmp_path / "rules")) == rules


@pytest.mark.parametrize("n_docs", [0, 20])
def test_language_model_round_trip(spark, tmp_path, n_docs):
    train_df = documents(spark, [(n, generate_text(n, 200)) for n in range(n_docs)])
    model = train_language_model(
        train_df, TrainingConfig(context_words=20, head_words=300, stages=1)
    )
    model_files.save_language_model(spark, model, str(tmp_path / "model"))
    loaded = model_files.load_language_model(spark, str(tmp_path / "model"))
    assert loaded.rare_words.isEmpty() == (n_docs == 0)

    def collect_scores(language_model):
        scored_df = score_documents(
            documents(spark, [(50, generate_text(50, 300)), *EDGE_CASE_ROWS]),
            language_model,
        )
        rounded_columns = {
            name: F.round(name, 8) for name in ("unigram_score", "score")
        }
        return normalize_rows(scored_df.withColumns(rounded_columns))

    assert collect_scores(loaded) == collect_scores(model)
