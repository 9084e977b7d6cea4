"""Save and load trained models so they can be trained once and reused across corpora.

Models are written as plain Parquet to a new directory on any file system Spark supports. They can
be inspected with SQL, and loading executes no stored code. A loaded model gives identical results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Row, SparkSession

from tickerloom.llm.additive_model import AdditiveModel, Term
from tickerloom.llm.language_model import LanguageModel, Lexicon
from tickerloom.llm.log_bilinear import LogBilinear
from tickerloom.llm.quality_classifier import FEATURES
from tickerloom.llm.url_filter import MinedRule

_FEATURE_NAMES = [f"{count}/{per}" if per else count for count, per in FEATURES]


def save_quality_model(spark: SparkSession, model: AdditiveModel, path: str) -> None:
    """Write one row per lookup table, with its feature names, bin edges and per-cell log-odds.

    The first row has no features and holds the intercept.
    """

    def term_to_row(term: Term) -> tuple:
        names = [_FEATURE_NAMES[feature] for feature in term.features]
        return (
            names,
            [edges.tolist() for edges in term.edges],
            term.table.ravel().tolist(),
        )

    schema = (
        "features array<string>, edges array<array<double>>, log_odds array<double>"
    )
    _save_in_order(
        spark,
        [([], [], [model.intercept]), *map(term_to_row, model.terms)],
        schema,
        path,
    )


def load_quality_model(spark: SparkSession, path: str) -> AdditiveModel:
    """Load a quality model, matching features by name. Unknown features raise ``ValueError``."""

    def row_to_term(row: Row) -> Term:
        if unknown := set(row.features) - set(_FEATURE_NAMES):
            raise ValueError(
                f"the model in {path} uses the unknown features {sorted(unknown)}"
            )
        table = np.reshape(row.log_odds, [len(edges) + 1 for edges in row.edges])
        features = tuple(map(_FEATURE_NAMES.index, row.features))
        return Term(features, [np.array(edges) for edges in row.edges], table)

    intercept_row, *term_rows = _load_in_order(spark, path)
    return AdditiveModel(
        intercept_row.log_odds[0], [row_to_term(row) for row in term_rows]
    )


def save_url_rules(spark: SparkSession, rules: Sequence[MinedRule], path: str) -> None:
    """Write one row per rule. If several rules match, the lowest ``place`` takes precedence."""
    schema = (
        "verdict string, tokens array<string>, confidence double, support double, "
        "stand_ins array<array<string>>"
    )
    _save_in_order(spark, rules, schema, path)


def load_url_rules(spark: SparkSession, path: str) -> list[MinedRule]:
    """Load mined URL rules. ``stand_ins`` defaults to empty if the column is missing."""

    def row_to_rule(row: Row) -> MinedRule:
        substitutes = tuple(map(tuple, row.asDict().get("stand_ins", ())))
        return MinedRule(
            row.verdict, tuple(row.tokens), row.confidence, row.support, substitutes
        )

    return [row_to_rule(row) for row in _load_in_order(spark, path)]


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the ``rare_words`` (kept distributed), ``lexicon`` and ``network`` tables.

    ``network`` is written last so that a partially saved model cannot be loaded.
    """
    lexicon, network = model.lexicon, model.network
    model.rare_words.write.parquet(f"{path}/rare_words")
    vocab = {
        "place": np.arange(len(lexicon.tokens)),
        "token": lexicon.tokens.cast("binary"),
        "count": lexicon.counts,
    }
    spark.createDataFrame(pa.table(vocab)).write.parquet(f"{path}/lexicon")
    state = {
        "n_tokens": model.n_tokens,
        "n_distinct": model.n_distinct,
        "target_words": lexicon.target_words,
        "context_words": lexicon.context_words,
        "target_masses": model.target_masses,
        "context_shares": network.context_shares,
        "parameters": list(network.parameters),
    }
    spark.createDataFrame(pa.Table.from_pylist([state])).write.parquet(
        f"{path}/network"
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a language model. Rare words are read lazily, so ``path`` must remain available."""
    state = spark.read.parquet(f"{path}/network").first()
    vocab = spark.read.parquet(f"{path}/lexicon").toArrow().sort_by("place")
    tokens = vocab["token"].cast("large_binary").combine_chunks()
    counts = vocab["count"].to_numpy()
    masses = np.array(state.target_masses)
    parameters = np.array(state.parameters, np.float32)
    return LanguageModel(
        Lexicon(tokens, counts, state.target_words, state.context_words),
        spark.read.parquet(f"{path}/rare_words"),
        state.n_tokens,
        state.n_distinct,
        masses,
        LogBilinear(masses / masses.sum(), np.array(state.context_shares), parameters),
    )


def _save_in_order(
    spark: SparkSession, rows: Sequence[tuple], schema: str, path: str
) -> None:
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    spark.createDataFrame(indexed_rows, f"place int, {schema}").repartition(
        1
    ).write.parquet(path)


def _load_in_order(spark: SparkSession, path: str) -> list[Row]:
    return spark.read.parquet(path).orderBy("place").drop("place").collect()
