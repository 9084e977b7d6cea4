"""Tests for the LLM queries against the sample tables."""

import hashlib
import os
import zlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_same_rows
from tests.llm.corpus import normalize_rows, split_words
from tests.llm.test_simhash import brute_force_components, simhash
from tests.llm.test_substring_dedup import brute_force_dedup
from tickerloom.llm import queries
from tickerloom.llm.__main__ import main


@pytest.fixture(scope="module")
def docs(market_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{market_dir}/documents.parquet").sort_values("doc_id")


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.rule_verdicts]
)
def test_query_matches_reference_sql(spark, market_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{market_dir}/{table}.parquet").create_view(table)
        assert_same_rows(
            query(spark, market_dir),
            pa.table(connection.sql(queries.load_query_sql(query))),
        )


def test_language_model_beats_unigram_baseline_on_held_out_text(
    spark, market_dir, docs
):
    scores = (
        queries.language_model_scores(spark, market_dir)
        .toPandas()
        .sort_values("doc_id")
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in docs.doc_id
    ]
    assert set(scores.train_tokens) == {scores.n_tokens[~scores.held_out].sum()}
    held_out_totals = scores[scores.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


def test_classifier_has_high_per_class_recall_on_held_out_labels(
    spark, large_market_dir
):
    scores = (
        queries.quality_scores(spark, large_market_dir).where("held_out").toPandas()
    )
    labelled_df = scores.merge(pd.read_parquet(f"{large_market_dir}/labels.parquet"))
    assert (labelled_df.predicted == labelled_df.quality).groupby(
        labelled_df.quality
    ).mean().min() > 0.95


def test_mined_rules_apply_only_to_unlisted_pages(spark, market_dir, tmp_path):
    main(["url_verdicts", market_dir, str(tmp_path / "verdicts")])
    verdicts = pd.read_parquet(tmp_path / "verdicts")
    assert len(verdicts) == len(pd.read_parquet(f"{market_dir}/pages.parquet"))
    mined_matches = verdicts[verdicts.mined_rule.notna()]
    assert mined_matches.rule.isna().all() and set(mined_matches.verdict) == {
        "allow",
        "block",
    }


def test_shards_have_balanced_document_counts(spark, market_dir, docs):
    shards = (
        queries.shard_assignments(spark, market_dir).toPandas().sort_values("doc_id")
    )
    assert shards["size"].tolist() == [len(text.encode()) + 1 for text in docs.text]
    assert shards.text_crc32.tolist() == [
        zlib.crc32(text.encode()) for text in docs.text
    ]
    assert sorted(zip(shards.slot, shards.shard)) == [
        divmod(n, 8) for n in range(len(docs))
    ]


def test_each_source_is_within_half_a_document_of_its_target(spark, market_dir, docs):
    mix = queries.source_mix(spark, market_dir).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [len(split_words(text)) for text in docs.text]
    assert (mix.taken <= 2 * mix["size"]).all()
    source_stats = mix.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_simhash_groups_match_brute_force(spark, market_dir, docs):
    fingerprints = [simhash(text) for text in docs.text]
    ids = docs.doc_id.tolist()
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        brute_force_components(fingerprints, ids),
    )
    assert normalize_rows(queries.simhash_groups(spark, market_dir)) == normalize_rows(
        expected
    )


def test_stored_tokens_match_tokenizer_output(spark, market_dir, docs):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encodings = tokenizer.encode_batch(docs.text.tolist(), add_special_tokens=False)
    token_arrays = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = [0, *np.cumsum([len(ids) for ids in token_arrays]).tolist()]
    expected = zip(
        docs.doc_id.tolist(),
        offsets,
        map(len, token_arrays),
        map(zlib.crc32, token_arrays),
    )
    assert normalize_rows(queries.stored_tokens(spark, market_dir)) == normalize_rows(
        expected
    )


def test_repeated_passages_match_brute_force(spark, market_dir, docs):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped_bytes),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, size, spans, deduped_bytes in brute_force_dedup(
            zip(docs.doc_id, docs.text), 200, False
        )
    ]
    assert normalize_rows(
        queries.repeated_passages(spark, market_dir)
    ) == normalize_rows(expected)
