"""Run the corpus operators with production settings, given a Spark session and a data directory.

The directory holds ``documents``, ``benchmark``, ``labels`` and ``pages`` as ``<table>.parquet``.
Each query returns one row per document or page, with hashes instead of text to ease comparing runs.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from tickerloom.llm import mixing
from tickerloom.llm.decontamination import benchmark_overlap
from tickerloom.llm.frames import bytes_of
from tickerloom.llm.language_model import score_documents, train_language_model
from tickerloom.llm.quality_classifier import classify_quality
from tickerloom.llm.quality_rules import evaluate_quality_rules
from tickerloom.llm.sharding import assign_shards
from tickerloom.llm.simhash import near_duplicate_groups
from tickerloom.llm.substring_dedup import remove_duplicate_substrings
from tickerloom.llm.token_store import read_token_store, write_token_store
from tickerloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    apply_listed_rules,
    classify_urls,
    mine_url_rules,
)
from tickerloom.sources.folder import DataFolder
from tickerloom.sources.scratch import create_scratch_dir
from tickerloom.specs import get_spec_file

URL_LIST = (
    ListedRule(ALLOW, "com"),
    ListedRule(BLOCK, "example.com", "/en/"),
    ListedRule(ALLOW, "www.example.com", "/en/"),
    ListedRule(BLOCK, "net", "/es/"),
    ListedRule(BLOCK, "net", "/fr/"),
)
QUALITY_THRESHOLD = 0.7
SHARDS = 8

# Mean weights of 3, 1 and 2. The mix starts nearly uniform and shifts to the preferred sources.
SCHEDULE_CYCLE = ((2.5, 3.5), (1.5, 0.5), (2.0, 2.0))
MIX_BUDGET = mixing.Budget(scale=1.5, max_epochs=2)

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(DataFolder(spark, sf_dir).path(table))


def load_query_sql(query: Callable) -> str:
    """Load the equivalent DuckDB SQL for a query that has a file in ``sql/``."""
    return get_spec_file(query).read_text("utf-8")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and a hash of the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, table) for table in ("documents", "benchmark")
    )
    return benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's main text counts and whether it passes the quality rules."""
    basic_rules = lit(["too_short", "repeated_words"])
    return evaluate_quality_rules(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", basic_rules).alias("base_failed"),
        "kept",
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on six of seven folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _is_held_out(folds=7)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page, using pages matched by ``URL_LIST`` as labels for the rest."""
    pages = read_table(spark, sf_dir, "pages")
    mined_rules = mine_url_rules(apply_listed_rules(pages, URL_LIST))
    return classify_urls(pages, URL_LIST, mined_rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        array_join("mined_rule.tokens", " ").alias("mined_rule"),
        "mined_rule.confidence",
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 3 of 4 folds."""
    docs, labels = (
        read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    held_out = _is_held_out(folds=4)
    return classify_quality(docs, labels.filter(~held_out)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def shard_assignments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shard row counts differ by at most one.

    With bounded loads, an ID alone does not determine its shard, so ``grown_shard`` is always null.
    """
    digests = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(bytes_of()).cast("long") + 1).alias("size"),
        crc32(bytes_of()).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    assignments = assign_shards(digests, SHARDS, tie_breaker="text_crc32")
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first rank in the training stream."""
    docs = read_table(spark, sf_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.assign_schedules_round_robin(docs, SCHEDULE_CYCLE), MIX_BUDGET
    )
    first_epoch_df = mixing.training_order(plan).filter(col("epoch") == 0)
    unsampled_df = plan.filter(size("positions") == 0)
    return first_epoch_df.unionByName(unsampled_df, allowMissingColumns=True).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size("positions")).alias("taken"),
        "source",
        col("rank_no").alias("first_rank"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum ID in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def stored_tokens(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip the documents through a scratch token store and return their token checksums."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = read_table(spark, sf_dir, "documents")
    store_path = f"{create_scratch_dir(spark, 'tokens')}/store"
    write_token_store(docs, store_path, tokenizer_file, END_ID, by_word=True)
    return read_token_store(spark, store_path).select(
        "doc_id",
        "start",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document after removing all copies of duplicate substrings of 200+ bytes."""
    deduped_df = remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents"), min_length=200, keep_first=False
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _is_held_out(folds: int) -> Column:
    """Flag the holdout fold, which is scored but not trained on. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
