"""Score documents by their likelihood under a neural language model trained on the corpus.

Tokens are words with A-Z lowercased, plus an end token after each text; a null or blank text has
only the end token. Counting and training use every training token. The most frequent words have
their own embeddings. Any other word is predicted through its suffix bucket and gets a share of the
bucket's probability proportional to its add-one smoothed count, so probabilities sum to 1.

The vocabulary grows with the corpus, so it remains a DataFrame. A bounded head of frequent words
is sent to the tasks, and the remaining words, all infrequent, are looked up with a join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    crc32,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    substring,
)

from tickerloom.llm.batches import (
    LOWER_NON_SPACE,
    WordBatch,
    chunks,
    flatten_binary_array,
    lengths_to_offsets,
    split_words,
)
from tickerloom.llm.frames import bytes_of
from tickerloom.llm.log_bilinear import LogBilinear
from tickerloom.sources.scratch import materialize

# Words are never empty, so this cannot collide with one. The end token has rank 0 and also serves
# as the context for a text's first word.
_END_TOKEN = b""
# A word's suffix bucket is its last two bytes modulo this prime.
_SUFFIX_BUCKETS = 251
_MAX_HEAD_WORD_LENGTH = 64
_CHUNK_BYTES = 4 << 20
_PARAMETER_BLOCKS = 1024


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 16
    # Number of most frequent words with their own target and context embeddings, respectively.
    target_words: int = 16_384
    context_words: int = 1024
    # Maximum number of words whose counts are sent to the tasks.
    head_words: int = 400_000
    # Number of training stages. Each text is used in one, and task models are averaged after each.
    stages: int = 3
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class Lexicon:
    """The vocabulary head, in descending frequency order. Maps words to network symbol ids."""

    tokens: pa.LargeBinaryArray
    counts: np.ndarray
    target_words: int
    context_words: int

    def ranks(self, words: WordBatch) -> np.ndarray:
        """Return each word's index in the lexicon, or the lexicon size if it is missing."""
        return (
            pc.index_in(words.values, self.tokens)
            .fill_null(len(self.tokens))
            .to_numpy()
        )

    def trigrams(self, words: WordBatch, ranks: np.ndarray) -> np.ndarray:
        """Return two preceding context symbols and the target for each word and end token."""
        buckets = _hash_suffixes(words.values)
        context, target = (
            np.insert(
                np.where(ranks < limit, ranks, limit + buckets), words.bounds[1:], 0
            )
            for limit in (self.context_words, self.target_words)
        )
        previous = np.roll(context, 1)
        return np.stack(
            [np.where(previous == 0, 0, np.roll(context, 2)), previous, target], axis=1
        )

    def symbol_masses(self, limit: int, bucket_masses: np.ndarray) -> np.ndarray:
        """Return add-one counts for the top ``limit`` words, then the rest per suffix bucket."""
        word_masses = self.counts[:limit] + 1.0
        excluded = np.bincount(
            _hash_suffixes(self.tokens[1:limit]), word_masses[1:], _SUFFIX_BUCKETS
        )
        # Each suffix bucket reserves one count for an unseen word.
        return np.concatenate([word_masses, bucket_masses - excluded + 1])


@dataclass(frozen=True)
class LanguageModel:
    lexicon: Lexicon
    # The ``token`` and ``count`` of each word that is not in the lexicon.
    rare_words: DataFrame
    n_tokens: int
    n_distinct: int
    target_masses: np.ndarray
    network: LogBilinear


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on all of ``docs``, including duplicates. Empty input gives an untrained model.

    Token counts are exact. Network parameters are averaged across tasks, so they depend slightly
    on how the documents are partitioned.
    """
    texts = docs.select(bytes_of().alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token binary, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )

    # Select the head by whole log2 count bins; a global rank would need a single partition.
    count_bins = (
        counts.groupBy(length(F.bin("count"))).agg(count("*"), F.sum("count")).collect()
    )
    n_tokens = n_distinct = head_threshold = 0
    for bit_length, distinct_count, token_count in sorted(count_bins, reverse=True):
        n_tokens = n_tokens + token_count
        n_distinct = n_distinct + distinct_count
        if n_distinct > config.head_words:
            head_threshold = max(head_threshold, 2**bit_length - 1)
    words = counts.filter(col("token") != _END_TOKEN)
    in_head = (col("count") > head_threshold) & (
        length("token") <= _MAX_HEAD_WORD_LENGTH
    )

    suffix_bucket = (
        conv(F.hex(substring("token", -2, 2)), 16, 10).cast("int") % _SUFFIX_BUCKETS
    )
    bucket_masses = np.zeros(_SUFFIX_BUCKETS)
    n_end_tokens = n_tokens
    bucket_counts = words.groupBy(suffix_bucket).agg(count("*"), F.sum("count"))
    for bucket, distinct_count, token_count in bucket_counts.collect():
        bucket_masses[bucket] = token_count + distinct_count
        n_end_tokens -= token_count

    lexicon = _build_lexicon(words.filter(in_head), n_end_tokens, config)
    targets = lexicon.symbol_masses(lexicon.target_words, bucket_masses)
    contexts = lexicon.symbol_masses(lexicon.context_words, bucket_masses)
    network = LogBilinear.untrained(
        targets / targets.sum(),
        contexts / contexts.sum(),
        config.dimensions,
        config.seed,
    )
    for stage in range(config.stages):
        stage_texts = texts.filter(crc32("text") % config.stages == stage)
        learning_rate = config.learning_rate * (1 - stage / config.stages)
        network = _train_and_average(
            network, lexicon, stage_texts, learning_rate, config.seed
        )
    return LanguageModel(
        lexicon, words.filter(~in_head), n_tokens, n_distinct, targets, network
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

    ``n_known`` counts the tokens seen in training. ``score`` comes from the network, and
    ``unigram_score`` from an add-one smoothed unigram baseline.
    """
    lexicon = model.lexicon
    network = model.network
    masses = model.target_masses
    log_normalisers = network.log_normalisers()

    def score_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_counts = np.append(lexicon.counts, 0)
        log_counts = np.log10(head_counts + 1)
        log_masses = np.log10(masses)
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                words = split_words(batch["text"][chunk], LOWER_NON_SPACE)
                word_ranks = lexicon.ranks(words)
                trigrams = lexicon.trigrams(words, word_ranks)
                ranks = np.insert(word_ranks, words.bounds[1:], 0)
                offsets = words.bounds[:-1] + np.arange(len(words.bounds) - 1)
                log_probs = network.log_probabilities(
                    trigrams, log_normalisers
                ) / math.log(10)
                is_rare = word_ranks == len(lexicon.tokens)
                rare_words = words.values.filter(is_rare).cast("binary")
                rare_arrays = lengths_to_offsets(is_rare)[words.bounds], rare_words
                columns = {
                    "doc_id": batch["doc_id"][chunk],
                    "n_tokens": np.diff(words.bounds) + 1,
                    "known": np.add.reduceat(
                        head_counts[ranks] > 0, offsets, dtype=np.int64
                    ),
                    "log_counts": np.add.reduceat(log_counts[ranks], offsets),
                    "per_count": np.add.reduceat(
                        log_probs - log_masses[trigrams[:, 2]], offsets
                    ),
                    "rare": pa.ListArray.from_arrays(*rare_arrays),
                }
                yield pa.record_batch(columns)

    # In both models, a token's probability is its add-one count times a factor. The tasks compute
    # every factor locally, so the join only needs to supply the counts of rare words.
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, known long, "
        "log_counts double, per_count double, rare array<binary>"
    )
    scored = docs.select("doc_id", bytes_of().alias("text")).mapInArrow(
        score_head, schema
    )
    scored = materialize(scored.withColumn("row", monotonically_increasing_id()))
    rare_word_stats = (
        scored.select("row", explode("rare").alias("token"))
        .join(model.rare_words, "token")
        .groupBy("row")
        .agg(count("*"), F.sum(log10(col("count") + 1)))
        .toDF("row", "rare_known", "rare_logs")
    )
    log_counts = col("log_counts") + coalesce("rare_logs", lit(0.0))
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scored.join(rare_word_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (col("known") + coalesce("rare_known", lit(0))).alias("n_known"),
        (log_counts - col("n_tokens") * log_total).alias("unigram_score"),
        (log_counts + col("per_count")).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate token counts so that each distinct token is shuffled only once per batch."""
    for batch in batches:
        texts = batch["text"]
        words = [
            split_words(texts[chunk], LOWER_NON_SPACE).values for chunk in chunks(texts)
        ]
        tokens, counts = pc.value_counts(pa.chunked_array(words)).flatten()
        yield pa.record_batch({"token": tokens.cast("binary"), "count": counts})
        yield pa.record_batch({"token": [_END_TOKEN], "count": [len(texts)]})


def _build_lexicon(
    head_df: DataFrame, n_end_tokens: int, config: TrainingConfig
) -> Lexicon:
    ranked = head_df.toArrow().sort_by(
        [("count", "descending"), ("token", "ascending")]
    )
    tokens = pa.chunked_array([[_END_TOKEN], *ranked["token"].chunks]).cast(
        "large_binary"
    )
    return Lexicon(
        tokens.combine_chunks(),
        np.append(n_end_tokens, ranked["count"].to_numpy()),
        min(config.target_words, len(tokens)),
        min(config.context_words, len(tokens)),
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_binary_array(words)
    byte_values = np.frombuffer(data, np.uint8)
    last_indices = offsets[1:] - 1
    penultimate_bytes = byte_values[last_indices - 1].astype(np.int32) * (
        np.diff(offsets) > 1
    )
    return (penultimate_bytes * 256 + byte_values[last_indices]) % _SUFFIX_BUCKETS


def _train_and_average(
    network: LogBilinear,
    lexicon: Lexicon,
    texts: DataFrame,
    learning_rate: float,
    seed: int,
) -> LogBilinear:
    """Train a model replica per partition and average the parameters, weighted by token count."""

    def iter_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for chunk in chunks(batch["text"]):
                words = split_words(batch["text"][chunk], LOWER_NON_SPACE)
                yield train_lexicon.trigrams(words, train_lexicon.ranks(words))

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica, n_tokens = network.trained(iter_trigrams(batches), learning_rate, seed)
        weighted = np.array_split(
            replica.parameters.astype(float).ravel() * n_tokens, _PARAMETER_BLOCKS
        )
        if n_tokens:
            yield _blocks_to_record_batch(
                {block: (n_tokens, sums) for block, sums in enumerate(weighted)}
            )

    # Training only needs the words that have their own embeddings.
    ranks = np.arange(max(lexicon.target_words, lexicon.context_words))
    train_lexicon = replace(
        lexicon, tokens=lexicon.tokens.take(ranks), counts=lexicon.counts[ranks]
    )
    schema = "block long, tokens long, sums binary"
    replica_blocks = texts.mapInArrow(train_partition, schema).repartition("block")
    blocks = sorted(replica_blocks.mapInArrow(_sum_parameter_blocks, schema).collect())
    if not blocks:
        return network
    mean = np.concatenate(
        [np.frombuffer(sums) / n_tokens for _, n_tokens, sums in blocks]
    )
    return replace(
        network, parameters=mean.astype(np.float32).reshape(network.parameters.shape)
    )


def _sum_parameter_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block, n_tokens, sums in zip(*batch.to_pydict().values()):
            acc_tokens, acc_sums = totals.get(block, (0, 0.0))
            totals[block] = acc_tokens + n_tokens, acc_sums + np.frombuffer(sums)
    if totals:
        yield _blocks_to_record_batch(totals)


def _blocks_to_record_batch(
    blocks: dict[int, tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    n_tokens, sums = zip(*blocks.values())
    return pa.record_batch(
        {"block": [*blocks], "tokens": n_tokens, "sums": [*map(bytes, sums)]}
    )
