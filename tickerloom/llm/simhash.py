"""Detect near-duplicate documents using SimHash fingerprints, with no false negatives.

Candidate pairs come from the covering family in Pagh, "Locality-sensitive Hashing without False
Negatives" (2016): for any two fingerprints within the Hamming distance threshold, at least one
mask excludes all of their differing bits.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively, using
masks over only the bits that vary within them, until every bucket fits the size limit. Each bucket
emits a spanning forest instead of all matching pairs, and the forests are merged using distributed
connected components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    xxhash64,
)

from tickerloom.llm.batches import (
    LOWER_NON_SPACE,
    chunks,
    flatten_binary_array,
    offsets_to_run_ids,
    split_words,
    rebatch_by_key,
)
from tickerloom.llm.frames import bytes_of, document_key, packed
from tickerloom.operators.components import connected_components
from tickerloom.sources.scratch import materialize

_SEED = 42
_ALL_BITS = -1
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    # Maximum Hamming distance at which two fingerprints are linked.
    max_distance: int = 3
    # Maximum number of fingerprints compared pairwise in one bucket. Does not affect the result.
    max_bucket: int = 1024

    def __post_init__(self):
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "buckets below 2 ** max_distance fingerprints cannot always be split"
            )


def near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    A group is a connected component of linked fingerprints, identified by its minimum ``doc_id``.
    Texts without words have fingerprint 0 and are linked like any other. ``component_id`` is null
    only if every id in the group is null.
    """
    members = _with_representatives(docs, config)
    return members.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each group, dropping exact duplicates of it too."""
    kept_keys = (
        _with_representatives(docs, config)
        .filter(col("key") == col("leader"))
        .select("key")
    )
    # Materialized keys have nullable fields. Cast up front, since an implicit cast in the join
    # would shuffle the texts again.
    key = document_key("row.doc_id", "row.text").cast(kept_keys.schema["key"].dataType)
    keyed_df = packed(docs).withColumn("key", key)
    return (
        keyed_df.dropDuplicates(["key"])
        .join(kept_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a binary text column.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text with fewer
    than ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        parts = [
            _compute_fingerprints(texts[chunk], shingle_words)
            for chunk in chunks(texts)
        ]
        return pa.array(np.concatenate(parts))

    return simhash(text)


def covering_masks(bits: int, max_distance: int) -> list[int]:
    """Build submasks of ``bits`` such that any ``max_distance`` bits are all unset in some mask.

    Each bit is assigned a non-zero vector of dimension ``max_distance + 1`` over GF(2), and a mask
    contains the bits whose vectors are not orthogonal to its own. Since ``max_distance`` vectors
    cannot span the space, at least one mask's vector is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (max_distance + 1)), key=int.bit_count)
    positions = [pos for pos in range(64) if bits >> pos & 1]
    bit_vectors = [(pos, vectors[i % len(vectors)]) for i, pos in enumerate(positions)]
    masks = [
        sum((u & v).bit_count() % 2 << pos for pos, v in bit_vectors) for u in vectors
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges from a ``node`` to a smaller ``root`` over the distinct ``fingerprint`` values,
    with the same connected components as the graph of all pairs within ``max_distance``.
    """

    @arrow_udf("array<long>")
    def build_masks(varying_bits: pa.Array) -> pa.Array:
        masks = [
            covering_masks(bits, config.max_distance)
            for bits in varying_bits.to_pylist()
        ]
        return pa.array(masks, pa.list_(pa.int64()))

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", rows=10_000):
            yield _spanning_forest(batch, config.max_distance)

    base_masks = lit(covering_masks(_ALL_BITS, config.max_distance)).cast("array<long>")
    pending = fingerprints.select(
        "fingerprint", lit(0).alias("bucket"), base_masks.alias("masks")
    )
    forests = []
    while True:
        bucket = xxhash64("bucket", "mask", col("fingerprint").bitwiseAND(col("mask")))
        entries = pending.withColumn("mask", explode("masks"))
        entries = entries.select("fingerprint", bucket.alias("bucket"))
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        oversized_buckets = materialize(
            entries.groupBy("bucket")
            .agg(count("*").alias("size"), varying_bits.alias("varying"))
            .filter(col("size") > config.max_bucket)
            .select("bucket", build_masks("varying").alias("masks"))
        )
        small_buckets = entries.join(
            oversized_buckets, "bucket", "left_anti"
        ).repartition("bucket")
        sorted_df = small_buckets.sortWithinPartitions("bucket", "fingerprint")
        forests.append(sorted_df.mapInArrow(build_forests, "node long, root long"))
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, forests)
        pending = materialize(entries.join(oversized_buckets, "bucket"))


def _with_representatives(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and group representative key (``leader``).

    Both sides of every join are materialized so that Spark can split skewed join keys.
    """
    simhash = fingerprint(bytes_of(), config.shingle_words)
    hashed_df = materialize(
        docs.select(document_key().alias("key"), simhash.alias("fingerprint"))
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    roots = connected_components(link_fingerprints(distinct, config))
    joined = distinct.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    components = materialize(joined.withColumn("root", coalesce("root", "fingerprint")))
    min_keys = materialize(
        components.groupBy("root").agg(F.min("first")["key"].alias("leader"))
    )
    representatives = materialize(
        components.join(min_keys, "root").select("fingerprint", "leader")
    )
    return hashed_df.join(representatives, "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(texts, LOWER_NON_SPACE)
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(words.values, empty, space)
    )
    row = offsets_to_run_ids(words.bounds)
    first = np.arange(len(row))
    end = np.minimum(first + shingle_words, words.bounds[row + 1])
    is_shingle = (end - first == shingle_words) | (first == words.bounds[row])
    row, first, end = row[is_shingle], first[is_shingle], end[is_shingle]
    spans = zip(memoryview(offsets[first]), memoryview(offsets[end] - 1))
    digests = (xxhash.xxh64_intdigest(data[start:stop], _SEED) for start, stop in spans)
    hash_bytes = np.fromiter(digests, "<u8", len(row)).view(np.uint8).reshape(-1, 8)

    bit_counts = [
        np.bincount(row * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hash_bytes.T
    ]
    majority = (
        2 * np.hstack(bit_counts) > np.bincount(row, minlength=len(texts))[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _spanning_forest(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each fingerprint to the minimum of its connected component within its bucket."""
    buckets = batch["bucket"].to_numpy()
    values = batch["fingerprint"].to_numpy()
    bits = values.view(np.uint64)
    indices = np.arange(len(values))
    bucket_end = buckets.searchsorted(buckets, "right")
    root, left, offset = indices.copy(), indices, 1
    while (left := left[left + offset < bucket_end[left]]).size:
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        while (matches := matches[root[matches] != root[matches + offset]]).size:
            edge_roots = root[matches], root[matches + offset]
            np.minimum.at(root, np.maximum(*edge_roots), np.minimum(*edge_roots))
            while not np.array_equal(next_root := root[root], root):
                root = next_root
        offset += 1
    has_parent = root != indices
    return pa.record_batch(
        {"node": values[has_parent], "root": values[root[has_parent]]}
    )
