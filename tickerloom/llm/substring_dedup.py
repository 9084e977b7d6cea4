"""Deduplicate substrings using a partitioned suffix array and longest previous factors (LPF).

A window of ``min_length`` bytes is a duplicate if its suffix's LPF is at least that long. A full
suffix array would be many times the size of the corpus, so it is built per partition, and only
for candidate duplicates:

1. Group suffixes by their window's anchor, which is the same for identical windows. Consecutive
   suffixes with the same anchor form a segment, shuffled as a single row of two hashes and a
   position. Suffixes whose anchor occurs only once cannot match and are not sorted.
2. Keep only the first and last of three or more identical segments, since the others would always
   fall between them in suffix order. This starts map-side, so a group of duplicates never becomes
   a hot key.
3. Fetch the bytes of the remaining segments and sort their suffixes. The previous and next smaller
   positions in that order distinguish first occurrences from duplicates.
4. Reprocess anchors with too many segments for one task (e.g. at the boundary of a very common
   passage) using longer anchors, up to the full window length.

Each document is then joined with the list of its windows that are first occurrences.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

from tickerloom.llm.batches import (
    chunks,
    flatten_binary_array,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
    rebatch_by_key,
)
from tickerloom.llm.frames import bytes_of, document_key, materialize_and_release
from tickerloom.llm.previous_factors import anchored_segments, longest_previous_factors

_SEGMENTS_PER_SORT = 256
_SPAN = pa.struct({"first_byte": pa.int64(), "end_byte": pa.int64()})


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    max_group: int = 2048,
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once in the corpus.

    With ``keep_first``, the first occurrence by ``doc_id`` (nulls first) and offset is not treated
    as a duplicate. Substrings never span documents, may overlap, and are all matched against the
    original input. Identical rows are duplicates of each other. ``max_group`` limits how many
    segments of one anchor are sorted together and does not affect the result.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the remaining content of each row,
    both as raw ``kept_bytes`` and as ``text`` with U+FFFD replacing partially removed characters.
    """
    if min_length < 1 or max_group < 1:
        raise ValueError("min_length and max_group must be positive")
    texts = docs.select(document_key().alias("key"), bytes_of().alias("bytes"))
    first_runs = reduce(
        DataFrame.unionByName, _first_occurrences(texts, min_length, max_group)
    )
    retained_runs = first_runs if keep_first else first_runs.filter(~col("copied"))
    runs = collect_list(struct("start", "n_windows")).alias("runs")
    joined_df = texts.join(
        retained_runs.repartition("key").groupBy("key").agg(runs), "key", "left"
    )
    if keep_first:
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        joined_df = joined_df.withColumn("runs", when(row_number == 1, col("runs")))

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _remove_duplicate_windows(batch[chunk], min_length)
                for chunk in chunks(batch["bytes"])
            )

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<first_byte: long, end_byte: long>>, kept_bytes binary"
    )
    result = joined_df.select("key.doc_id", "bytes", "runs").mapInArrow(
        remove_duplicates, schema
    )
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))


def _first_occurrences(
    texts: DataFrame, length: int, max_group: int
) -> Iterator[DataFrame]:
    """Yield runs of first-occurrence windows, with ``copied`` set if they occur again later."""
    run_cols = ["piece.key", "start", "n_windows"]
    # A piece is a slice of a text starting at ``origin``. Initially it covers the entire text.
    pieces = texts.select(struct("key", lit(0).alias("origin")).alias("piece"), "bytes")
    for anchor_length in sorted({math.ceil(length / 4), length - length // 16, length}):
        segments = materialize_and_release(
            _build_segments(pieces, length, anchor_length)
        )
        yield segments.filter(isnull("anchor")).select(
            *run_cols, lit(False).alias("copied")
        )

        shared_segments = segments.filter(isnotnull("anchor"))
        candidates = materialize_and_release(
            _with_segment_bytes(shared_segments, pieces, length)
        )
        sizes = candidates.groupBy("anchor").count()
        can_split = lit(anchor_length < length)
        hot_anchors = materialize_and_release(
            sizes.filter((col("count") > max_group) & can_split)
        )
        sortable = candidates.join(hot_anchors, "anchor", "left_anti")
        yield materialize_and_release(
            _sort_suffixes(sortable, length).select(*run_cols, "copied")
        )

        if hot_anchors.isEmpty():
            return
        piece = struct("piece.key", col("start").alias("origin")).alias("piece")
        remaining_df = candidates.join(hot_anchors, "anchor", "left_semi").select(
            piece, "bytes"
        )
        pieces = materialize_and_release(remaining_df)


def _build_segments(pieces: DataFrame, length: int, anchor_length: int) -> DataFrame:
    """Return each segment's first and last occurrence, with ``anchor`` null unless it is shared."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_batch_segments(batch, length, anchor_length) for batch in batches)

    schema = f"{_run_schema(pieces)}, anchor long, digest long, shared boolean, aside boolean"
    segments = pieces.mapInArrow(extract_segments, schema)
    salted_df = segments.withColumn("salt", when(col("aside"), col("digest")))
    span = struct("piece", "start", "n_windows")
    is_repeated = count("*") > 1
    grouped_df = (
        salted_df.repartition("anchor", "salt")
        .groupBy("anchor", "salt", "digest")
        .agg(
            array_compact(array(F.min(span), when(is_repeated, F.max(span)))).alias(
                "ends"
            ),
            (F.max("shared") | is_repeated).alias("shared"),
        )
    )
    is_shared = col("shared") | (
        count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    flagged_df = grouped_df.withColumn("anchor", when(is_shared, col("anchor")))
    return flagged_df.select(inline("ends"), "anchor")


def _batch_segments(
    batch: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    """Return the first and last occurrence of each distinct segment in a batch.

    Only one distinct segment per anchor must be co-located with other batches' segments to detect
    a shared anchor. The rest are flagged for salting (``aside``), so each anchor has at most two
    unsalted rows per batch.
    """
    parts = []
    for chunk in chunks(batch["bytes"]):
        data, offsets = flatten_binary_array(batch["bytes"][chunk])
        text_id, start, n_windows, anchor = anchored_segments(
            data, offsets, length, anchor_length
        )
        anchors = _hash_byte_ranges(data, anchor, anchor + anchor_length)
        digests = _hash_byte_ranges(data, start, start + n_windows + length - 1)
        parts.append(
            [
                text_id + chunk.start,
                start - offsets[text_id],
                n_windows,
                anchors,
                digests,
            ]
        )
    row, _, _, anchor, digest = segments = np.hstack(parts)
    order = np.lexsort([_corpus_ranks(batch)[row], digest, anchor])
    is_first = _changes(anchor[order]) | _changes(digest[order])
    row, start, n_windows, anchor, digest = segments[
        :, order[is_first | np.roll(is_first, -1)]
    ]

    is_new_anchor = _changes(anchor)
    piece = batch["piece"].take(row)
    return pa.record_batch(
        {
            "piece": piece,
            "start": (piece.field("origin").to_numpy() + start).astype(np.int32),
            "n_windows": n_windows.astype(np.int32),
            "anchor": anchor,
            "digest": digest,
            "shared": ~(is_new_anchor & np.roll(is_new_anchor, -1)),
            "aside": digest != digest[anchor.searchsorted(anchor)],
        }
    )


def _corpus_ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Return each piece's rank within the batch, matching Spark's sort order."""
    fields = pa.table(batch.select(["piece"])).flatten().flatten()
    sort_keys = [(name, "ascending") for name in fields.column_names]
    return (
        pc.sort_indices(fields, sort_keys, null_placement="at_start")
        .to_numpy()
        .argsort()
    )


def _with_segment_bytes(
    segments: DataFrame, pieces: DataFrame, length: int
) -> DataFrame:
    segment_list = collect_list(struct("start", "n_windows", "anchor")).alias("wanted")
    segments_by_piece = segments.repartition("piece").groupBy("piece").agg(segment_list)
    joined_df = pieces.join(segments_by_piece, "piece").dropDuplicates(["piece"])

    def attach_bytes(segment: Column) -> Column:
        first_byte = segment["start"] - col("piece.origin") + 1
        segment_bytes = col("bytes").substr(
            first_byte, segment["n_windows"] + (length - 1)
        )
        return segment.withField("bytes", segment_bytes)

    return joined_df.select("piece", inline(transform("wanted", attach_bytes)))


def _sort_suffixes(segments: DataFrame, length: int) -> DataFrame:
    def find_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "anchor", _SEGMENTS_PER_SORT):
            yield _first_occurrence_windows(batch, length)

    partitioned_df = segments.repartition("anchor")
    sorted_df = partitioned_df.sortWithinPartitions("anchor", "piece", "start")
    return sorted_df.mapInArrow(
        find_first_occurrences, f"{_run_schema(segments)}, copied boolean"
    )


def _first_occurrence_windows(segments: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return runs of windows whose longest previous factor is shorter than the window length."""
    data, offsets = flatten_binary_array(segments["bytes"])
    n_windows = segments["n_windows"].to_numpy()
    starts = concat_ranges(offsets[:-1], n_windows)
    segment_ids = offsets_to_run_ids(lengths_to_offsets(n_windows))
    factors = longest_previous_factors(data, starts, length)
    is_first = factors.previous < length
    is_copied = factors.copied == length

    boundaries = np.flatnonzero(
        _changes(segment_ids) | _changes(is_first) | _changes(is_copied)
    )
    run_lengths = np.diff(boundaries, append=len(starts))[is_first[boundaries]]
    run_starts = boundaries[is_first[boundaries]]
    run_segments = segment_ids[run_starts]
    start = (
        segments["start"].to_numpy()[run_segments]
        + starts[run_starts]
        - offsets[run_segments]
    )
    return pa.record_batch(
        {
            "piece": segments["piece"].take(run_segments),
            "start": start.astype(np.int32),
            "n_windows": run_lengths.astype(np.int32),
            "copied": is_copied[run_starts],
        }
    )


def _remove_duplicate_windows(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Remove the bytes of every window not included in its text's ``runs``."""
    removed_spans, kept_bytes = [], []
    for text, runs in zip(batch["bytes"].to_pylist(), batch["runs"]):
        fields = (
            [f.to_numpy().tolist() for f in runs.values.flatten()]
            if runs.is_valid
            else []
        )
        spans, next_start = [], 0
        for start, n_windows in [*sorted(zip(*fields)), (len(text) - length + 1, 0)]:
            if start > next_start:
                first_byte = (
                    spans.pop()[0]
                    if spans and spans[-1][1] >= next_start
                    else next_start
                )
                spans.append((first_byte, start + length - 1))
            next_start = start + n_windows
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        removed_spans.append(spans)
        kept_bytes.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["bytes"]).cast("int64"),
            "removed": pa.array(removed_spans, pa.list_(_SPAN)),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
        }
    )


def _run_schema(pieces: DataFrame) -> str:
    piece_type = pieces.schema["piece"].dataType.simpleString()
    return f"piece {piece_type}, start int, n_windows int"


def _hash_byte_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    spans = zip(starts.tolist(), ends.tolist())
    hashes = (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans)
    return np.fromiter(hashes, np.uint64, len(starts)).view(np.int64)


def _changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start
