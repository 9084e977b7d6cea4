"""Detect and remove benchmark text in training documents.

The benchmark is indexed as suffix automata of bounded size, which are written to shared storage.
Tasks that scan documents load the automata sequentially, so the corpus is read once and never
shuffled, regardless of benchmark size. Tokenisation lowercases A-Z and treats non-alphanumeric
ASCII characters as separators.

A match is a hit if it spans at least ``window`` words or covers an entire shorter item. Items
without words match nothing, a null ``item_id`` is treated as an empty string, and items that share
an id count as one. Each document row is evaluated independently, including duplicates.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from string import punctuation
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, try_divide, when
from pyspark.sql.pandas.types import from_arrow_type

from tickerloom.llm.batches import LOWER_ALPHANUMERIC, WordBatch, chunks, split_words
from tickerloom.llm.frames import bytes_of, packed
from tickerloom.llm.suffix_automaton import Match, SuffixAutomaton
from tickerloom.sources.scratch import materialize

_SPAN = pa.struct(
    dict.fromkeys(["first_word", "end_word", "first_byte", "end_byte"], pa.int64())
)
_OVERLAP = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN),
        "cut_text": pa.binary(),
    }
)
_NO_OVERLAP = {"n_hit": 0, "longest_match": 0, "item_ids": [], "spans": []}
# Buffer this much text per scan to amortise the cost of loading the automata.
_MAX_BUFFERED_BYTES = 32 << 20


@dataclass(frozen=True)
class DecontaminationConfig:
    # Number of consecutive words that must match a benchmark item to count as a hit.
    window: int = 13
    # A document is contaminated if hits cover at least this fraction of its words.
    hit_share: float = 0.05
    # Maximum bytes of item text per automaton. Larger benchmarks are split across automata.
    automaton_bytes: int = 2 << 20


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``longest_match`` (in words; 0 without a hit), the
    sorted ``item_ids``, the matched ``spans``, ``contaminated``, and ``clean_text`` with the spans
    removed.
    """
    return _with_overlap(docs.select("doc_id", "text"), benchmark, config).select(
        "row.doc_id",
        *[f"overlap.{field.name}" for field in _OVERLAP if field.name != "cut_text"],
        _is_contaminated(config).alias("contaminated"),
        _clean_text().alias("clean_text"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the remaining ones.

    If given, ``length_column`` is updated with the character count of each modified text.
    """
    retained_df = _with_overlap(docs, benchmark, config).where(
        ~_is_contaminated(config)
    )
    row = col("row")
    cleaned_row = row.withField("text", _clean_text())
    if length_column:
        length = F.length(_clean_text()).cast(docs.schema[length_column].dataType)
        cleaned_row = cleaned_row.withField(length_column, length)
    output_row = when(col("overlap.n_hit") > 0, cleaned_row).otherwise(row)
    return retained_df.select(output_row.alias("row")).select("row.*")


def _is_contaminated(config: DecontaminationConfig) -> Column:
    hit_ratio = try_divide("overlap.n_hit", "overlap.n_words")
    return (col("overlap.n_hit") > 0) & (hit_ratio >= config.hit_share)


def _clean_text() -> Column:
    return coalesce(col("overlap.cut_text").cast("string"), "row.text")


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    """Return ``row`` and ``overlap`` structs. Only automata are materialized, not texts or hits."""
    files = materialize(_build_automata(benchmark, config)).inputFiles()

    @arrow_udf(from_arrow_type(_OVERLAP))
    def scan_for_items(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        load_cached = lru_cache(maxsize=1)(_load_automata)
        for buffered in _chunk_by_size(
            batches, lambda texts: texts.nbytes, _MAX_BUFFERED_BYTES
        ):
            overlaps = [pa.nulls(len(texts), _OVERLAP) for texts in buffered]
            for automaton in chain.from_iterable(map(load_cached, files)):
                overlaps = [
                    _scan_for_overlap(automaton, *pair)
                    for pair in zip(buffered, overlaps)
                ]
            yield from overlaps

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    overlap = scan_for_items.asNondeterministic()(bytes_of("row.text"))
    return packed(docs).select("row", overlap.alias("overlap"))


def _build_automata(benchmark: DataFrame, config: DecontaminationConfig) -> DataFrame:
    """Build one pickled ``automaton`` per chunk of items, or an empty one if there are no items."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*batch.to_pydict().values()) for batch in batches
        )
        for chunk in _chunk_by_size(
            rows, lambda row: len(row[1]) + 1, config.automaton_bytes
        ):
            item_ids, texts = zip(*chunk)
            words = split_words(pa.array(texts, pa.binary()), LOWER_ALPHANUMERIC)
            automaton = SuffixAutomaton(item_ids, words, config.window)
            yield pa.record_batch({"automaton": [automaton.to_bytes()]})

    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = benchmark.select(item_id.alias("item_id"), bytes_of().alias("text"))
    n_items, n_bytes = items.agg(count("*"), F.sum(F.length("text") + 1)).first()
    if not n_items:
        items = items.sparkSession.sql("SELECT '' AS item_id, X'' AS text")
        n_items = 1
        n_bytes = 1
    # Size partitions slightly below the limit so uneven item sizes rarely need a second automaton.
    n_partitions = min(n_items, math.ceil(n_bytes / (0.9 * config.automaton_bytes)))
    return items.repartition(n_partitions).mapInArrow(build, "automaton binary")


def _chunk_by_size(values: Iterable, size_fn: Callable, limit: int) -> Iterator[list]:
    """Yield chunks with a total size up to ``limit``. An oversized value gets its own chunk."""
    chunk, size = [], 0
    for value in values:
        if chunk and size + size_fn(value) > limit:
            yield chunk
            chunk, size = [], 0
        chunk.append(value)
        size += size_fn(value)
    if chunk:
        yield chunk


def _load_automata(uri: str) -> list[SuffixAutomaton]:
    # Spark leaves non-ASCII characters in URIs unescaped, but Arrow requires percent-encoding.
    filesystem, path = FileSystem.from_uri(quote(uri, safe=punctuation))
    with filesystem.open_input_file(path) as source:
        pickled = pq.ParquetFile(source).read(use_threads=False)["automaton"]
    return [SuffixAutomaton.from_bytes(automaton.as_py()) for automaton in pickled]


def _scan_for_overlap(
    automaton: SuffixAutomaton, texts: pa.Array, previous: pa.Array
) -> pa.Array:
    """Merge this automaton's matches into the overlaps, if any, found by previous automata."""
    overlaps = []
    for chunk in chunks(texts):
        words = split_words(texts[chunk], LOWER_ALPHANUMERIC)
        matches_by_doc = defaultdict(list)
        for match in automaton.matches(words):
            matches_by_doc[words.bounds.searchsorted(match.end) - 1].append(match)
        for doc_index, overlap in enumerate(previous[chunk].to_pylist()):
            n_words = words.bounds[doc_index + 1] - words.bounds[doc_index]
            overlap = overlap or _NO_OVERLAP | {"n_words": n_words}
            if doc_index in matches_by_doc:
                text = texts[chunk.start + doc_index].as_py()
                overlap = _add_matches(
                    overlap, matches_by_doc[doc_index], text, words, doc_index
                )
            overlaps.append(overlap)
    return pa.array(overlaps, _OVERLAP)


def _add_matches(
    known: dict, matches: list[Match], text: bytes, words: WordBatch, number: int
) -> dict:
    word_offset = words.bounds[number]
    hit_mask = np.zeros(known["n_words"], bool)
    for span in known["spans"]:
        hit_mask[span["first_word"] : span["end_word"]] = True
    for match in matches:
        hit_mask[match.end - word_offset - match.size : match.end - word_offset] = True
    edges = np.flatnonzero(np.diff(hit_mask, prepend=False, append=False))
    first_words, end_words = edges[::2], edges[1::2]
    first_bytes = words.starts[word_offset + first_words] - words.text_starts[number]
    end_bytes = words.ends[word_offset + end_words - 1] - words.text_starts[number]
    unmatched_ranges = zip([0, *end_bytes], [*first_bytes, len(text)])
    spans = zip(first_words, end_words, first_bytes, end_bytes)
    return known | {
        "n_hit": hit_mask.sum(),
        "longest_match": max(
            [known["longest_match"], *(match.matched for match in matches)]
        ),
        "item_ids": sorted(
            set(known["item_ids"]).union(*(match.item_ids for match in matches))
        ),
        "spans": [dict(zip(_SPAN.names, span)) for span in spans],
        "cut_text": b"".join(text[start:end] for start, end in unmatched_ranges),
    }
