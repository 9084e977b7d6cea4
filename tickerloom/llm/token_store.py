"""Store a tokenized corpus with per-document compression to allow random access.

A store is a directory containing:

``dictionary``
    A zstandard dictionary, trained on serialized token id arrays and shared by all documents.
``frames/*.tok``
    A header (magic bytes, bytes per id, SHA-256 of the dictionary), then one zstandard frame of
    little-endian token ids per document. Files and frames are sorted by ``doc_id``.
``index``
    A Parquet table of ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``file``,
    ``offset`` and ``length``. It is written last and references only files from committed tasks.
    Each task attempt writes its own file, so failed or duplicate attempts are harmless.
"""

import hashlib
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count_if,
    length,
    xxhash64,
)

from tickerloom.llm.batches import flatten_binary_array
from tickerloom.llm.frames import bounded_sample, bytes_of, session_setting
from tickerloom.llm.tokenizing import TextEncoder, WordEncoder
from tickerloom.sources.files import exists, resolve_hadoop_path
from tickerloom.sources.scratch import materialized

_HEADER_FORMAT = "<7sB32s"
_MAGIC = b"TOKENS1"
_ENCODED_AT_ONCE, _READ_AT_ONCE = 8 << 20, 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHORT_TEXT_BYTES = 8192


@dataclass(frozen=True)
class StoreOptions:
    # Target bytes of text per task, reduced if executors would otherwise be idle. Larger tasks
    # get a higher word cache hit rate.
    text_per_task: int = 256 << 20
    # Maximum number of short documents used to train the dictionary. Only affects compressed size.
    dictionary_examples: int = 1000
    dictionary_bytes: int = 64 << 10
    level: int = 3


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    by_word: bool = False,
    options: StoreOptions = StoreOptions(),
) -> None:
    """Tokenize each document, append ``eos_token_id``, and write a new store at ``path``.

    ``path`` must not exist. Null or empty text is stored as just the EOS token. All rows are kept:
    null ``doc_id`` values sort last, and duplicates are ordered by frame hash. ``by_word`` selects
    the faster :class:`WordEncoder` and raises ``ValueError`` if that changes the token ids of any
    dictionary training sample.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    encoder_cls = WordEncoder if by_word else TextEncoder
    text_encoder = TextEncoder(tokenizer_json)
    max_token_id = max(eos_token_id, *text_encoder.tokenizer.get_vocab().values())
    id_dtype = np.dtype("<u2" if max_token_id < 2**16 else "<u4")

    def encode_to_bytes(encoder: TextEncoder, texts: pa.Array) -> list[bytes]:
        ids, offsets = encoder.encode(texts)
        eos = np.array(eos_token_id, id_dtype).tobytes()
        return [
            ids[start:end].astype(id_dtype).tobytes() + eos
            for start, end in pairwise(offsets)
        ]

    texts = docs.select("doc_id", bytes_of().alias("text"))
    is_short = length("text") <= _SHORT_TEXT_BYTES
    text_bytes, n_short = texts.agg(F.sum(length("text")), count_if(is_short)).first()
    sample = bounded_sample(
        texts.filter(is_short), options.dictionary_examples, n_short
    ).toArrow()
    examples = encode_to_bytes(text_encoder, sample["text"].combine_chunks())
    if examples != encode_to_bytes(
        encoder_cls(tokenizer_json), sample["text"].combine_chunks()
    ):
        raise ValueError(f"{tokenizer_file} cannot encode a text word by word")
    dictionary = _train_dictionary(examples, options)
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, id_dtype.itemsize, hashlib.sha256(dictionary).digest()
    )
    uri = _create_store(spark, path, dictionary)

    def encode_and_compress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = encoder_cls(tokenizer_json)
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            options.level, zstd_dict, write_checksum=True, write_dict_id=False
        )
        for batch in batches:
            payloads = encode_to_bytes(encoder, batch["text"])
            n_tokens = [len(payload) // id_dtype.itemsize for payload in payloads]
            columns = [batch["doc_id"], n_tokens, [*map(compressor.compress, payloads)]]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "frame"])

    doc_id_ddl = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}"
    n_tasks = max(
        (text_bytes or 0) // options.text_per_task,
        spark.sparkContext.defaultParallelism,
    )
    schema = f"{doc_id_ddl}, n_tokens long, frame binary"
    # Limit the Arrow batch size: several copies of each batch are held in memory during transfer
    # to Python, in addition to the encoder's word cache.
    with (
        session_setting(spark, _ARROW_BATCH_BYTES_CONF, str(_ENCODED_AT_ONCE)),
        materialized(
            texts.coalesce(n_tasks).mapInArrow(encode_and_compress, schema)
        ) as frames,
        materialized(_write_files(frames, uri, header)) as entries,
    ):
        _add_start_offsets(entries).write.parquet(f"{path}/index")


def read_token_store(
    spark: SparkSession, path: str, predicate: Column | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` (binary, packed little-endian uint32) from a store.

    Only frames whose index rows match ``predicate`` are read. The job fails if a frame is corrupt
    or a file was written with a different dictionary.
    """
    index = spark.read.parquet(f"{path}/index")
    uri = _resolve_uri(spark, path)

    def read_and_decompress(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, store_dir = FileSystem.from_uri(uri)
        with fs.open_input_stream(f"{store_dir}/dictionary") as source:
            dictionary = source.read()
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            for filename, runs in groupby(
                _group_adjacent_frames(batch), lambda run: run["file"][0].as_py()
            ):
                with fs.open_input_file(f"{store_dir}/frames/{filename}") as source:
                    id_dtype = _read_header(source, dictionary, filename)
                    for run in runs:
                        payloads = map(
                            decompressor.decompress, _read_frames(source, run)
                        )
                        ids = [
                            np.frombuffer(p, id_dtype).astype("<u4").tobytes()
                            for p in payloads
                        ]
                        yield run.select(["doc_id", "start"]).append_column(
                            "ids", pa.array(ids)
                        )

    schema = f"doc_id {index.schema['doc_id'].dataType.simpleString()}, start long, ids binary"
    filtered = index if predicate is None else index.filter(predicate)
    # Set the partition count explicitly: the index is much smaller than the data it references,
    # so its size must not determine parallelism.
    partitioned = filtered.repartitionByRange(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "start"
    )
    return partitioned.sortWithinPartitions("start").mapInArrow(
        read_and_decompress, schema
    )


def _train_dictionary(examples: list[bytes], options: StoreOptions) -> bytes:
    try:
        zstd_dict = zstandard.train_dictionary(
            options.dictionary_bytes, examples, level=options.level
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to a raw-content dictionary of the examples.
        return _MAGIC + b"\0" + b"".join(examples)[: options.dictionary_bytes]
    return zstd_dict.as_bytes()


def _create_store(spark: SparkSession, path: str, dictionary: bytes) -> str:
    uri = _resolve_uri(spark, path)
    fs, store_dir = FileSystem.from_uri(uri)
    fs.create_dir(f"{store_dir}/frames")
    with fs.open_output_stream(f"{store_dir}/dictionary") as out:
        out.write(dictionary)
    return uri


def _resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` as Spark does, to a fully qualified URI that Arrow can open on any node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def _write_files(frames: DataFrame, uri: str, header: bytes) -> DataFrame:
    """Sort the frames globally, write one file per partition, and return each frame's location."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        filename = f"{partition_id:06d}-{uuid.uuid4().hex}.tok"
        fs, store_dir = FileSystem.from_uri(uri)
        with fs.open_output_stream(f"{store_dir}/frames/{filename}") as out:
            out.write(header)
            for batch in chain([first_batch], batches):
                data, offsets = flatten_binary_array(batch["frame"])
                entries = {
                    "doc_id": batch["doc_id"],
                    "n_tokens": batch["n_tokens"],
                    "part": pa.repeat(partition_id, len(batch)),
                    "file": pa.repeat(filename, len(batch)),
                    "offset": out.tell() + offsets[:-1],
                    "length": np.diff(offsets),
                }
                out.write(data)
                yield pa.record_batch(entries)

    sort_keys = asc_nulls_last("doc_id"), xxhash64("frame")
    passthrough_ddl = frames.drop("frame").schema.toDDL()
    schema = f"{passthrough_ddl}, part long, file string, offset long, length long"
    return frames.orderBy(*sort_keys).mapInArrow(write_partition, schema)


def _add_start_offsets(entries: DataFrame) -> DataFrame:
    totals = entries.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    file_start = F.sum("total").over(Window.orderBy("part")) - col("total")
    running_total = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("offset"))
    start = col("shift") + running_total - col("n_tokens")
    # Safe to broadcast: there is only one row per file, and one file per write task.
    joined = entries.join(
        broadcast(totals.select("part", file_start.alias("shift"))), "part"
    )
    return joined.select(
        "doc_id", start.alias("start"), "n_tokens", "file", "offset", "length"
    )


def _group_adjacent_frames(entries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into runs of contiguous frames that each fit in one bounded-size read."""
    files = entries["file"].to_numpy(zero_copy_only=False)
    starts = entries["offset"].to_numpy()
    ends = starts + entries["length"].to_numpy()
    blocks = starts // _READ_AT_ONCE
    is_boundary = (
        (files[1:] != files[:-1])
        | (starts[1:] != ends[:-1])
        | (blocks[1:] != blocks[:-1])
    )
    for start, end in pairwise([0, *np.flatnonzero(is_boundary) + 1, len(entries)]):
        yield entries[start:end]


def _read_frames(source: pa.NativeFile, run: pa.RecordBatch) -> Iterator[bytes]:
    lengths = run["length"].to_pylist()
    reader = pa.BufferReader(source.read_at(sum(lengths), run["offset"][0].as_py()))
    return map(reader.read, lengths)


def _read_header(source: pa.NativeFile, dictionary: bytes, filename: str) -> np.dtype:
    """Validate the file's magic bytes and dictionary hash, and return its token id dtype."""
    magic, id_bytes, dictionary_hash = struct.unpack(
        _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
    )
    if (magic, dictionary_hash) != (_MAGIC, hashlib.sha256(dictionary).digest()):
        raise ValueError(
            f"{filename} was not written with the dictionary of this store"
        )
    return np.dtype(f"<u{id_bytes}")
