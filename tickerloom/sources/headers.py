"""Inspect the schemas of input files before loading them.

Spark applies one file's schema to all files and reads missing columns as null, so this module
checks each file's CSV header or Parquet footer through Spark's file systems. No rows are loaded.
"""

import csv
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

_MAX_HEADER_BYTES = 1 << 14
_MAX_CONCURRENT_READS = 16


class Header(NamedTuple):
    """A file's column names and Parquet types. Files with equal headers can share a scan."""

    titles: tuple[str, ...]
    parquet_types: str = ""

    @property
    def is_parquet(self) -> bool:
        return bool(self.parquet_types)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Recursively list file URIs under ``paths``, skipping hidden files such as ``_SUCCESS``."""
    return spark.read.load(
        list(paths), "binaryFile", recursiveFileLookup=True
    ).inputFiles()


def read_headers(spark: SparkSession, uris: Sequence[str]) -> dict[str, Header]:
    """Return headers keyed by file path. Files without Parquet magic bytes are treated as CSV."""
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    to_hadoop_path = apache.hadoop.fs.Path
    to_input_file = apache.parquet.hadoop.util.HadoopInputFile.fromPath
    open_parquet = apache.parquet.hadoop.ParquetFileReader.open
    codec_factory = apache.hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    header_cache: dict[str, Header] = {}

    def read_header(file_path: str) -> Header:
        path = to_hadoop_path(file_path)
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        with closing(
            codec.createInputStream(stream) if codec else stream
        ) as input_stream:
            header_bytes = bytes(input_stream.readNBytes(_MAX_HEADER_BYTES))
        if not header_bytes.startswith(b"PAR1"):
            first_line = header_bytes.decode("utf-8-sig", "replace").splitlines()[:1]
            return Header(tuple(next(csv.reader(first_line), ())))
        with closing(open_parquet(to_input_file(path, hadoop_conf))) as reader:
            fields = reader.getFileMetaData().getSchema().getFields()
        if (types := fields.toString()) not in header_cache:
            header_cache[types] = Header(
                tuple(field.getName() for field in fields), types
            )
        return header_cache[types]

    paths = sorted(map(unquote, uris))
    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        return dict(zip(paths, pool.map(read_header, paths)))
