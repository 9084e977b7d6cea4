"""Read the manually maintained CSV file of tickers, companies, sectors and industries.

Spark's CSV reader tolerates unclosed and unescaped quotes, which could silently assign a ticker to
the wrong sector. Lines are validated against a strict pattern instead, and those that do not match
are returned for manual correction.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
)

from tickerloom.operators.ranking import number_rows
from tickerloom.schemas import TICKER_SECTORS

HEADER = ",".join(TICKER_SECTORS.names)
# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,"]*+)'
_CSV_LINE_PATTERN = r"\A" + ",".join([_CSV_FIELD_PATTERN] * len(TICKER_SECTORS)) + r"\z"


def read_sector_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as rows of ``line_id`` (the line number) and ``line_text``."""
    lines = spark.read.text(path).select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    numbered_lines = number_rows(lines, ["file_path", "file_block_start", "place"])
    return numbered_lines.select(col("rank_no").alias("line_id"), "line_text")


def parse_sector_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the parsed sector mapping and the rejected lines, skipping blank lines and headers."""
    text = col("line_text")
    records = lines.filter((text != "") & (text != HEADER))
    fields = [
        _unquote_field(regexp_extract(text, _CSV_LINE_PATTERN, position))
        .cast(field.dataType)
        .alias(field.name)
        for position, field in enumerate(TICKER_SECTORS, start=1)
    ]
    return records.filter(text.rlike(_CSV_LINE_PATTERN)).select(
        *fields
    ), records.filter(~text.rlike(_CSV_LINE_PATTERN))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))
    return nullif(unquoted, lit(""))
