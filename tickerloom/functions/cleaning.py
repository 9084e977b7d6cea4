"""Conversions from loosely typed vendor values to the warehouse's types."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan, isnull, when

from tickerloom.schemas import PRICE

# For non-ASCII input, upper() depends on the JVM locale (Turkish maps i to a dotted capital I).
# The UNICODE collation is locale-independent but slower, so only non-ASCII symbols use it.
CLEAN_TICKER_SQL = (
    "CASE WHEN octet_length(ticker) = length(ticker) THEN upper(trim(ticker)) "
    "ELSE upper(trim(ticker) COLLATE UNICODE) COLLATE UTF8_BINARY END"
)


def clean_ticker() -> Column:
    """Return the ``ticker`` column trimmed of spaces and uppercased."""
    return expr(CLEAN_TICKER_SQL)


def any_null(columns: Iterable[str]) -> Column:
    return reduce(or_, map(isnull, columns))


def nan_to_null(value: Column) -> Column:
    return when(~isnan(value), value)


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def to_price(value: Column) -> Column:
    """Round half away from zero to four decimals; return null for NaN, infinity or overflow."""
    return value.try_cast(PRICE)


def to_volume(value: Column) -> Column:
    """Truncate a double toward zero; return null for NaN, infinity or overflow."""
    # The cast alone would clamp 2**63 to the maximum bigint instead of returning null.
    return when(value < float(2**63), value.try_cast("bigint"))
