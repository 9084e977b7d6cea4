"""Builders for small synthetic test inputs."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.operators.staging import deduplicate_bars, stage_ohlcv


def weekdays(start: date, count: int) -> list[date]:
    days = (start + timedelta(days=offset) for offset in range(count * 2 + 7))
    return [day for day in days if day.weekday() < 5][:count]


def price(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.0001"))


def raw_row(
    ticker: str | None, day: date | None, close: float | str | None, **others
) -> dict:
    """Build a raw bar. Prices default to ``close`` and ``loaded_at`` to 00:30 the next day."""
    row = {
        "ticker": ticker,
        "bar_date": day,
        **dict.fromkeys(schemas.BAR_PRICES, close),
    }
    default_loaded_at = day and datetime.combine(day + timedelta(days=1), time(0, 30))
    row |= {"volume": 1000, "loaded_at": default_loaded_at, **others}
    return row | {name: price(row[name]) for name in schemas.BAR_PRICES}


def raw_series(
    ticker: str, days: Sequence[date], closes: Iterable, **others
) -> list[dict]:
    return [raw_row(ticker, day, close, **others) for day, close in zip(days, closes)]


def quote_row(
    ticker: str | None, day: date | None, close: float | None, **others
) -> dict:
    row = {"ticker": ticker, "quote_ts": day and datetime.combine(day, time())}
    return (
        row | dict.fromkeys(schemas.QUOTE_FIELDS, close) | {"volume": 1000.0, **others}
    )


def landed_row(
    ticker: str, day: date, close: float, snapshot_date: date, **others
) -> dict:
    row = {
        "ticker": ticker,
        "bar_date": day,
        **dict.fromkeys(schemas.BAR_PRICES, close),
    }
    return row | {"volume": 1000, "snapshot_date": snapshot_date, **others}


def frame(
    spark: SparkSession, rows: Sequence[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def staged(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return stage_ohlcv(frame(spark, rows, schemas.RAW_BARS))


def bars(spark: SparkSession, rows: Sequence[dict], *columns: str) -> DataFrame:
    return deduplicate_bars(staged(spark, rows), columns or ["close_price"])


def write_parquet(path: Path, rows: Sequence[dict | tuple], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)
    return str(path)


def _to_arrow_table(rows: Sequence[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
