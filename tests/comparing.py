"""Compare results as multisets of rows: doubles within a 1e-9 tolerance, other types exactly."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tickerloom.specs import prepend_shared_ctes

TABLES = [
    "raw_bars",
    "quote_feed",
    "wide_quotes",
    "landed_bars",
    "ticker_sectors",
    "sector_lines",
    "ticker_lists",
]


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def query_reference_input(query: str, data_dir: str) -> pd.DataFrame:
    """Load input for a brute-force reference implementation using DuckDB instead of Spark."""
    return run_sql(prepend_shared_ctes(query), data_dir).to_pandas()


def return_matrix(data_dir: str, min_returns: int = 60) -> pd.DataFrame:
    """Pivot ``ordinary_returns`` into a date-by-ticker matrix, with NaN for missing returns."""
    returns = query_reference_input("FROM ordinary_returns", data_dir)
    matrix = returns.pivot(
        index="trading_date", columns="ticker", values="daily_return_pct"
    )
    return (
        matrix.dropna(axis="columns", thresh=min_returns).dropna(how="all").sort_index()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} instead of {wanted}"
    assert actual.num_rows == expected.num_rows


def collect_sorted_rows(df: DataFrame, *columns: str, places: int = 6) -> list[tuple]:
    """Collect sorted tuples (nulls first, doubles rounded) to compare with expected literals."""
    selected_df = df.select(*columns or df.columns)
    return [
        tuple(
            round(value, places) if isinstance(value, float) else value for value in row
        )
        for row in sorted(
            selected_df.collect(), key=lambda r: [(v is not None, v) for v in r]
        )
    ]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
