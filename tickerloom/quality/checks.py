"""Standard data quality checks, with reports of failing rows and failure counts."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    shiftright,
    struct,
    to_json,
    unix_date,
    when,
)

from tickerloom.functions.cleaning import any_null
from tickerloom.functions.prices import RETURN_LIMIT, is_jump
from tickerloom.operators.sectors import SECTOR_KEY
from tickerloom.operators.staging import OHLCV
from tickerloom.schemas import BAR_KEY

# Maximum symbol length that downstream systems accept. Longer ones are reported but still loaded.
MAX_TICKER_LENGTH = 20
# Keys are counted in blocks of 2**4 days.
_BLOCK_BITS = 4


@dataclass(frozen=True)
class Expectations:
    """A model's constraints: unique non-null key, non-null ``required`` columns, bounded returns."""

    key: Sequence[str]
    required: Sequence[str] = ()
    bounded_returns: Sequence[str] = ()


EXPECTATIONS = {
    "staged_bars": Expectations(BAR_KEY, OHLCV),
    "daily_returns": Expectations(BAR_KEY, ["close_price"], ["daily_return_pct"]),
    "moving_averages": Expectations(BAR_KEY, ["close_price"]),
    "volatility": Expectations(BAR_KEY),
    "sector_performance": Expectations(SECTOR_KEY),
}


def check_not_null(
    df: DataFrame, columns: Sequence[str], key: Sequence[str] = BAR_KEY
) -> DataFrame:
    """Return the ``key`` and ``column_name`` of every null in ``columns``."""
    null_cols = array_compact(array(*[when(isnull(name), name) for name in columns]))
    return df.filter(any_null(columns)).select(
        *key, explode(null_cols).alias("column_name")
    )


def check_unique_key(df: DataFrame, key: Sequence[str] = BAR_KEY) -> DataFrame:
    """Return duplicate keys. A ``variant_count`` of 1 means the rows are exact duplicates."""
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("copies"))
    return (
        variants_df.groupBy(*key)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(col("row_count") > 1)
    )


def check_return_bounds(
    returns_df: DataFrame, limit: float = RETURN_LIMIT
) -> DataFrame:
    """Return the bars that moved by more than ``limit``. A move of exactly the limit passes."""
    jumps_df = returns_df.filter(is_jump(limit=limit))
    return jumps_df.select(*BAR_KEY, "close_price", "prev_close", "daily_return_pct")


def quality_report(
    models: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = EXPECTATIONS,
) -> DataFrame:
    """Return one row per check with its failure count, scanning each model only once."""
    count_dfs = [
        _count_failures(models[name], constraints).select(lit(name).alias("model"), "*")
        for name, constraints in expectations.items()
    ]
    return reduce(DataFrame.unionByName, count_dfs).withColumn(
        "passed", col("failures") == 0
    )


def failing_rows(
    models: Mapping[str, DataFrame],
    expectations: Mapping[str, Expectations] = EXPECTATIONS,
) -> DataFrame:
    """Return one row per failure counted in the report, with the failing row or key as JSON.

    Staged tickers longer than :data:`MAX_TICKER_LENGTH` characters are also listed, once each.
    """
    failure_dfs = []

    def add_failures(model: str, check: str, column: str, failed_df: DataFrame) -> None:
        row_json = to_json(struct("*"), {"ignoreNullFields": "false"})
        labelled_df = failed_df.select(*map(lit, (model, check, column)), row_json)
        failure_dfs.append(
            labelled_df.toDF("model", "check_name", "column_name", "offender")
        )

    for name, constraints in expectations.items():
        df = models[name]
        duplicates_df = df.groupBy(*constraints.key).count().filter(col("count") > 1)
        add_failures(name, "unique", ",".join(constraints.key), duplicates_df)
        for column in [*constraints.key, *constraints.required]:
            add_failures(name, "not_null", column, df.filter(isnull(column)))
        for column in constraints.bounded_returns:
            add_failures(name, "return_bounds", column, check_return_bounds(df))
    long_tickers_df = models["staged_bars"].filter(length("ticker") > MAX_TICKER_LENGTH)
    add_failures(
        "staged_bars", "max_length", "ticker", long_tickers_df.groupBy("ticker").count()
    )
    return reduce(DataFrame.unionByName, failure_dfs)


def all_passed(report_df: DataFrame) -> bool:
    return report_df.filter(~col("passed")).isEmpty()


def _count_failures(df: DataFrame, constraints: Expectations) -> DataFrame:
    group_cols, rows_per_key = _key_block_aggregation(df, constraints.key)
    duplicate_key_count = sum((count > 1).cast("bigint") for count in rows_per_key)
    failures_per_block = {
        ("unique", ",".join(constraints.key)): duplicate_key_count,
        **{
            ("not_null", c): count_if(isnull(c))
            for c in [*constraints.key, *constraints.required]
        },
        **{
            ("return_bounds", c): count_if(is_jump())
            for c in constraints.bounded_returns
        },
    }
    block_counts_df = df.groupBy(*group_cols).agg(
        *[
            count.alias(f"check_{i}")
            for i, count in enumerate(failures_per_block.values())
        ]
    )
    check_results = [
        struct(
            lit(check).alias("check_name"),
            lit(column).alias("column_name"),
            coalesce(F.sum(f"check_{i}"), lit(0)).alias("failures"),
        )
        for i, (check, column) in enumerate(failures_per_block)
    ]
    return block_counts_df.agg(array(*check_results).alias("outcomes")).select(
        inline("outcomes")
    )


def _key_block_aggregation(
    df: DataFrame, key: Sequence[str]
) -> tuple[list[Column | str], list[Column]]:
    """Return the grouping columns and the aggregates that count rows per key within each group.

    Nearly all keys are unique, so grouping by key would hold a task's entire input in memory. Keys
    that end in a date are instead grouped into blocks of consecutive days, with one counter per day.
    """
    *prefix_cols, last_col = key
    if df.select(last_col).dtypes[0][1] != "date":
        return [*key], [F.count("*")]
    epoch_day = unix_date(col(last_col))
    # Null dates form their own block, in which they all count as one key.
    block_offset = coalesce(epoch_day, lit(0)).bitwiseAND(2**_BLOCK_BITS - 1)
    counters = [count_if(block_offset == n) for n in range(2**_BLOCK_BITS)]
    return [*prefix_cols, shiftright(epoch_day, _BLOCK_BITS)], counters
