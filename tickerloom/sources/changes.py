"""Write strategies, including the range delete and upsert that plain Parquet lacks."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tickerloom.functions.dates import month_key_of
from tickerloom.sources.scratch import materialized
from tickerloom.sources.tables import BROADCAST_KEYS, REPLACE, Table


class DuplicateKeyError(ValueError):
    """Raised when a merge is ambiguous because the source contains duplicate keys."""


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``name``, without writing any data."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def materialize_table(df: DataFrame, target: Table) -> None:
    """Overwrite all of ``target`` with ``df``."""
    target.rewrite(df, target.months(), survivors=lambda existing: existing.limit(0))


def replace_date_range(
    df: DataFrame, target: Table, start: date, end: date = date.max
) -> None:
    """Overwrite the date range ``[start, end)`` from ``df``, keeping existing null-dated rows.

    The range is deleted for all tickers, including those missing from ``df``. To reload only some
    tickers, use :func:`merge_upsert`.
    """
    date_column = col(target.date_column)
    in_range = date_column.between(start, end - timedelta(days=1))
    first_month = month_key_of(start)
    last_month = month_key_of(end - timedelta(days=1))
    target.rewrite(
        df.filter(in_range),
        months=[
            month for month in target.months() if first_month <= month <= last_month
        ],
        survivors=lambda existing: existing.filter(date_column.isNull() | ~in_range),
    )


def merge_upsert(df: DataFrame, target: Table, *, check_keys: bool = True) -> None:
    """Upsert ``df`` into ``target``: replace rows with a matching key and insert the rest.

    ``df`` is computed once, and only its rows are written. ``check_keys`` can be disabled if its
    keys are unique by construction.
    """
    if check_keys:
        with materialized(df) as batch:
            if (
                not batch.groupBy(*map(expr, target.key))
                .count()
                .filter("count > 1")
                .isEmpty()
            ):
                raise DuplicateKeyError(
                    f"the rows to merge into {target.name} repeat a key"
                )
            merge_upsert(batch, target, check_keys=False)
    elif target.months():
        target.add_batch(df, lit(REPLACE))
    else:
        materialize_table(df, target)


def merge_newer(df: DataFrame, target: Table, version: Column) -> None:
    """Upsert ``df`` (one row per key), except where the existing row has a higher ``version``.

    The merge is idempotent, and the result does not depend on the order of merges.
    """
    if not target.months():
        materialize_table(df, target)
        return
    with materialized(df) as batch:
        existing = read_matching_rows(target, batch)
        newer_existing = _join_on_keys(
            existing, batch.hint("merge"), target.key, "semi", version
        )
        merge_upsert(
            anti_join_on_keys(batch, newer_existing, target.key),
            target,
            check_keys=False,
        )


def read_matching_rows(target: Table, batch: DataFrame) -> DataFrame:
    """Read the current rows of ``target`` whose keys appear in a materialized ``batch``.

    Only the batch's month partitions are read, and a small batch is broadcast.
    """
    batch_keys = batch.hint("merge") if batch.count() > BROADCAST_KEYS else batch
    return target.read(
        target.months_of(batch),
        lambda df: semi_join_on_keys(df, batch_keys, target.key),
    )


def semi_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi join ``left`` to ``right`` on the SQL expressions ``keys``, with null-safe equality."""
    return _join_on_keys(left, right, keys, "semi")


def anti_join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that :func:`semi_join_on_keys` excludes. ``right`` is never broadcast."""
    return _join_on_keys(left, right.hint("merge"), keys, "anti")


def _join_on_keys(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    version: Column | None = None,
) -> DataFrame:
    """Join on null-safe ``keys``. If given, ``version`` must also be higher on the left side."""
    columns = {f"_key_{i}": expr(key) for i, key in enumerate(keys)}
    conditions = [column.eqNullSafe(col(name)) for name, column in columns.items()]
    if version is not None:
        columns["_version"] = version
        conditions.append(version > col("_version"))
    right_keys = right.select(*[column.alias(name) for name, column in columns.items()])
    return left.join(right_keys, reduce(and_, conditions), how)
