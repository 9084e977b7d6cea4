"""Tests for table writes: overwrite, upsert and append semantics, and failure recovery."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.building import frame, raw_row
from tests.comparing import collect_sorted_rows
from tickerloom.schemas import DATE, INT, RAW_BARS, TEXT, schema
from tickerloom.sources import scratch
from tickerloom.sources.changes import (
    DuplicateKeyError,
    materialize_table,
    merge_newer,
    merge_upsert,
    replace_date_range,
)
from tickerloom.sources.tables import DELETE, Table
from tickerloom.sources.warehouse import ScratchWarehouse, TableSpec, Warehouse

COLUMNS = schema(key=TEXT, day=DATE, value=INT)
NUMBERS = TableSpec("numbers", "raw", COLUMNS, "day", key=["key", "day"])
JAN, FEB, MAR, APR = (date(2024, month, 15) for month in (1, 2, 3, 4))
STORED_ROWS = [
    (None, FEB, 0),
    ("a", None, 1),
    ("a", JAN, 2),
    ("a", FEB, 3),
    ("b", MAR, 4),
    ("b", APR, 5),
]


@pytest.fixture
def table(spark, warehouse):
    numbers_table = warehouse.table(NUMBERS)
    materialize_table(frame(spark, STORED_ROWS, COLUMNS), numbers_table)
    return numbers_table


def content(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), *COLUMNS.names)


def get_table_dir(table, suffix: str = "") -> Path:
    return Path(table.path.removeprefix("file:") + suffix)


def list_partition_files(table, day: date) -> set[str]:
    return {
        path.name
        for path in get_table_dir(table).glob(f"month_key={day:%Y%m}/*.parquet")
    }


def test_replace_date_range_covers_all_keys_and_excludes_end_and_null_dates(
    spark, table
):
    files_before = list_partition_files(table, JAN)
    for _ in range(2):
        replace_date_range(frame(spark, [("c", FEB, 9)] * 2, COLUMNS), table, FEB, APR)
        retained_rows = [("a", None, 1), ("a", JAN, 2), ("b", APR, 5)]
        assert content(table) == retained_rows + [("c", FEB, 9)] * 2
    assert list_partition_files(table, JAN) == files_before


def test_full_overwrite_drops_partitions_missing_from_input(spark, table):
    materialize_table(frame(spark, [("c", FEB, 9)], COLUMNS), table)
    assert content(table) == [("c", FEB, 9)]
    assert table.latest_date() == FEB


def test_upsert_updates_and_inserts_without_deleting(spark, table):
    files_before = list_partition_files(table, FEB)
    merge_upsert(frame(spark, [(None, FEB, 7), ("c", FEB, None)], COLUMNS), table)
    assert content(table) == [(None, FEB, 7), *STORED_ROWS[1:], ("c", FEB, None)]
    assert files_before and list_partition_files(table, FEB) == files_before
    assert collect_sorted_rows(spark.table(table.name), *COLUMNS.names) == content(
        table
    )


def test_upserts_and_appends_apply_in_order_and_survive_compaction(
    spark, warehouse, table
):
    for value in (7, 8):
        merge_upsert(
            frame(spark, [("a", JAN, value), ("a", None, value)], COLUMNS), table
        )
        table.append(frame(spark, [("a", JAN, -value)], COLUMNS))
    table.add_batch(frame(spark, [("b", APR, None)], COLUMNS), lit(DELETE))
    expected = [
        STORED_ROWS[0],
        ("a", None, 8),
        ("a", JAN, -8),
        ("a", JAN, 8),
        *STORED_ROWS[3:5],
    ]
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again").table(
        NUMBERS
    )
    assert (
        content(table) == content(reopened) == expected and table.latest_date() == MAR
    )
    table.settle()
    assert content(table) == expected and not [
        *get_table_dir(table, "_batches").rglob("*.parquet")
    ]
    merge_upsert(frame(spark, [("b", MAR, 0)], COLUMNS), table)
    replace_date_range(frame(spark, [], COLUMNS), table, JAN, MAR)
    assert content(table) == [("a", None, 8), ("b", MAR, 0)]


def test_upsert_rejects_duplicate_keys(spark, table):
    with pytest.raises(DuplicateKeyError):
        merge_upsert(frame(spark, [("a", JAN, 7), ("a", JAN, 8)], COLUMNS), table)
    assert content(table) == STORED_ROWS


def test_older_version_does_not_overwrite_newer_version(spark, table):
    merge_newer(
        frame(spark, [("a", JAN, 1), ("a", FEB, 9)], COLUMNS), table, col("value")
    )
    assert content(table) == [*STORED_ROWS[:3], ("a", FEB, 9), *STORED_ROWS[4:]]


@pytest.mark.parametrize(
    "change",
    [
        materialize_table,
        lambda df, table: replace_date_range(df, table, JAN, APR),
        lambda df, table: merge_upsert(df, table),
        lambda df, table: table.append(df),
    ],
    ids=["full", "range", "merge", "append"],
)
def test_failed_write_leaves_table_unchanged(spark, table, change):
    failing_df = spark.range(8, numPartitions=8).select(
        col("id").cast("string").alias("key"),
        lit(FEB).alias("day"),
        when(col("id") < 7, 1).otherwise(raise_error("disk on fire")).alias("value"),
    )
    with pytest.raises(Exception, match="disk on fire"):
        change(failing_df, table)
    assert content(table) == STORED_ROWS


def test_interrupted_multi_partition_write_reads_consistently_and_recovers(
    spark, warehouse, monkeypatch
):
    def make_bars(ticker: str, *days: date):
        return frame(spark, [raw_row(ticker, day, 1) for day in days], RAW_BARS)

    raw = warehouse.table("raw_bars")
    materialize_table(make_bars("OLD", JAN, FEB), raw)
    merge_upsert(make_bars("MERGED", FEB, APR), raw)
    replace_months = Table._replace_months

    def drop_february_then_fail(target, df, months):
        replace_months(target, df.filter(f"bar_date = '{MAR}'"), [202402])
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_replace_months", drop_february_then_fail)
        replace_date_range(make_bars("NEW", FEB, MAR), raw, FEB, APR)
    restarted = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    expected = [("MERGED", APR), ("NEW", FEB), ("NEW", MAR), ("OLD", JAN)]
    assert (
        collect_sorted_rows(restarted.read("raw_bars"), "ticker", "bar_date")
        == expected
    )
    assert (
        collect_sorted_rows(restarted.read("staged_bars"), "ticker", "trading_date")
        == expected
    )
    assert raw.pending_change()
    assert (
        collect_sorted_rows(restarted.table("raw_bars").read(), "ticker", "bar_date")
        == expected
    )
    assert not raw.pending_change()


def test_two_warehouses_cannot_share_a_name(spark, warehouse, table, tmp_path):
    assert (
        content(Warehouse(spark, f"{warehouse.root}/", warehouse.name).table(NUMBERS))
        == STORED_ROWS
    )
    with pytest.raises(ValueError, match="already names a table"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name).table(NUMBERS)


def test_new_catalog_discovers_existing_files(spark, warehouse, table):
    replace_date_range(frame(spark, [], COLUMNS), table, MAR, APR)
    reopened = Warehouse(spark, warehouse.root, f"{warehouse.name}_again")
    assert content(reopened.table(NUMBERS)) == content(table)


def test_scratch_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_dropping_scratch_namespaces_restores_catalog(spark):
    databases_before = spark.catalog.listDatabases()
    scratch_warehouse = ScratchWarehouse(spark)
    scratch_warehouse.publish_staged_view()
    assert len(spark.catalog.listDatabases()) == len(databases_before) + 2
    scratch_warehouse.drop_namespaces()
    assert spark.catalog.listDatabases() == databases_before


def test_local_session_defaults_to_temporary_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(scratch.tempfile, "tempdir", str(tmp_path))
    dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(sparkContext=sc, conf={})
    assert (
        scratch.get_checkpoint_dir(session)
        == scratch.get_checkpoint_dir(session)
        == dirs[1]
    )
    assert Path(dirs[1]).parent == tmp_path


def test_cluster_session_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
