"""Parquet tables partitioned by month. Each table supports one writer at a time.

Upserts use merge-on-read, so their cost scales with the incoming data: rows are appended as a new
batch, committed atomically by a rename. The table's name refers to a view that filters out rows
superseded by a later batch with the same key.

A rewrite replaces whole monthly partitions and compacts all batches into them. It is a single
dynamic partition overwrite, which commits only after every task has succeeded. The commit itself
swaps partitions one at a time, so a table that cannot be rebuilt from others first stages the new
data in its journal directory. If the application crashes mid-commit, readers load those partitions
from the journal and the next writer completes the change, which makes the rewrite atomic.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tickerloom.functions.dates import MONTH_KEY, UNDATED, WRITTEN_AT, month_key
from tickerloom.sources import files

log = logging.getLogger(__name__)

# Batch row actions: append to, replace, or delete the earlier rows with the same key.
ADD, REPLACE, DELETE = "add", "replace", "delete"

# Spark estimates broadcast size from file size, where sorted keys compress very well, and then
# builds the relation in memory. So count the keys, and use a shuffle join above this threshold.
BROADCAST_KEYS = 100_000
_AFFECTED_KEY_BITS = 2**24

RowFilter = Callable[[DataFrame], DataFrame]


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Table:
    """A catalog table whose files are sorted by its first two columns.

    Without a ``date_column`` it has a single partition. Merges require a ``key``: a list of SQL
    expressions, compared with null-safe equality, that includes the date column if there is one.
    """

    spark: SparkSession
    name: str
    path: str
    schema: StructType
    date_column: str | None = None
    key: Sequence[str] = ()
    journal: str | None = None

    def create(self) -> "Table":
        """Register the table if it is not in the catalog, and recover partitions from its path."""
        if not self.spark.catalog.tableExists(self._settled):
            self._register(
                self._settled, self.path, self.schema.toDDL(), [MONTH_KEY], "DYNAMIC"
            )
        elif (location := self._registered_path()) != files.qualify_path(
            self.spark, self.path
        ):
            raise ValueError(f"{self.name} already names a table in {location}")
        if files.exists(self.spark, self.path):
            self.spark.catalog.recoverPartitions(self._settled)
        self._publish()
        return self

    def read(
        self, months: Collection[int] | None = None, only: RowFilter = _keep_all_rows
    ) -> DataFrame:
        """Return the current rows with their partition key and file modification time.

        ``months`` limits the partitions read. ``only`` may filter rows by key, and is applied
        before superseded rows are removed.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            return only(
                rows if months is None else rows.filter(col(MONTH_KEY).isin(*months))
            )

        if change := self.pending_change():
            base_df = self.spark.sql(self._scan_sql(self._settled))
            journal_df = self._saved_content(change)
            rewritten_df = journal_df.select(
                "*", self._month(), "_metadata.file_modification_time"
            )
            return apply_filters(
                base_df.filter(col(MONTH_KEY).isin(change["kept"])).union(rewritten_df)
            )
        if (months is None and only is _keep_all_rows) or not self._last_batch():
            return apply_filters(self.spark.table(self.name))
        versions = apply_filters(self.spark.sql(self._versions_sql()))
        return self.spark.sql(self._current_sql("TABLE {versions}"), versions=versions)

    def months(self) -> set[int]:
        """Return the partitions registered in the catalog, without scanning any data."""
        return self._months_in(self._settled) | self._unsettled_months()

    def months_of(self, rows: DataFrame) -> set[int]:
        """Return the distinct partition values of ``rows``."""
        return {month for (month,) in rows.select(self._month()).distinct().collect()}

    def latest_date(self) -> date | None:
        """Return the maximum stored date, read from the latest non-empty partition."""
        for month in sorted(self.months(), reverse=True):
            if max_date := self.read({month}).agg(F.max(self.date_column)).first()[0]:
                return max_date
        return None

    def append(self, rows: DataFrame) -> None:
        """Append rows, filling missing columns with null."""
        if self._last_batch():
            self.add_batch(rows, lit(ADD))
        else:
            self._write(self._balanced(self._conform(rows)), overwrite=False)

    def add_batch(self, rows: DataFrame, action: Column) -> None:
        """Write a batch of add, replace or delete records without modifying existing files."""
        staging_dir = f"{self._batches_path}/_incoming-{uuid.uuid4().hex}"
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        try:
            sorted_df = self._arranged(
                self._balanced(self._conform(rows, action.alias("action")))
            )
            sorted_df.write.partitionBy(MONTH_KEY).parquet(
                staging_dir, compression=files.COMPRESSION
            )
            if any(
                name.startswith(MONTH_KEY)
                for name in files.list_folder(self.spark, staging_dir)
            ):
                batch_dir = f"{self._batches_path}/batch_no={self._last_batch() + 1}"
                files.rename(self.spark, staging_dir, batch_dir)
                self._publish()
        finally:
            file_system.delete(hadoop_path, True)

    def rewrite(
        self, new_rows: DataFrame, months: Collection[int], survivors: RowFilter
    ) -> None:
        """Overwrite ``months`` with ``survivors(existing rows)`` plus ``new_rows``.

        ``new_rows`` must belong to these partitions or to ones that do not exist yet. They are
        not shuffled: each task writes one file per month present in its data.
        """
        months = {*months, *self._unsettled_months()}
        content = self._conform(new_rows)
        existing_months = self.months()
        if months & existing_months:
            content = self._balanced(self._conform(survivors(self.read(months)))).union(
                content
            )
        if self.journal and existing_months:
            self._replace_months_through_journal(content, months)
        else:
            self._replace_months(content, months)

    def settle(self) -> None:
        """Compact the batches into the base table, so reads no longer need to merge them."""
        if self._last_batch():
            self.rewrite(self.spark.range(0), months=(), survivors=_keep_all_rows)

    def pending_change(self) -> dict:
        """Return the journal entry for a rewrite with an incomplete commit, or an empty dict."""
        return (
            files.read_json_state(self.spark, self._pending_note())
            if self.journal
            else {}
        )

    def finish_interrupted_change(self) -> None:
        """Replay the pending change that an earlier job recorded in the journal, if any."""
        if change := self.pending_change():
            self._apply(change)
            log.warning(
                "finished a change to %s; %s can now go", self.name, change["content"]
            )

    @property
    def _settled(self) -> str:
        return f"{self.name}_settled"

    @property
    def _batches(self) -> str:
        return f"{self.name}_batches"

    @property
    def _batches_path(self) -> str:
        return f"{self.path}_batches"

    def _last_batch(self) -> int:
        listing = (
            " ".join(files.list_folder(self.spark, self._batches_path))
            if self.key
            else ""
        )
        return max(map(int, re.findall(r"batch_no=(\d+)", listing)), default=0)

    def _unsettled_months(self) -> set[int]:
        return self._months_in(self._batches) if self._last_batch() else set()

    def _months_in(self, table: str) -> set[int]:
        partitions = self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        return {int(spec.rpartition("=")[2]) for (spec,) in partitions}

    def _publish(self) -> None:
        view_sql = self._scan_sql(self._settled)
        if self._last_batch():
            columns = f"{self.schema.toDDL()}, action STRING"
            partition_cols = ["batch_no", MONTH_KEY]
            self._register(
                self._batches, self._batches_path, columns, partition_cols, "STATIC"
            )
            self.spark.catalog.recoverPartitions(self._batches)
            view_sql = self._current_sql(self._versions_sql())
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {view_sql}")

    def _scan_sql(self, table: str, *extra_cols: str) -> str:
        written_at_sql = f"_metadata.file_modification_time AS {WRITTEN_AT}"
        columns = ", ".join(
            [*self.schema.names, MONTH_KEY, written_at_sql, *extra_cols]
        )
        # Spark only estimates a partitioned table's size, and so can broadcast it, after pruning.
        return f"SELECT {columns} FROM {table} WHERE {MONTH_KEY} IS NOT NULL"

    def _versions_sql(self) -> str:
        """Build SQL for all row versions, with ``_exposed`` marking those that may be superseded.

        The flag depends only on the partition. Rows in the latest batch, or in a month with no
        batch rows, cannot be superseded.
        """
        last_batch = self._last_batch()
        base_flag = (
            f"{_build_in_predicate(MONTH_KEY, self._unsettled_months())} AS _exposed"
        )
        batch_flag = (
            f"{_build_in_predicate('batch_no', range(1, last_batch))} AS _exposed"
        )
        base_sql = self._scan_sql(
            self._settled, "0 AS batch_no", f"'{ADD}' AS action", base_flag
        )
        batches_sql = self._scan_sql(self._batches, "batch_no", "action", batch_flag)
        # A newer batch would invalidate these flags, so exclude it until the view is replaced.
        return f"{base_sql} UNION ALL {batches_sql} AND batch_no <= {last_batch}"

    def _current_sql(self, versions: str) -> str:
        join_keys = {f"_key_{index}": key for index, key in enumerate(self.key)}
        columns = ", ".join([*self.schema.names, MONTH_KEY, WRITTEN_AT])

        def build_anti_join_sql(rows: str, hint: str = "") -> str:
            return f"""
                SELECT {hint} {columns} FROM ({rows}) ANTI JOIN (
                    SELECT {", ".join(f"{key} AS {name}" for name, key in join_keys.items())},
                        batch_no AS _superseded_in
                    FROM ({versions}) WHERE action <> '{ADD}'
                ) later ON {" AND ".join(f"({key}) <=> {name}" for name, key in join_keys.items())}
                    AND batch_no < _superseded_in
                WHERE action <> '{DELETE}'
            """

        superseding_df = self.spark.table(self._batches).filter(col("action") != ADD)
        if superseding_df.count() <= BROADCAST_KEYS:
            return build_anti_join_sql(versions)
        flagged_sql = self._flagged_sql(versions)
        affected_sql = build_anti_join_sql(
            f"SELECT * FROM ({flagged_sql}) WHERE _touched", "/*+ MERGE(later) */"
        )
        unaffected_sql = f"SELECT {columns} FROM ({flagged_sql}) WHERE NOT _touched AND action <> '{DELETE}'"
        return f"{unaffected_sql} UNION ALL {affected_sql}"

    def _flagged_sql(self, versions: str) -> str:
        """Build SQL that adds a ``_touched`` flag. Unflagged rows are current and skip the shuffle.

        Each superseding row hashes its first key expression and month into a fixed-size bitmap.
        A hash collision only costs an unnecessary comparison against the batch keys.
        Filtering on ``_touched`` prunes the scan to the ``_exposed`` partitions.
        """
        bit_index = f"pmod(hash({self.key[0]}, {MONTH_KEY}), {_AFFECTED_KEY_BITS})"
        word_index = f"{bit_index} div 64"
        bit_mask = f"shiftleft(1L, {bit_index} % 64)"
        return f"""
            SELECT /*+ BROADCAST(bitmap) */ *,
                _exposed AND (coalesce(_bits, 0) & {bit_mask}) <> 0 AS _touched
            FROM ({versions}) LEFT JOIN (
                SELECT {word_index} AS _word, bit_or({bit_mask}) AS _bits
                FROM ({versions}) WHERE action <> '{ADD}' GROUP BY {word_index}
            ) bitmap ON {word_index} = _word
        """

    def _replace_months_through_journal(
        self, content: DataFrame, months: set[int]
    ) -> None:
        staging_dir = f"{self.journal}/{uuid.uuid4().hex}"
        change = {
            "content": staging_dir,
            "months": [*months],
            "kept": [*self.months() - months],
        }
        content.write.parquet(staging_dir, compression=files.COMPRESSION)
        files.write_json_state(self.spark, self._pending_note(), change)
        self._apply(change)
        file_system, hadoop_path = files.resolve_hadoop_path(self.spark, staging_dir)
        file_system.delete(hadoop_path, True)

    def _apply(self, change: dict) -> None:
        self._replace_months(self._saved_content(change), change["months"])
        files.write_json_state(self.spark, self._pending_note(), {})

    def _saved_content(self, change: dict) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(change["content"])

    def _pending_note(self) -> str:
        return f"{self.journal}/pending.json"

    def _replace_months(self, content: DataFrame, months: Collection[int]) -> None:
        def find_partition_file(month: int) -> str | None:
            partition_dir = f"{self.path}/{MONTH_KEY}={month}"
            return next(
                (
                    f"{partition_dir}/{name}"
                    for name in files.list_folder(self.spark, partition_dir)
                ),
                None,
            )

        old_files = {
            month: path for month in months if (path := find_partition_file(month))
        }
        self._write(content, overwrite=True)
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        for month in (
            month for month, path in old_files.items() if files.exists(self.spark, path)
        ):
            self.spark.sql(
                f"INSERT OVERWRITE {self._settled} PARTITION ({MONTH_KEY}={month}) TABLE {{none}}",
                none=self._conform(self.spark.range(0)),
            )
        if self._last_batch():
            empty_df = self._conform(
                self.spark.range(0), lit(ADD), lit(0), lit(UNDATED)
            )
            empty_df.write.insertInto(self._batches, overwrite=True)
            self._publish()

    def _write(self, rows: DataFrame, overwrite: bool) -> None:
        self._arranged(rows).write.insertInto(self._settled, overwrite)
        # A stream writes through its own session, which leaves this session's file listing stale.
        self.spark.catalog.refreshTable(self._settled)

    def _balanced(self, rows: DataFrame) -> DataFrame:
        # Rebalancing splits large partitions across tasks and coalesces small ones, so frequent
        # small writes do not accumulate small files.
        rebalance_col = MONTH_KEY if self.date_column else self.schema.names[0]
        rebalanced_df = rows.withColumn(MONTH_KEY, self._month()).hint(
            "rebalance", rebalance_col
        )
        return rebalanced_df.drop(MONTH_KEY)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        # Sorting by key improves compression, enables data skipping for single-ticker scans, and
        # makes the downstream sort in the marts cheaper.
        with_month_df = rows.withColumn(MONTH_KEY, self._month())
        return with_month_df.sortWithinPartitions(MONTH_KEY, *self.schema.names[:2])

    def _month(self) -> Column:
        return month_key(self.date_column) if self.date_column else lit(UNDATED)

    def _conform(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        exprs = dict.fromkeys(self.schema.names, "NULL") | {
            name: name for name in rows.columns
        }
        types = {field.name: field.dataType.simpleString() for field in self.schema}
        casts = [
            f"CAST({exprs[name]} AS {data_type}) {name}"
            for name, data_type in types.items()
        ]
        return rows.select(*map(expr, casts), *extra_cols)

    def _register(
        self, name: str, path: str, columns: str, partition_cols: list[str], mode: str
    ) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
            f"OPTIONS (partitionOverwriteMode '{mode}', compression '{files.COMPRESSION}') "
            f"PARTITIONED BY ({', '.join(f'{column} INT' for column in partition_cols)}) "
            f"LOCATION {quote_sql_string(path)}"
        )

    def _registered_path(self) -> str:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._settled}").collect()
        return files.qualify_path(
            self.spark, next(row[1] for row in details if row[0] == "Location")
        )


def _build_in_predicate(column: str, values: Collection[int]) -> str:
    return f"{column} IN ({', '.join(map(str, sorted(values)))})" if values else "false"


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
