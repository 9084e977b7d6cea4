"""Warehouse table definitions, namespaces and storage locations."""

import atexit
import re
import threading
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom import schemas
from tickerloom.functions.cleaning import CLEAN_TICKER_SQL
from tickerloom.operators.staging import HAS_KEY_SQL, stage_ohlcv, staging_select_list
from tickerloom.sources import files
from tickerloom.sources.scratch import SharedResultCache, create_scratch_dir
from tickerloom.sources.tables import Table, quote_sql_string

RAW_TABLE = "raw_bars"
SECTOR_TABLE = "ticker_sectors"
STAGED_VIEW = "staged_bars"

_RAW_KEY = (CLEAN_TICKER_SQL, "bar_date")


@dataclass(frozen=True)
class TableSpec:
    """A table's layer and schema. Tables that are ``rebuildable`` from others need no journal."""

    name: str
    layer: str
    schema: StructType
    date_column: str | None = None
    key: Sequence[str] = ()
    rebuildable: bool = False


def _build_mart_spec(name: str, base_schema: StructType) -> TableSpec:
    mart_schema = schemas.schema(base_schema, loaded_at=schemas.TIME)
    return TableSpec(
        name,
        "mart",
        mart_schema,
        "trading_date",
        base_schema.names[:2],
        rebuildable=True,
    )


TABLES = {
    spec.name: spec
    for spec in [
        TableSpec(RAW_TABLE, "raw", schemas.STORED_RAW_BARS, "bar_date", _RAW_KEY),
        TableSpec(SECTOR_TABLE, "reference", schemas.TICKER_SECTORS),
        _build_mart_spec("daily_returns", schemas.DAILY_RETURNS),
        _build_mart_spec("moving_averages", schemas.MOVING_AVERAGES),
        _build_mart_spec("volatility", schemas.VOLATILITY),
        _build_mart_spec("sector_performance", schemas.SECTOR_PERFORMANCE),
        TableSpec("rejected_sector_lines", "audit", schemas.SECTOR_LINES),
        TableSpec("missing_tickers", "audit", schemas.MISSING_TICKERS),
        TableSpec("quality_report", "audit", schemas.STORED_QUALITY_REPORT, "run_date"),
    ]
}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def scan_source(
    source: DataFrame, columns: Sequence[str] = schemas.TYPED_BARS.names
) -> DataFrame:
    """Select the required columns from a source, failing fast with a list of any missing ones."""
    missing = [name for name in columns if name not in source.columns]
    if missing:
        raise MissingColumnsError(f"the source lacks the declared columns {missing}")
    return source.select(*columns)


class Warehouse:
    """All tables under one ``root``, in the namespaces ``<name>_raw``, ``<name>_mart`` and so on.

    The files are the source of truth. A session without a metastore re-registers each table on
    first use.
    """

    def __init__(self, spark: SparkSession, root: str, name: str = "stocks"):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", name):
            raise ValueError(f"{name!r} cannot start a namespace name")
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.name = name
        self.shared = SharedResultCache()
        self._opened: dict[str, Table] = {}
        self._catalog_lock = threading.RLock()

    def read(self, name: str) -> DataFrame:
        """Read a standard table or the staged view, including its metadata columns.

        An interrupted rewrite is read as if it had been fully committed.
        """
        if name != STAGED_VIEW:
            return self._open(TABLES[name]).read()
        if (
            self._has_journal(RAW_TABLE)
            and self._open(TABLES[RAW_TABLE]).pending_change()
        ):
            return stage_ohlcv(self.read(RAW_TABLE))
        view = f"{self.name}_cleaned.{STAGED_VIEW}"
        with self._catalog_lock:
            if not self.spark.catalog.tableExists(view):
                self.publish_staged_view()
        return self.spark.table(view)

    def latest_date(self, name: str) -> date | None:
        """Return a standard table's maximum date, read from its latest non-empty partition."""
        return self._open(TABLES[name]).latest_date()

    def holds(self, spec: TableSpec) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self._path(spec))

    def table(self, spec: str | TableSpec) -> Table:
        """Return a writable table, given its spec or its name in :data:`TABLES`.

        Creates the table and its namespace if needed, and completes any interrupted change.
        """
        with self._catalog_lock:
            table = self._open(TABLES[spec] if isinstance(spec, str) else spec)
            table.finish_interrupted_change()
        return table

    def finish_interrupted_changes(self) -> None:
        """Complete interrupted rewrites of the standard tables before deriving data from them."""
        for name in (RAW_TABLE, SECTOR_TABLE):
            if self._has_journal(name):
                self.table(name)

    def link_raw_files(self, path: str) -> str:
        """Register another system's raw bars as an external table and return its name."""
        source = scan_source(self.spark.read.parquet(path), schemas.RAW_BARS.names)
        name = f"{self._namespace('raw')}.linked_bars"
        self.spark.sql(
            f"CREATE TABLE {name} ({source.schema.toDDL()}) "
            f"USING parquet LOCATION {quote_sql_string(files.qualify_path(self.spark, path))}"
        )
        return name

    def publish_staged_view(self, raw_table: str | None = None) -> None:
        """Create the cleaned view that the marts read, over the raw table or a compatible one."""
        raw_table = raw_table or self._open(TABLES[RAW_TABLE]).name
        raw_df = self.spark.table(raw_table)
        scan_source(raw_df, schemas.RAW_BARS.names)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self._namespace('cleaned')}.{STAGED_VIEW} AS "
            f"SELECT {', '.join(staging_select_list(raw_df.columns))} "
            f"FROM {raw_table} WHERE {HAS_KEY_SQL}"
        )

    def state_path(self, name: str) -> str:
        """Return the path for a job's state or streaming checkpoint."""
        return f"{self.root}/state/{name}"

    def _open(self, spec: TableSpec) -> Table:
        with self._catalog_lock:
            if spec.name not in self._opened:
                self._opened[spec.name] = Table(
                    self.spark,
                    name=f"{self._namespace(spec.layer)}.{spec.name}",
                    path=self._path(spec),
                    schema=spec.schema,
                    date_column=spec.date_column,
                    key=spec.key,
                    journal=None if spec.rebuildable else self._journal(spec.name),
                ).create()
            return self._opened[spec.name]

    def _namespace(self, layer: str) -> str:
        namespace = f"{self.name}_{layer}"
        location = quote_sql_string(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}")
        return namespace

    def _path(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def _has_journal(self, name: str) -> bool:
        return files.exists(self.spark, self._journal(name))

    def _journal(self, name: str) -> str:
        return self.state_path(f"journals/{name}")


class ScratchWarehouse(Warehouse):
    """An empty, temporary warehouse for trial runs, deleted on application exit."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark,
            create_scratch_dir(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:12]}",
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._drop_namespaces_unless_stopped)

    def drop_namespaces(self) -> None:
        """Drop this run's namespaces from the catalog. Call this before stopping the session."""
        for database in self.spark.catalog.listDatabases(f"{self.name}_*"):
            self.spark.sql(f"DROP DATABASE {database.name} CASCADE")

    def _drop_namespaces_unless_stopped(self) -> None:
        if SparkSession.getActiveSession() is not None:
            self.drop_namespaces()
