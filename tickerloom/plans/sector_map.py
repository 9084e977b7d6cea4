"""Load the sector map, and restate sector history when it changes."""

import logging

from pyspark.sql import DataFrame

from tickerloom.plans.marts import SECTOR_PERFORMANCE, mark_stale
from tickerloom.sources.changes import materialize_table
from tickerloom.sources.sector_file import parse_sector_lines
from tickerloom.sources.warehouse import SECTOR_TABLE, Warehouse

log = logging.getLogger(__name__)


def store_sector_map(warehouse: Warehouse, sectors: DataFrame) -> None:
    """Overwrite the sector table. The sector mart is rebuilt on its next refresh."""
    mark_stale(warehouse, SECTOR_TABLE)
    materialize_table(sectors, warehouse.table(SECTOR_TABLE))


def load_sector_seed(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Overwrite the sector table with the valid CSV ``lines`` and return the rejected ones.

    Rejected lines are also stored with their ``line_id`` in the audit namespace until the next load.
    """
    sectors_df, rejected_df = parse_sector_lines(lines)
    audit_table = warehouse.table("rejected_sector_lines")
    materialize_table(rejected_df, audit_table)
    store_sector_map(warehouse, sectors_df)
    if count := audit_table.read().count():
        log.warning(
            "%d lines of the sector file were rejected; see %s", count, audit_table.name
        )
    return audit_table.read().select(*audit_table.schema.names)


def remap_sectors(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load a new version of the sector file and restate the sector mart's full history.

    Sector-date rows that no longer have any tickers are removed. Returns the rejected lines.
    """
    rejected_df = load_sector_seed(warehouse, lines)
    SECTOR_PERFORMANCE.build(warehouse)
    return rejected_df
