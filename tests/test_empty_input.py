"""Tests that queries handle empty tables and loads reject an empty feed."""

import pytest

from tickerloom.cli import folder_queries
from tickerloom.operators.feed import NoQuotesError

LOADS = ["land_quote_snapshot", "reload_raw_bars", "backfill_raw_bars", "daily_run"]
FIXED_ROW_COUNTS = {
    "build_all_models": 5,
    "quality_report": 23,
    "dataset_summary": 1,
    "approx_raw_profile": 6,
}


@pytest.mark.parametrize(
    "name", [name for name in folder_queries() if name not in LOADS]
)
def test_query_runs_on_empty_tables(result_of, empty_dir, name):
    assert result_of(name, empty_dir).num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", LOADS)
def test_load_raises_on_empty_feed(result_of, empty_dir, name):
    with pytest.raises(NoQuotesError):
        result_of(name, empty_dir)
