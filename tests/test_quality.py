"""Tests that every built-in data quality check detects invalid data."""

from datetime import date

from tests.building import frame
from tests.comparing import assert_same_rows, collect_sorted_rows
from tickerloom.quality.checks import (
    EXPECTATIONS,
    all_passed,
    failing_rows,
    quality_report,
)
from tickerloom.quality.prices import quarantine_bad_bars
from tickerloom.sources.folder import DataFolder

COLUMNS = (
    "ticker string, sector string, trading_date date, open_price int, high_price int, "
    "low_price int, close_price int, volume int, daily_return_pct double, prev_close int"
)
VALID_ROW = ("AAA", "Tech", date(2024, 1, 2), 1, 1, 1, 1, 0, -0.5, 2)
ROWS_WITH_VIOLATIONS = [
    VALID_ROW,
    (*VALID_ROW[:6], 49, 0, -0.51, 100),
    *[(None,) * len(VALID_ROW)] * 3,
]


def run_quality_report(spark, rows):
    return quality_report(dict.fromkeys(EXPECTATIONS, frame(spark, rows, COLUMNS)))


def test_valid_models_pass_all_23_checks(spark):
    report = run_quality_report(spark, [VALID_ROW])
    assert report.count() == 23 and all_passed(report)


def test_every_check_counts_violations(spark):
    report = run_quality_report(spark, ROWS_WITH_VIOLATIONS)
    assert not all_passed(report)
    assert collect_sorted_rows(report, "check_name", "failures") == (
        [("not_null", 3)] * 17 + [("return_bounds", 1)] + [("unique", 2)] * 5
    )


def test_failing_rows_match_report_counts_plus_max_length_violations(spark):
    rows = [
        *ROWS_WITH_VIOLATIONS,
        ("X" * 20, "Twenty", *VALID_ROW[2:]),
        ("X" * 21, "More", *VALID_ROW[2:]),
    ]
    failures = failing_rows(dict.fromkeys(EXPECTATIONS, frame(spark, rows, COLUMNS)))
    report_counts = collect_sorted_rows(run_quality_report(spark, rows).drop("passed"))
    failure_counts = collect_sorted_rows(
        failures.groupBy("model", "check_name", "column_name").count()
    )
    assert failure_counts == sorted(
        [*report_counts, ("staged_bars", "max_length", "ticker", 1)]
    )
    assert (
        '"close_price":49'
        in failures.filter("check_name = 'return_bounds'").first().offender
    )


def test_every_raw_row_is_either_accepted_or_quarantined(spark, awkward_dir, tmp_path):
    raw = DataFolder(spark, awkward_dir).read("raw_bars")
    accepted, rejected = quarantine_bad_bars(raw, str(tmp_path))
    assert_same_rows(accepted.union(rejected.drop("reason")), raw)
    is_valid = "0 < low_px AND close_px BETWEEN low_px AND high_px AND volume >= 0 AND ticker <> ''"
    assert accepted.filter(is_valid).count() == accepted.count() > 0
