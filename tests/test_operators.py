"""Tests for the distributed operators against simple single-node reference implementations."""

import statistics
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import asc, desc_nulls_last, row_number, spark_partition_id

from tests.building import frame, weekdays
from tests.comparing import assert_same_rows, collect_sorted_rows
from tickerloom.operators.components import connected_components
from tickerloom.operators.ranking import number_rows
from tickerloom.operators.rolling import rolling_covariances
from tickerloom.operators.salting import salted_join
from tickerloom.operators.series import map_series, pack_series
from tickerloom.operators.tiles import map_tiles

SERIES_SCHEMA = "ticker string, trading_date date, x double"
DAYS = weekdays(date(2024, 1, 1), 80)


def rolling_variances(spark, series: list[list], window_size: int) -> list[list]:
    rows = [
        (str(i), day, x)
        for i, values in enumerate(series)
        for day, x in zip(DAYS, values)
    ]
    result = rolling_covariances(
        frame(spark, rows, SERIES_SCHEMA), {"v": ("x", "x", window_size)}, bound=64
    )
    result_rows = result.orderBy("trading_date").collect()
    return [
        [row.v for row in result_rows if row.ticker == str(i)]
        for i in range(len(series))
    ]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.none() | st.floats(-64, 64), max_size=80), min_size=8, max_size=12
    ),
    st.sampled_from([2, 7, 30, 31, 32, 64]),
)
@example([[64.0, -64.0] * 40, [-64.0] * 80, [64 - 2**-46, -64.0] * 40], 31)
def test_rolling_variance_matches_sliding_window(spark, series, window_size):
    for values, actual in zip(series, rolling_variances(spark, series, window_size)):
        windows = [
            values[max(0, end + 1 - window_size) : end + 1]
            for end in range(len(values))
        ]
        non_null_windows = [[x for x in values if x is not None] for values in windows]
        expected = [
            statistics.stdev(values) if len(values) > 1 else None
            for values in non_null_windows
        ]
        assert [v and abs(v) ** 0.5 for v in actual] == pytest.approx(
            expected, abs=1e-12
        )


def test_rolling_variance_has_no_residual_error_after_spike_leaves_window(spark):
    baseline = [0.013, -0.002, 0.0071] * 3 + [0.1] * 7
    with_spike, without_spike = rolling_variances(
        spark, [[41.4, -41.4, *baseline], [None, None, *baseline]], 7
    )
    assert with_spike[8:] == without_spike[8:]
    assert with_spike[-1] == 0


@pytest.mark.parametrize("within", [[], ["group"]])
def test_number_rows_matches_window_row_number_across_many_files(
    spark, configure, within
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.files.maxRecordsPerFile": "9",
        }
    )
    df = spark.range(1000).selectExpr(
        "id", "nullif(least(id % 9, 3), 2) AS group", "nullif(id % 7, 0) AS x"
    )
    order = [desc_nulls_last("x"), asc("id")]
    expected_rank = (
        row_number().over(Window.partitionBy(*within).orderBy(*order)).cast("bigint")
    )
    assert_same_rows(
        number_rows(df, order, within), df.withColumn("rank_no", expected_rank)
    )


def test_salted_join_matches_inner_join_and_distributes_skewed_key(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    keys = ["HOT", "HOT", "COLD", "IDLE", None]
    df = frame(spark, [(key, x) for x, key in enumerate(keys)], "k string, x int")
    member_rows = [("HOT", n) for n in range(200)] + [
        ("COLD", 0),
        ("GONE", 0),
        (None, 0),
    ]
    members = frame(spark, member_rows, "k string, list int")
    joined = salted_join(df, members, "k", matches_per_shard=10)
    assert_same_rows(joined, df.join(members, "k"))
    assert (
        joined.filter("k = 'HOT'").select(spark_partition_id()).distinct().count() > 4
    )


def test_kernels_receive_series_in_date_order_without_nulls(spark):
    days = [date(1969, 12, 31), *DAYS[:3]]
    rows = [
        ("A", days[3], 4.0),
        ("B", days[1], 9.0),
        ("A", days[0], 1.0),
        ("A", days[1], None),
    ]

    def get_ordered_values(block):
        return {"key": block.keys, "values": list(block.in_sequence()[0])}

    series = pack_series(frame(spark, rows, SERIES_SCHEMA).coalesce(1), "x").coalesce(1)
    result = map_series(series, get_ordered_values, "key string, values array<double>")
    assert collect_sorted_rows(result) == [("A", [1, 4]), ("B", [9, 0])]


def test_tiles_cover_each_pair_within_group_exactly_once(spark):
    groups = {
        "big": [f"T{i:02}" for i in range(40)],
        "small": ["T00", "U"],
        "lone": ["V"],
    }
    tickers = {ticker for group in groups.values() for ticker in group}
    series = pack_series(
        frame(spark, [(t, DAYS[0], 1.0) for t in tickers], SERIES_SCHEMA), "x"
    )
    member_rows = [
        (t, name) for name, group in groups.items() for t in [*group, "NO_SERIES"]
    ]

    def get_pairs(tile):
        all_pairs_mask = np.ones(
            (len(tile.left.keys), len(tile.right.keys)), dtype=bool
        )
        return dict(zip("ab", tile.ordered_keys(*tile.distinct_pairs(all_pairs_mask))))

    memberships = frame(spark, member_rows, "key string, group string")
    result = map_tiles(
        series, memberships, get_pairs, "a string, b string", block_size=3
    )
    assert collect_sorted_rows(result) == sorted(
        p for group in groups.values() for p in combinations(group, 2)
    )


def test_connected_components_handles_long_randomly_ordered_chain(spark):
    chain = np.random.default_rng(0).permutation(200).tolist()
    edges = [*zip(chain, chain[1:]), (300, 301), (301, 302), (302, 300), (300, 301)]
    edges_df = frame(
        spark, [(max(edge), min(edge)) for edge in edges], "node int, root int"
    )
    expected = [(node, 0) for node in range(1, 200)] + [(301, 300), (302, 300)]
    assert collect_sorted_rows(connected_components(edges_df)) == expected
