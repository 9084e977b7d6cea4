from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    get_physical_plan,
    with_conflicting_columns,
)
from tickerloom.llm.frames import with_exclusive_prefix_sum
from tickerloom.llm.mixing import (
    Budget,
    mix_sources,
    plan_mix,
    assign_schedules_round_robin,
    training_order,
)


def make_corpus_df(spark, rows):
    return frame(spark, rows, "doc_id long, text string, source string")


def make_schedules_df(spark, rows):
    return frame(spark, rows, "source string, weights array<double>")


def test_prefix_sum_spans_range_partitions_of_skewed_group(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(3000).selectExpr(
        "id", "id % 7 AS size", "nullif(id % 9 DIV 6, 0) AS source"
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source").orderBy(F.hash("id"), "id")
    )
    actual_df = with_exclusive_prefix_sum(df, "size", [F.hash("id"), "id"], "source")
    assert normalize_rows(actual_df) == normalize_rows(
        df.select("*", running_total - col("size"))
    )


def test_targets_are_capped_and_excess_is_redistributed(spark):
    # Weights 3, 1, 2, 3 split 3,000 words. "B" hits its cap first, then null after redistribution.
    word_counts = {"B": 100, "a": 1000, "é": 300, None: 600}
    sources = [
        source for source, n_words in word_counts.items() for _ in range(n_words // 10)
    ]
    docs = make_corpus_df(
        spark, [(n, "word " * 10, source) for n, source in enumerate(sources)]
    )
    schedules_df = assign_schedules_round_robin(docs, [[3], [2, 0], [1, 3]])
    plan = plan_mix(docs, schedules_df, Budget(scale=1.5))
    rows = plan.collect()
    assert {row.source: row.target for row in rows} == {
        "B": 200,
        "a": 1000,
        "é": 600,
        None: 1200,
    }
    assert all(len(row.positions) == (1 if row.source == "a" else 2) for row in rows)
    repartitioned_plan = plan_mix(docs.repartition(5), schedules_df, Budget(scale=1.5))
    assert normalize_rows(repartitioned_plan) == normalize_rows(rows)
    assert "Python" not in get_physical_plan(plan)


def test_training_order_follows_each_source_schedule(spark):
    weights = {
        "rising": [0.0, 2.0],
        "dipping": [3.0, 0.0, 0.0, 1.0],
        "level": [1.0, 1.0],
    }
    docs = make_corpus_df(
        spark, [(n, "w " * (1 + n % 5), [*weights][n % 3]) for n in range(3000)]
    )
    plan = plan_mix(docs, make_schedules_df(spark, list(weights.items())))
    stream = training_order(plan).toPandas().sort_values("rank_no")
    assert (
        stream.position.is_monotonic_increasing and stream.position.between(0, 1).all()
    )

    midpoints = (np.arange(6000) + 0.5) / 6000
    curves = {
        name: np.interp(midpoints, np.linspace(0, 1, len(w)), w)
        for name, w in weights.items()
    }
    words_per_area = 9000 / sum(curve.sum() for curve in curves.values())
    for name, curve in curves.items():
        for cutoff in (0.1, 0.3, 0.5, 0.8, 1.0):
            n_words = stream[(stream.source == name) & (stream.position <= cutoff)][
                "size"
            ].sum()
            assert n_words == pytest.approx(
                curve[midpoints < cutoff].sum() * words_per_area, abs=2.6
            )


def test_mixing_preserves_columns_and_returns_training_order(spark):
    rows = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (1, "long " * 200_000, "a"),
        (2, "x", "unplanned"),
    ]
    rows += [(n, "a few words", "a") for n in range(10, 30)] + [(3, "", "wordless")]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    weights = {None: [1.0], "a": [1.0, None], "wordless": [5.0], "b": None}
    schedules_df = make_schedules_df(spark, list(weights.items()))
    mixed_df = mix_sources(docs, schedules_df, Budget(scale=9))
    assert mixed_df.columns == docs.columns
    stream = [row[:3] for row in mixed_df.collect()]
    eligible_rows = [
        row for row in rows if (row[1] or "").strip() and row[2] != "unplanned"
    ]
    assert Counter(row for row in stream if (row[1] or "").strip()) == Counter(
        eligible_rows * 2
    )
    order_df = training_order(plan_mix(docs, schedules_df, Budget(scale=9))).where(
        "source = 'a'"
    )
    expected_ids = [row.doc_id for row in order_df.sort("rank_no").collect()]
    assert [doc_id for doc_id, _, source in stream if source == "a"] == expected_ids


@pytest.mark.parametrize("hot_id", [None, 7])
def test_rows_with_duplicate_ids_are_sampled_individually(spark, hot_id):
    hot_key_rows = [
        (hot_id, f"mostly repeated {max(n, 300)}", "hot") for n in range(400)
    ]
    docs = make_corpus_df(
        spark,
        hot_key_rows + [(n, "three other words", "rest") for n in range(100, 900)],
    )
    mixed_df = mix_sources(
        docs, make_schedules_df(spark, [("hot", [1.0]), ("rest", [7.0])])
    )
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "hot": 150,
        "rest": 1050,
    }


def test_empty_corpus_returns_no_rows(spark):
    docs = make_corpus_df(spark, [])
    assert mix_sources(docs, assign_schedules_round_robin(docs, [[1]])).count() == 0
