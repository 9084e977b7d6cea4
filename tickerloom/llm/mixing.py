"""Mix sources into one training stream whose proportions follow a curriculum.

Each source has a piecewise linear schedule, defined by weights at evenly spaced points from the
start of training to the end. The total area under the schedule sets the source's target word
count, and the inverse of the cumulative area gives each word's position in the stream.

Documents are sampled whole, in a deterministic shuffled order that repeats once the source is
exhausted. Each source therefore deviates from its target by at most half a document.

Only built-in Spark functions are used, and no source is ever collected into a single task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    size,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickerloom.llm.frames import WORD, text_of, with_row_ids, with_exclusive_prefix_sum
from tickerloom.operators.ranking import number_rows
from tickerloom.sources.scratch import materialize

_TRAINING_ORDER = ["position", "source", "doc_id", "epoch"]


@dataclass(frozen=True)
class Budget:
    # Length of the stream, as a multiple of the corpus word count.
    scale: float = 1.0
    # Maximum passes over a source. Any shortfall is redistributed to the others by weight.
    max_epochs: float = 2.0
    seed: int = 0


def mix_sources(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Return the range-sorted training stream, with documents repeated per :func:`plan_mix`."""
    rows = with_row_ids(docs, otherwise=monotonically_increasing_id())
    plan = _build_mix_plan(
        rows.select("place", "row.doc_id", "row.source", "row.text"), schedules, budget
    )
    # The exploded plan has as many rows as the stream, so force a sort-merge join over a broadcast.
    stream = rows.join(_explode_epochs(plan).hint("merge"), "place")
    return stream.orderBy(*_TRAINING_ORDER, xxhash64("row.text")).select("row.*")


def plan_mix(
    docs: DataFrame, schedules: DataFrame, budget: Budget = Budget()
) -> DataFrame:
    """Plan when each document is read. ``schedules`` has ``source`` and ``weights`` columns.

    Returns ``doc_id``, ``source``, the word counts ``size`` and ``source_size``, the source's
    ``target``, and ``positions``: one value from 0 to 1 for each time the document is sampled.

    A null source is treated like any other. Sources with no schedule, weight or words are not
    sampled. Every row counts as a separate document, including null IDs and duplicate rows.
    """
    return _build_mix_plan(docs.select("doc_id", "source", "text"), schedules, budget)


def training_order(plan: DataFrame) -> DataFrame:
    """Return each sampled copy with its ``epoch``, ``position`` and ``rank_no``, without text."""
    return number_rows(_explode_epochs(plan), _TRAINING_ORDER)


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign the schedules in ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = number_rows(docs.select("source").distinct(), [asc_nulls_last("source")])
    schedules = lit([[float(weight) for weight in weights] for weights in cycle])
    return sources.select(
        "source", schedules[(col("rank_no") - 1) % len(cycle)].alias("weights")
    )


def _build_mix_plan(docs: DataFrame, schedules: DataFrame, budget: Budget) -> DataFrame:
    """Build the :func:`plan_mix` plan, passing through all ``docs`` columns except ``text``."""
    base_cols = docs.drop("text").columns
    word_count = regexp_count(text_of(), lit(WORD)).cast("long")
    sort_key = xxhash64("doc_id", "text", lit(budget.seed))
    sizes = materialize(
        docs.select(*base_cols, word_count.alias("size"), sort_key.alias("draw"))
    )
    offsets = with_exclusive_prefix_sum(
        sizes, "size", ["draw", "doc_id"], within="source"
    )
    plan = _join_by_source(
        offsets, _compute_source_targets(sizes, schedules, budget), "inner"
    )

    # Sample a copy if the word offset of its midpoint is below the source's target.
    midpoint = col("total_before") + col("size") / 2
    epochs = sequence(lit(0), lit(max(math.ceil(budget.max_epochs) - 1, 0)))
    midpoints = transform(epochs, lambda epoch: midpoint + epoch * col("source_size"))
    sampled = F.filter(midpoints, lambda offset: offset < col("target"))
    positions = transform(
        sampled, lambda offset: _schedule_inverse_cdf(offset / col("target"))
    )
    return plan.select(
        *base_cols, "size", "source_size", "target", positions.alias("positions")
    )


def _explode_epochs(plan: DataFrame) -> DataFrame:
    return plan.select("*", posexplode("positions").alias("epoch", "position"))


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget: Budget
) -> DataFrame:
    """Return each source's size, schedule, cumulative schedule areas and target word count."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        _join_by_source(totals, _integrate_schedules(schedules), "left")
    )
    weight = coalesce(array_max("areas") / (size("weights") - 1), lit(0.0))
    max_words = col("source_size") * float(budget.max_epochs)

    # Water-filling: raise the rate (words per unit of weight) until no more sources hit their cap.
    rate, prev_count = 0.0, None
    while True:
        is_capped = weight * rate > max_words
        capped_count, n_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, max_words).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if capped_count == prev_count or not uncapped_weight:
            return sources.withColumn("target", least(weight * rate, max_words))
        rate = max(rate, (budget.scale * n_words - capped_words) / uncapped_weight)
        prev_count = capped_count


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add ``areas``, the cumulative trapezoidal integral at each knot of a schedule.

    A single weight defines a constant schedule, and null or negative weights count as 0. If a
    source has multiple schedules, the lexicographically greatest is used.
    """
    clipped = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = when(size(clipped) == 1, concat(clipped, clipped)).otherwise(clipped)
    by_source = schedules.filter(size("weights") > 0).groupBy("source")
    knots = col("weights")
    areas = aggregate(
        sequence(lit(1), size(knots) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(acc, acc[i - 1] + (knots[i - 1] + knots[i]) / 2),
    )
    return by_source.agg(F.max(weights).alias("weights")).withColumn("areas", areas)


def _schedule_inverse_cdf(fraction: Column) -> Column:
    """Return the position where the area under a schedule reaches ``fraction`` of its total."""
    weights, areas = col("weights"), col("areas")
    n_steps = size(weights) - 1
    area = fraction * array_max(areas)
    step = (
        least(size(F.filter(areas, lambda knot_area: knot_area <= area)), n_steps) - 1
    )
    start = weights[step]
    slope = weights[step + 1] - weights[step]
    remainder = area - areas[step]
    # Solve start * x + slope * x ** 2 / 2 = remainder, in a form that also holds for zero slope.
    end = sqrt(greatest(start * start + 2 * slope * remainder, lit(0.0)))
    return (step + coalesce(try_divide(2 * remainder, start + end), lit(0.0))) / n_steps


def _join_by_source(df: DataFrame, sources: DataFrame, how: str) -> DataFrame:
    right_df = sources.withColumnRenamed("source", "_source")
    return df.join(right_df, col("source").eqNullSafe(col("_source")), how).drop(
        "_source"
    )
