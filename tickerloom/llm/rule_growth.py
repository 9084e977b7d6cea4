"""Parallel FP-growth for association rules that predict a binary label from two or more items.

Based on Li et al., "PFP: parallel FP-growth for query recommendation" (2008). Items are partitioned
into groups. Each task mines the patterns whose least frequent item is in its group, using that
item's conditional pattern base: its prefix paths in the FP-tree, with a count for each label.

A large basket has too many subsets to enumerate, but a rule is only useful if its confidence
exceeds that of its sub-rules. A pattern is pruned once no extension can, so no useful rule is lost.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    count_if,
    explode,
    size,
    sort_array,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

_RULE = pa.schema(
    {
        "label": pa.int32(),
        "items": pa.list_(pa.int32()),
        "confidence": pa.float64(),
        "count": pa.int64(),
    }
)
_BATCH_RULES = 10_000
# Subtracted from confidence bounds so that floating-point error cannot prune a valid rule.
_TOLERANCE = 1e-9


def grow_rules(
    baskets: DataFrame, item_conf: np.ndarray, min_count: int, min_confidence: float
) -> DataFrame:
    """Mine all frequent, high-confidence rules that improve on every one of their sub-rules.

    The result may also include rules that improve on only some sub-rules. Each basket has a
    ``label`` and distinct ``items``, numbered by descending frequency. ``item_conf[item, label]``
    is the single-item confidence. A rule's ``count`` is the number of baskets it labels correctly.
    """
    n_groups = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    miners = [
        _RuleSearch(label, item_conf[:, label], min_count, min_confidence)
        for label in (0, 1)
    ]

    def mine_group(group: int, table: pa.Table) -> Iterator[tuple]:
        paths = table["path"].combine_chunks()
        counts = np.column_stack([table["zeros"].to_numpy(), table["ones"].to_numpy()])
        items = paths.flatten().to_numpy()
        rows = paths.value_parent_indices().to_numpy()
        for item in np.unique(items[items % n_groups == group]):
            item_rows = rows[items == item]
            for miner in miners:
                yield from miner.rules_from(
                    item, paths.take(item_rows), counts[item_rows]
                )

    def mine_rule_batches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rules = mine_group(key[0].as_py(), pa.Table.from_batches(batches))
        while rule_batch := list(islice(rules, _BATCH_RULES)):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rule_batch, pa.struct(_RULE))
            )

    basket_counts = baskets.groupBy(sort_array("items", asc=False).alias("items")).agg(
        count_if(col("label") == 0).alias("zeros"),
        count_if(col("label") == 1).alias("ones"),
    )
    # Emit each basket once per group, sliced from its least frequent item in that group onward.
    item_groups = transform("items", lambda item: item % n_groups)
    start = array_position(item_groups, col("group")).cast("int")
    return (
        basket_counts.where(size("items") > 1)
        .withColumn("group", explode(array_distinct(item_groups)))
        .groupBy("group", F.slice("items", start, size("items")).alias("path"))
        .agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"))
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(mine_rule_batches, from_arrow_schema(_RULE))
    )


@dataclass(frozen=True)
class _RuleSearch:
    """Rule search for one label. Baskets with that label are positives, the rest are negatives."""

    label: int
    alone: np.ndarray
    min_count: int
    min_confidence: float

    def rules_from(
        self, suffix_item: int, paths: pa.ListArray, counts: np.ndarray
    ) -> Iterator[tuple]:
        counts = counts[:, [self.label, 1 - self.label]]
        items = paths.flatten().to_numpy()
        rows = paths.value_parent_indices().to_numpy()
        frequent = np.flatnonzero(
            np.bincount(items, counts[rows, 0])[:suffix_item] >= self.min_count
        )
        is_frequent = np.isin(items, frequent)
        base = np.zeros((len(paths), len(frequent)), bool)
        base[rows[is_frequent], frequent.searchsorted(items[is_frequent])] = True
        return self._extend(
            [suffix_item], self.alone[suffix_item], frequent, base, counts, []
        )

    def _extend(
        self,
        pattern: list[int],
        baseline_conf: float,
        items: np.ndarray,
        base: np.ndarray,
        counts: np.ndarray,
        excluded: list[np.ndarray],
    ) -> Iterator[tuple]:
        """Yield rules that extend ``pattern`` from ``items`` and exceed ``baseline_conf``.

        ``base`` is a path-by-item membership matrix, and ``counts`` holds each path's positive and
        negative counts. For each item added so far, ``excluded`` holds the negative paths that only
        that item excludes. An item with none left is redundant: dropping it from the pattern, or
        from any extension, gives a rule that is at least as good.
        """
        n_positive, n_negative = (
            np.einsum("i,ij->j", weights, base) for weights in counts.T
        )
        is_candidate = (n_positive >= self.min_count) & (
            n_negative < counts[:, 1].sum()
        )
        for paths in excluded:
            is_candidate &= paths.any(axis=0)
        confidence = n_positive / np.maximum(n_positive + n_negative, 1)
        subrule_conf = np.maximum(baseline_conf, self.alone[items])
        is_improvement = (confidence >= self.min_confidence) & (
            confidence > subrule_conf
        )
        for column in np.flatnonzero(is_candidate & is_improvement):
            yield self.label, [*pattern, items[column]], confidence[column], n_positive[
                column
            ]

        extendable = np.flatnonzero(is_candidate & (n_negative > 0))
        for index, column in enumerate(extendable[1:], 1):
            remaining, has_item = extendable[:index], base[:, column]
            next_base = base[has_item][:, remaining]
            next_counts = counts[has_item]
            best_conf = max(subrule_conf[column], confidence[column])
            if _can_reach_confidence(
                max(best_conf, self.min_confidence), next_base, next_counts
            ):
                next_excluded = [
                    paths[paths[:, column]][:, remaining] for paths in excluded
                ]
                next_excluded.append(base[~has_item & (counts[:, 1] > 0)][:, remaining])
                next_pattern = [*pattern, items[column]]
                yield from self._extend(
                    next_pattern,
                    best_conf,
                    items[remaining],
                    next_base,
                    next_counts,
                    next_excluded,
                )


def _can_reach_confidence(
    confidence: float, base: np.ndarray, counts: np.ndarray
) -> bool:
    """Check whether any extension could reach ``confidence``.

    The best case retains only the paths that meet the threshold and those containing every item.
    """
    margin = counts[:, 0] - (confidence - _TOLERANCE) * counts.sum(axis=1)
    return margin[(margin > 0) | base.all(axis=1)].sum() > 0
