"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage consumes the full output of the previous one. Its result is checkpointed to Parquet and
read back, so losing an executor only recomputes the current stage. After each write, the stage's
shuffle files and the previous checkpoint are deleted.
"""

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.decontamination import decontaminate
from tickerloom.llm.frames import materialize_and_release, shuffle_cleanup
from tickerloom.llm.mixing import mix_sources, assign_schedules_round_robin
from tickerloom.llm.quality_rules import drop_low_quality
from tickerloom.llm.queries import MIX_BUDGET, SCHEDULE_CYCLE, SHARDS, read_table
from tickerloom.llm.sharding import shard_stream, write_shards
from tickerloom.llm.simhash import drop_near_duplicates
from tickerloom.session import build_session
from tickerloom.sources.scratch import materialized


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule in the threshold table."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest document ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove matching benchmark spans from the rest."""
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), length_column="n_chars"
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the curriculum's source weights and return them in training order."""
    return mix_sources(
        docs, assign_schedules_round_robin(docs, SCHEDULE_CYCLE), MIX_BUDGET
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, preserving training order."""
    return shard_stream(docs, SHARDS)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("source_mixing", mix_to_target_weights),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *earlier_stages, last_stage = (stage for _, stage in STAGES)
    with ExitStack() as checkpoint_stack:
        for stage in earlier_stages:
            result = stage(spark, docs, sf_dir)
            with checkpoint_stack.pop_all(), shuffle_cleanup(spark):
                docs = checkpoint_stack.enter_context(materialized(result))
        return materialize_and_release(last_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the shards")
    args = parser.parse_args(argv)
    write_shards(
        run(SparkSession.getActiveSession() or build_session(), args.folder),
        args.output,
    )


if __name__ == "__main__":
    main()
