"""Test how often document text is shuffled and materialized. All text is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import explode, lit

import corpus_pipeline
from tests.building import frame
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    normalize_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_pipeline import DOCUMENT_SCHEMA, write_input_tables
from tickerloom.llm.queries import read_table
from tickerloom.llm.sharding import shard_stream
from tickerloom.sources.scratch import get_checkpoint_dir, store

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def folder(tmp_path):
    return write_input_tables(tmp_path, [(n, generate_text(n, 100)) for n in range(40)])


def scratch_files(spark):
    return set(Path(get_checkpoint_dir(spark)).glob("frame-*/rows/*.parquet"))


def find_tables_with_text(files):
    return {
        file.parent for file in files if "text" in pq.read_metadata(file).schema.names
    }


def find_shuffles_with_text(df, capsys):
    """Return the Exchange inputs that include text, a packed row or its ``first`` aggregate."""
    df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    return [columns for columns in inputs if re.search(r"\b(text|row|first)#", columns)]


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("simhash_near_dedup", 1), ("source_mixing", 2), ("sharding", 1)],
)
def test_text_is_not_rematerialized_and_shuffle_count_ignores_broadcast_threshold(
    spark, folder, configure, capsys, name, shuffles, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    existing_files = scratch_files(spark)
    result = STAGES[name](spark, read_table(spark, folder, "documents"), folder)
    assert len(find_shuffles_with_text(result, capsys)) == shuffles
    assert not find_tables_with_text(scratch_files(spark) - existing_files)


def test_pipeline_retains_only_final_text_checkpoint(spark, folder):
    existing_files = scratch_files(spark)
    result = corpus_pipeline.run(spark, folder)
    assert len(find_tables_with_text(scratch_files(spark) - existing_files)) == 1
    assert result.count() == 60
    assert read_table(spark, folder, "documents").count() == 40


@pytest.mark.parametrize("name", ["source_mixing", "sharding"])
def test_edge_case_results_match_with_and_without_materialization(
    spark, tmp_path, name
):
    rows = [
        (*row, None, [None, "a"][i % 2], None) for i, row in enumerate(EDGE_CASE_ROWS)
    ] * 3
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    materialized_df = store(docs, str(tmp_path / "the désk's 100% corpus"))
    computed_df, scanned_df = (
        STAGES[name](spark, df, "") for df in (docs, materialized_df)
    )
    assert scanned_df.dtypes == computed_df.dtypes
    assert normalize_rows(scanned_df) == normalize_rows(computed_df)


def test_slots_are_stable_when_file_splits_change(spark, tmp_path, configure):
    stream = spark.range(2000, numPartitions=3).selectExpr(
        "id AS doc_id", "md5(string(id)) text"
    )
    stream.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "stream"))
    sharded_df = shard_stream(spark.read.parquet(str(tmp_path / "stream")), 1)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    assert dict(sharded_df.select("doc_id", "slot").collect()) == {
        n: n for n in range(2000)
    }


@pytest.mark.parametrize("kind", ["listed twice", "exploded", "own metadata", "json"])
def test_rows_without_unique_file_position_get_unique_slots(spark, tmp_path, kind):
    ids = spark.range(20).toDF("doc_id")
    path = str(tmp_path / "ids")
    parquet_df = store(ids, path)
    ids.write.json(f"{path}.json")
    stream = {
        "listed twice": spark.read.parquet(path, path),
        "exploded": parquet_df.withColumn("copy", explode(lit([0, 1]))),
        "own metadata": store(ids.withColumn("_metadata", lit("extra")), f"{path}.own"),
        "json": spark.read.json(f"{path}.json"),
    }[kind]
    sharded_rows = shard_stream(stream, 1).collect()
    assert normalize_rows(row[:-2] for row in sharded_rows) == normalize_rows(stream)
    assert sorted(row.slot for row in sharded_rows) == list(range(len(sharded_rows)))
