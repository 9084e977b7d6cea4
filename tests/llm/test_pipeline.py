import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.building import frame, write_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_TEXT = generate_text(1000, 30)


def write_input_tables(tmp_path, texts):
    rows = [
        (n, text, None, f"s{(n or 0) % 2}", text and len(text) or None)
        for n, text in texts
    ]
    write_parquet(
        tmp_path / "documents.parquet", rows, StructType.fromDDL(DOCUMENT_SCHEMA)
    )
    benchmark_schema = StructType.fromDDL("item_id long, text string")
    write_parquet(
        tmp_path / "benchmark.parquet", [(1, BENCHMARK_TEXT)], benchmark_schema
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100)) for n in range(0, 40, 2)] + [
        (1, generate_text(1, 6000))
    ]
    bad_rows = [
        (50, generate_text(50, 100).upper()),
        (52, generate_text(2, 100)),
        (54, f"{generate_text(54, 50)} {BENCHMARK_TEXT}"),
    ]
    texts = [
        *clean_rows,
        *bad_rows,
        *EDGE_CASE_ROWS,
        (56, f"{generate_text(56, 900)} {BENCHMARK_TEXT}"),
    ]
    corpus_pipeline.main(
        [write_input_tables(tmp_path, texts), str(tmp_path / "shards")]
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()

    # The smaller source has three times the weight, so its remaining documents each appear twice.
    expected = [*clean_rows[:-1], (56, f"{generate_text(56, 900)} ")] * 2 + clean_rows[
        -1:
    ]
    assert sorted((row.doc_id, row.text) for row in rows) == sorted(expected)
    assert all(row.n_chars == len(row.text) for row in rows)
    assert sorted((row.slot, row.shard) for row in rows) == [
        divmod(n, 8) for n in range(len(rows))
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [])).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, tmp_path, name, stage
):
    rows = [
        (*row, None, None, None) for row in [*EDGE_CASE_ROWS, (1, generate_text(1, 60))]
    ]
    docs = with_conflicting_columns(frame(spark, rows, DOCUMENT_SCHEMA))
    result = stage(spark, docs, write_input_tables(tmp_path, []))
    assert result.dtypes[: len(docs.columns)] == docs.dtypes
    assert (1, "extra") in result.select("doc_id", "row").collect()
