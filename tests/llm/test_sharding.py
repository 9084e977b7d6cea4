from collections import Counter

import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    normalize_rows,
    with_conflicting_columns,
)
from tickerloom.llm.sharding import assign_shards, hash_ring, shard_stream


def assign_shards_sequentially(ids, n_shards, slack, virtual_nodes):
    """Assign each id, in hash order, to the next shard on the ring with spare capacity."""
    ring_positions, shards = hash_ring(n_shards, virtual_nodes)
    total_capacity = int((1 + slack) * len(ids))
    capacities = [
        total_capacity // n_shards + (shard < total_capacity % n_shards)
        for shard in range(n_shards)
    ]
    hashed_ids = [
        (int.from_bytes(xxhash.xxh64_digest(b"%d" % n, 42), signed=True), n)
        for n in ids
    ]
    loads = Counter()
    for id_hash, doc_id in sorted(hashed_ids):
        start_index = int((ring_positions < id_hash).sum())
        probe_order = [*shards[start_index:].tolist(), *shards[:start_index].tolist()]
        shard = next(shard for shard in probe_order if loads[shard] < capacities[shard])
        yield doc_id, shard, loads[shard]
        loads[shard] += 1


@pytest.mark.parametrize(("n_shards", "slack"), [(8, 0), (5, 0.1), (1, 0)])
def test_assignment_matches_sequential_reference(spark, n_shards, slack):
    docs = documents(spark, [(n, "same") for n in range(1003)])
    sharded_df = assign_shards(docs, n_shards, slack=slack, virtual_nodes=4).drop(
        "text"
    )
    assert normalize_rows(sharded_df) == normalize_rows(
        assign_shards_sequentially(range(1003), n_shards, slack, 4)
    )


def test_shard_stream_preserves_stored_order_within_shards(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "8k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    input_df = spark.range(4000, numPartitions=5).selectExpr(
        "hash(id) AS doc_id", "sha2(string(id), 256) AS text", "id AS place"
    )
    input_df.write.option("parquet.block.size", 4096).parquet(str(tmp_path / "stream"))
    rows = (
        shard_stream(spark.read.parquet(str(tmp_path / "stream")), 8)
        .sort("place")
        .collect()
    )
    expected = assign_shards_sequentially([row.doc_id for row in rows], 8, 0, 512)
    assert {(row.doc_id, row.shard) for row in rows} == {
        assignment[:2] for assignment in expected
    }
    for shard in range(8):
        assert [row.slot for row in rows if row.shard == shard] == list(range(500))


def test_adding_a_shard_reassigns_few_rows(spark):
    docs = documents(spark, [(n, "") for n in range(9000)])
    before, after = (
        dict(assign_shards(docs, n)["doc_id", "shard"].collect()) for n in (8, 9)
    )
    assert set(Counter(after.values()).values()) == {1000}
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 9000 / 5


@pytest.mark.parametrize(
    "rows",
    [
        [],
        EDGE_CASE_ROWS[:3],
        [*EDGE_CASE_ROWS, (7, "x" * 3_000_000)] + [(1, "hot")] * 50,
    ],
)
@pytest.mark.parametrize("deal", [assign_shards, shard_stream])
def test_edge_case_and_duplicate_rows_are_balanced_with_contiguous_slots(
    spark, rows, deal
):
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = deal(docs, 8)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert normalize_rows(sharded_df.select("doc_id", "text")) == normalize_rows(rows)
    expected_slots = [(n % 8, n // 8) for n in range(len(rows))]
    assert normalize_rows(sharded_df.select("shard", "slot")) == normalize_rows(
        expected_slots
    )
