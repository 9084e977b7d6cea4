"""Assign rows to shards using consistent hashing with bounded loads.

Based on Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018). Each
shard has many virtual nodes on a hash ring. A row goes to the next node clockwise whose shard has
spare capacity, so loads are bounded and changing the number of shards moves few rows.

Rows are assigned in ring order, so the ring traversal only needs the row count preceding each
node and produces a short list of rank ranges. Spark ranks the rows with a range-partitioned sort
and looks up each rank in that list.
"""

import hashlib
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tickerloom.llm.frames import with_row_ids
from tickerloom.operators.ranking import number_rows

VIRTUAL_NODES = 512


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    tie_breaker: str = "text",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (the zero-based index within the shard).

    Each shard holds up to ``1 + slack`` times the mean row count. With no slack, shard sizes differ
    by at most one; more slack means fewer rows overflow. Every row gets a unique slot. Rows with
    an equal or null ``key`` share a ring position and are ordered by the hash of ``tie_breaker``.
    """
    tie_hash = xxhash64(tie_breaker).alias("tie")
    hashed_df = rows.select(struct("*").alias("row"), _ring_position(key), tie_hash)
    return _unpack_rows(_assign_shard_slots(hashed_df, n_shards, slack, virtual_nodes))


def shard_stream(
    stream: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Shard a scan of sorted files like :func:`assign_shards`, with slots in storage order.

    Reading a shard in slot order therefore follows the same curriculum as the full stream.
    Files are ordered by name, following Spark's part numbering. Rows that share a ``key`` are
    also assigned in storage order. Rows without a source file keep their input order.
    """
    file_position = struct(
        # Sort by name length first so that part-100000 follows part-99999.
        length(input_file_name()).alias("name_length"),
        input_file_name().alias("file"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("row_id"),
    )
    hashed_df = with_row_ids(stream, _ring_position(key), otherwise=file_position)
    hashed_df = hashed_df.withColumnRenamed("place", "tie")
    assigned_df = _assign_shard_slots(
        hashed_df.drop("row"), n_shards, slack, virtual_nodes
    )
    ranked_df = number_rows(
        assigned_df.select("shard", "tie"), ["tie"], within=["shard"]
    )
    slots_df = ranked_df.select("tie", "shard", (col("rank_no") - 1).alias("slot"))
    # Force a sort-merge join: slots_df is tiny on disk, but has one row per input row and must
    # not be broadcast.
    return _unpack_rows(
        hashed_df.select("tie", "row").join(slots_df.hint("merge"), "tie")
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard and sorted by slot."""
    assigned_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def hash_ring(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the virtual node positions in clockwise order and the shard of each node.

    A node's position is independent of ``n_shards``.
    """
    hashers = [hashlib.shake_128(b"%d" % shard) for shard in range(n_shards)]
    digests = [hasher.digest(8 * virtual_nodes) for hasher in hashers]
    positions = np.frombuffer(b"".join(digests), "<i8")
    order = positions.argsort(kind="stable")
    return positions[order], order // virtual_nodes


def _ring_position(key: str) -> Column:
    return xxhash64(col(key).cast("string")).alias("point")


def _assign_shard_slots(
    df: DataFrame, n_shards: int, slack: float, virtual_nodes: int
) -> DataFrame:
    """Add ``shard`` and ``slot``, assigning rows in order of ``point`` and ``tie``."""
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "there must be at least one shard and one node, and no negative slack"
        )
    node_positions, node_shards = hash_ring(n_shards, virtual_nodes)
    ranked_df = number_rows(df, ["point", "tie"])

    @arrow_udf("long")
    def find_next_node(position: pa.Array) -> pa.Array:
        return pa.array(node_positions.searchsorted(position.to_numpy()))

    nodes_df = ranked_df.select(find_next_node("point").alias("node"))
    rows_per_node = dict(nodes_df.groupBy("node").count().collect())
    total_capacity = int((1 + slack) * sum(rows_per_node.values()))
    capacities = [
        len(range(shard, total_capacity, n_shards)) for shard in range(n_shards)
    ]
    first_ranks, run_shards, first_slots = _walk_ring(
        node_shards, rows_per_node, capacities
    ).T

    @arrow_udf("shard int, slot long")
    def lookup_slot(rank_no: pa.Array) -> pa.Array:
        rank = rank_no.to_numpy() - 1
        run = first_ranks.searchsorted(rank, "right") - 1
        assignments = (
            run_shards[run].astype(np.int32),
            first_slots[run] + rank - first_ranks[run],
        )
        return pa.StructArray.from_arrays(assignments, ["shard", "slot"])

    return ranked_df.withColumn("seat", lookup_slot("rank_no")).select(
        *df.columns, "seat.*"
    )


def _unpack_rows(assigned_df: DataFrame) -> DataFrame:
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return assigned_df.select(row.alias("row")).select("row.*")


def _walk_ring(
    node_shards: np.ndarray, rows_per_node: Mapping[int, int], capacities: Sequence[int]
) -> np.ndarray:
    """Split the rows, in ring order, into runs of ``(first_rank, shard, first_slot)``."""
    runs, loads = [], [0] * len(capacities)
    rank = node = 0
    for primary_node, n_pending in sorted(rows_per_node.items()):
        # Nodes skipped by earlier rows are still at capacity.
        node = max(node, primary_node)
        while n_pending:
            shard = node_shards[node % len(node_shards)]
            n_assigned = min(n_pending, capacities[shard] - loads[shard])
            if not n_assigned:
                node += 1
                continue
            runs.append((rank, shard, loads[shard]))
            loads[shard] += n_assigned
            rank = rank + n_assigned
            n_pending = n_pending - n_assigned
    return np.array(runs, np.int64).reshape(-1, 3)
