"""Salted join for keys that are skewed on one side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

MATCHES_PER_SHARD = 1000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_key: str,
    matches_per_shard: int = MATCHES_PER_SHARD,
) -> DataFrame:
    """Inner join with salting, limiting a row's fan-out per task to about ``matches_per_shard``.

    Adaptive query execution detects skew by input size, so it misses keys with small inputs and
    very large output. Here each key's shard count depends on its row count in ``right`` (nearly
    all keys need only one shard), and its ``left`` rows are replicated to every shard.
    """
    shard_counts = right.groupBy(join_key).agg(
        ceil(count("*") / matches_per_shard).alias("_shards")
    )
    replicated_left = left.join(shard_counts, join_key).select(
        *left.columns, explode(sequence(lit(0), col("_shards") - 1)).alias("_shard")
    )
    salted_right = right.join(shard_counts, join_key).select(
        *right.columns, pmod(xxhash64(*right.columns), "_shards").alias("_shard")
    )
    # Repartition both sides so a key's shards span multiple tasks even if Spark broadcasts one.
    salted_key = [join_key, "_shard"]
    return (
        replicated_left.repartition(*salted_key)
        .join(salted_right.repartition(*salted_key), salted_key)
        .drop("_shard")
    )
