"""Detect drift between a stored mart and the same mart rebuilt from its inputs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, struct, when

# Floating-point sums depend on summation order, so doubles are compared with a tolerance.
_TOLERANCE = 1e-9


def find_drift(stored: DataFrame, rebuilt: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that are ``missing``, ``orphaned`` or ``outdated`` in ``stored``.

    For outdated rows, ``columns`` lists the columns that differ.
    """
    dtypes = {name: dtype for name, dtype in rebuilt.dtypes if name not in keys}

    def to_structs(df: DataFrame, alias: str) -> DataFrame:
        # Wrap the join key in a struct so that keys with null fields still match.
        return df.select(struct(*keys).alias("key"), struct(*dtypes).alias(alias))

    def name_if_different(name: str) -> Column:
        old = col(f"stored.{name}")
        new = col(f"rebuilt.{name}")
        is_equal = old.eqNullSafe(new)
        if dtypes[name] == "double":
            is_equal |= (F.abs(old - new) <= _TOLERANCE * (1 + F.abs(new))).eqNullSafe(
                True
            )
        return when(~is_equal, name)

    is_matched = isnotnull("stored") & isnotnull("rebuilt")
    issue = (
        when(isnull("stored"), "missing")
        .when(isnull("rebuilt"), "orphaned")
        .when(col("columns") != "", "outdated")
    )
    return (
        to_structs(stored, "stored")
        .join(to_structs(rebuilt, "rebuilt"), "key", "full")
        .withColumn(
            "columns", when(is_matched, concat_ws(",", *map(name_if_different, dtypes)))
        )
        .select("key.*", issue.alias("issue"), "columns")
        .filter(isnotnull("issue"))
    )
