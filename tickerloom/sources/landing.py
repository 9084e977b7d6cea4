"""The landing zone: one Parquet snapshot per extraction, partitioned by the last date it covers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerloom.operators.calendar import latest_date
from tickerloom.schemas import LANDED_BARS

# Holds each extraction's missing-ticker report. Snapshot readers skip underscore-prefixed paths.
MISSING_FOLDER = "_missing_tickers/reports"


def land_snapshot(bars: DataFrame, root: str, end: date) -> str:
    """Write bars fetched up to ``end`` (exclusive) and return the snapshot's partition path.

    Rerunning for the same date overwrites only that partition.
    """
    snapshot_date = end - timedelta(days=1)
    (
        bars.withColumn("snapshot_date", lit(snapshot_date))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
        .partitionBy("snapshot_date")
        .parquet(root)
    )
    return f"{root.rstrip('/')}/snapshot_date={snapshot_date}"


def read_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(LANDED_BARS).parquet(root)


def get_latest_snapshot(landed: DataFrame) -> DataFrame:
    """Return the latest snapshot's rows, filtering on a date literal for partition pruning."""
    return landed.filter(col("snapshot_date") == latest_date(landed, "snapshot_date"))
