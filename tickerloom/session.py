"""SparkSession setup for the CLI and tests.

The library itself works with any session and leaves its SQL configuration unchanged.
"""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "tickerloom",
    "spark.sql.session.timeZone": "UTC",
    # Sorted series shuffle at about ten bytes per row, so even a small partition holds many rows.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # The marts share most of their generated code, and a daily run exceeds the default 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of a column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and cluster sizing come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()
