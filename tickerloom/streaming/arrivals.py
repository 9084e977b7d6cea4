"""Read files as a stream and process the available micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tickerloom.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Arrivals:
    """A directory or glob to monitor for new files, with an optional file limit per micro-batch."""

    path: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Return a stream of rows from the incoming Parquet files."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def uris(self, spark: SparkSession) -> DataFrame:
        """Return a stream of incoming file URIs, regardless of file format."""
        schema_ddl = (
            "path string, modificationTime timestamp, length long, content binary"
        )
        files_df = self._reader(spark).load(
            self.path, "binaryFile", schema_ddl, recursiveFileLookup=True
        )
        return files_df.select("_metadata.file_path")

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files modified more than a week before the newest one.
        return reader.option("maxFileAge", "36500d")


def process_available_batches(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call ``process_batch`` on each new micro-batch since the job's last run, then stop."""
    (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.state_path(f"streams/{job_name}"))
        .foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
