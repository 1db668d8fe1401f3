"""Helpers for reading a table as a file stream and running queries with the available-now trigger."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lentigo.sources.outputs import OutputFolder
from lentigo.sources.tables import read_table, table_path


def read_stream(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Stream a table's files in arrival order. ``schema`` defaults to the schema of the existing files."""
    reader = spark.readStream.schema(
        schema or read_table(spark, data_dir, table_name).schema
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files more than a week older than the newest one. Using a glob lets the path
    # match either a single file or a directory.
    return reader.option("maxFileAge", "36500d").parquet(
        table_path(data_dir, f"{{{table_name}}}")
    )


def run_available_now(
    writer: DataStreamWriter, out: OutputFolder, checkpoint: str = "checkpoint"
) -> None:
    """Process all available files, checkpointing the query's progress and state in the output folder."""
    query = (
        writer.option("checkpointLocation", out.location(checkpoint))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    out: OutputFolder,
) -> None:
    """Call ``process_batch`` on each micro-batch's new or updated rows. A batch may be replayed after a restart."""
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(process_batch), out
    )
