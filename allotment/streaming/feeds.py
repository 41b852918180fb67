"""Streaming reads of the input tables and batch-versioned outputs.

A table is read with the file source, so every new file of it is picked up once. Progress lives in the
query's checkpoint: after a stop, the query restarts from the last committed
batch and a batch that was being written is run again with the same id.

Outputs are written per micro-batch with ``foreachBatch`` as versions named
by the zero-padded batch id; rewriting the same batch overwrites the same
version, so a replayed batch is never counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from allotment.sources.tables import TABLE_SCHEMAS


def table_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a table of a folder, whether it is one file, a folder of part files or several of either.

    Everything named ``<name>*.parquet`` belongs to the table, so later deliveries can be put beside the first.
    """
    paths = f"{data_dir.rstrip('/')}/{name}*.parquet"
    reader = spark.readStream.schema(TABLE_SCHEMAS.get(name) or spark.read.parquet(paths).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(paths)


def batch_version(batch_id: int) -> str:
    return f"{batch_id:012d}"


def run_available(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
) -> StreamingQuery:
    """Process everything available now through ``handle_batch`` and stop."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handle_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
