"""Helpers for reading file streams and running streaming queries.

Each stream stores its checkpoint inside its output folder, so the two are moved, copied and
deleted together, and a restart with the same arguments resumes where the last run stopped.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flatcast.schemas import Schema, to_ddl
from flatcast.sources import files

BatchCallback = Callable[[StreamingQueryProgress], None]

# Micro-batch trigger interval for long-running streams.
TRIGGER_SECONDS = 10

# Process a file backlog in batches of about this size to limit the work lost on an interruption.
BATCH_BYTES = 64 * 1024**3

_POLL_SECONDS = 0.05


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Stream a Parquet folder, oldest file first, or a single Parquet file."""
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        folder, separator, file_name = path.rpartition("/")
        path = f"{folder}{separator}{{{file_name}}}"
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("maxBytesPerTrigger", BATCH_BYTES)
        .parquet(path)
    )


def get_checkpoint_path(output_path: str) -> str:
    """Return the checkpoint location inside a stream's output folder. Readers of the folder ignore it."""
    return f"{output_path}/_progress"


def run_stream(
    writer: DataStreamWriter,
    checkpoint_path: str,
    once: bool,
    on_batch: BatchCallback | None = None,
) -> None:
    """Run a stream until it is interrupted or, with ``once``, until all available data is processed."""
    await_stream(start_stream(writer, checkpoint_path, once), on_batch)


def start_stream(
    writer: DataStreamWriter, checkpoint_path: str, once: bool
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint if one exists."""
    trigger = (
        {"availableNow": True}
        if once
        else {"processingTime": f"{TRIGGER_SECONDS} seconds"}
    )
    return (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )


def await_stream(query: StreamingQuery, on_batch: BatchCallback | None = None) -> None:
    """Wait for a query to terminate, passing batch progress to ``on_batch``. Stop on interrupt and raise on failure."""
    try:
        last_batch_id, terminated = -1, False
        while not terminated:
            terminated = _poll_termination(query, TRIGGER_SECONDS)
            for progress in query.recentProgress if on_batch else ():
                if progress.batchId > last_batch_id and progress.numInputRows:
                    on_batch(progress)
                    last_batch_id = progress.batchId
        query.awaitTermination()
    finally:
        query.stop()


def _poll_termination(query: StreamingQuery, timeout_seconds: float) -> bool:
    """Poll for termination in Python, because an interrupt during a JVM call breaks the Py4J connection."""
    deadline = time.monotonic() + timeout_seconds
    while query.isActive and time.monotonic() < deadline:
        time.sleep(_POLL_SECONDS)
    return not query.isActive
