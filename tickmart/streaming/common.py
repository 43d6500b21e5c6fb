"""Shared pieces of the streaming jobs: file sources and a replay-safe micro-batch runner.

Every job reads landed files with Structured Streaming's file source and applies each
micro-batch with ``foreachBatch`` using the batch operators of this library against a
``TableStore`` on shared storage. Stream progress lives in the checkpoint folder; table
state lives in the store, committed under the micro-batch id. A batch re-run after a
failure sees the state from before that batch and skips outputs it already committed,
so restarting at any point gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickmart.schema import LANDED_BARS

#: Files that one micro-batch takes at most. Each micro-batch has a fixed cost, whatever its size, so a
#: backlog is worked off many files at a time.
FILES_PER_BATCH = 100


def file_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Parquet files of a folder as a stream, oldest file first, up to ``files_per_batch`` at a time."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(path)
    )


def landed_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Landed bar loads as a stream. A micro-batch may hold many loads; the jobs keep their order."""
    return file_stream(spark, path, LANDED_BARS, files_per_batch)


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start ``process(batch, batch_id)`` per micro-batch with a checkpoint folder."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then stop it."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
