"""Run a streaming query over everything available, then stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_available(stream: DataFrame, checkpoint: str, *, output_mode: str = "append",
                    sink_path: str | None = None, partition_by: list[str] | None = None,
                    foreach_batch: Callable[[DataFrame, int], None] | None = None,
                    name: str | None = None) -> StreamingQuery:
    """Start a query over all input available now, through ``checkpoint``.

    With ``sink_path`` the rows go to an exactly-once Parquet file sink; with
    ``foreach_batch`` each micro-batch is handed to the function with its
    batch id (which the function uses to make retries idempotent).
    """
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    return writer.start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for queries started with :func:`start_available`; raise on failure."""
    for query in queries:
        query.awaitTermination()
    for query in queries:
        exc = query.exception()
        if exc is not None:
            raise RuntimeError(f"streaming query failed: {exc}")


def run_available(stream: DataFrame, checkpoint: str, **kwargs) -> None:
    """Process all input available now, through ``checkpoint``, and wait."""
    await_all(start_available(stream, checkpoint, **kwargs))
