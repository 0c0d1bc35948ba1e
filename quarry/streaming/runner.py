"""Starting streaming queries: until stopped, or until the available input is consumed."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

DEFAULT_INTERVAL = "100 seconds"


def run_stream(writer: DataStreamWriter, checkpoint: str,
               interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Start a job that runs a micro-batch every ``interval`` until it is stopped."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def run_available(writer: DataStreamWriter, checkpoint: str,
                  timeout_seconds: int | None = None) -> StreamingQuery:
    """Process everything available now (resuming from the checkpoint), then stop.

    There is no time limit unless ``timeout_seconds`` sets one.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_seconds} s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
