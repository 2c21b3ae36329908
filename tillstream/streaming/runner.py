"""Starting streaming queries on the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append",
          available_now: bool = True, processing_time: str | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` writer with its own checkpoint.

    ``available_now`` processes what the source holds and stops (a bounded
    backfill or rebuild); otherwise the query runs on ``processing_time``.
    """
    w = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def run_to_end(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available, then stop; raises if the query failed."""
    query = start(stream, writer, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
