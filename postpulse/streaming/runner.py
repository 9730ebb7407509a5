"""Running streaming jobs to completion over what has landed (``availableNow``) or forever."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postpulse.streaming.tables import TotalsTable


@dataclass
class Job:
    """Started streaming queries, the folder of their outputs and checkpoints, and the totals they keep."""

    queries: list[StreamingQuery]
    out: str
    totals: list[TotalsTable] = field(default_factory=list)

    def wait(self) -> "Job":
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
        for table in self.totals:
            table.merge()
        return self

    def stop(self) -> None:
        for q in self.queries:
            q.stop()
        for table in self.totals:
            table.merge()


def start(stream: DataFrame, checkpoint: str, *, batch: Callable[[DataFrame, int], None] | None = None,
          output_mode: str = "append", trigger: dict | None = None, name: str | None = None,
          sink=None) -> StreamingQuery:
    """Start a checkpointed query. ``batch`` runs per micro-batch (``foreachBatch``).

    ``trigger`` defaults to ``availableNow``: process everything landed so far in
    bounded micro-batches, then stop. Pass ``{"processingTime": "800 milliseconds"}``
    to run continuously.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch is not None:
        writer = writer.foreachBatch(batch)
        return writer.start()
    return writer.format(sink.format).options(**sink.options).start(sink.path)


def run_to_end(stream: DataFrame, checkpoint: str, **kwargs) -> StreamingQuery:
    """Start with ``availableNow`` and wait until everything landed has been processed."""
    query = start(stream, checkpoint, **kwargs)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
