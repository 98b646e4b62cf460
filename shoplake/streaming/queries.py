"""Starting, watching and stopping streaming queries.

Each sink gets its own query and its own checkpoint, so one failing sink
does not stop the others; :func:`watch` waits for all of them and raises the
first failure instead of swallowing it.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


class StreamFailure(RuntimeError):
    """A watched streaming query stopped with an error."""

    def __init__(self, query_name: str, cause: Exception):
        super().__init__(f"streaming query {query_name!r} failed: {cause}")
        self.query_name = query_name
        self.cause = cause


@contextmanager
def _partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Start queries with at most one shuffle partition for each core.

    Every partition of a query's state writes files of its own in every
    micro-batch, and adaptive execution doesn't merge them.  A query that goes on from a
    checkpoint keeps the number it was first started with.
    """
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def start_foreach_batch(df: DataFrame, name: str, checkpoint: str, handler, output_mode: str = "update",
                        trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` with ``handler(batch_df, batch_id)`` as its sink, checkpointed at ``checkpoint``.

    ``trigger`` defaults to ``availableNow`` (process what is there, then
    stop), the mode for backfills and tests; a live job passes
    ``{"processingTime": "1 minute"}``.
    """
    w = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).foreachBatch(handler).trigger(**(trigger or {"availableNow": True})))
    with _partition_per_core(df.sparkSession):
        return w.start()


def start_files(df: DataFrame, name: str, checkpoint: str, path: str, fmt: str = "parquet",
                output_mode: str = "append", partition_by: list[str] | None = None,
                options: dict | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start ``df`` into Spark's file sink: files are committed through the query's log, exactly once."""
    w = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).format(fmt).options(**(options or {})))
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _partition_per_core(df.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start(path)


def watch(queries: list[StreamingQuery], poll_seconds: float = 0.5, timeout: float | None = None) -> None:
    """Wait until every query has stopped; raise the first failure as soon as it happens.

    Queries that are still running when another fails keep running.
    """
    pending = list(queries)
    deadline = None if timeout is None else time.monotonic() + timeout
    while pending:
        for q in list(pending):
            if not q.isActive:
                exc = q.exception()
                if exc is not None:
                    raise StreamFailure(q.name or str(q.id), exc)
                pending.remove(q)
        if pending:
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError(f"queries still running: {[q.name for q in pending]}")
            try:
                pending[0].awaitTermination(poll_seconds)
            except StreamingQueryException:
                continue  # reported with its query name on the next pass
