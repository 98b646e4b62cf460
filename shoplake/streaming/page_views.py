"""fact_page_views as a stream: watermarked per-minute counts kept in a keyed table.

The counts are Spark's stateful aggregation in update mode: each micro-batch
emits the running total of every (window, url) it changed.  The sink sets
those totals in the target (never adds them), so a micro-batch applied twice,
as after a failure between the write and the checkpoint commit, leaves the
same table.  Rows whose url cannot be a key (NULL, over 255 characters) go
to a rejected table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import clicks, contracts
from shoplake.sinks import connectors, fs
from shoplake.sinks.tables import PartedTable, latest

PAGE_VIEW_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("url", T.StringType()), T.StructField("view_count", T.LongType()),
])
CHANGE_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), *PAGE_VIEW_SCHEMA.fields])
WATERMARK = "1 minute"
WINDOW = "1 minute"


def count_stream(messages: DataFrame, key: str = "url", count_name: str = "view_count",
                 size: str = WINDOW, delay: str = WATERMARK) -> DataFrame:
    """Watermarked event-time counts per window and ``key`` over a stream of raw messages."""
    events = clicks.countable_events(clicks.parse_messages(messages))
    return clicks.windowed_counts(events.withWatermark("event_timestamp", delay), key, size, count_name)


class KeyedWindowTable:
    """A table keyed by (window_start, key column), stored by UTC day of window_start.

    :meth:`upsert` sets the given rows' values.  It writes these rows only, so a
    micro-batch costs the same however much the day already holds.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType = PAGE_VIEW_SCHEMA,
                 key: str = "url", most_pieces: int = 16):
        self.schema = schema
        stored = T.StructType([*schema.fields, T.StructField("window_day", T.DateType())])
        self.parts = PartedTable(spark, path, stored, "window_day", latest(["window_start", key]), most_pieces)

    def read(self) -> DataFrame:
        return self.parts.read().select(*self.schema.fieldNames())

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self.schema.fieldNames()).withColumn("window_day", clicks.utc_date(F.col("window_start")))

    def upsert(self, rows: DataFrame) -> None:
        self.parts.merge(self._with_day(rows))

    def replace_days(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Replace every row of ``days`` by ``rows`` (rows of other days are ignored)."""
        self.parts.replace(self._with_day(rows), [d.isoformat() for d in days])


class BatchLog:
    """Rows appended per micro-batch under ``batch_id=N``; writing a batch again replaces it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))

    def read(self, schema: T.StructType) -> DataFrame:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
        if not fs.exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)


def upsert_handler(target: KeyedWindowTable, rejects: BatchLog,
                   contract: contracts.TableContract = contracts.FACT_PAGE_VIEWS):
    """A foreachBatch handler: conforming rows are upserted, the others logged with a reason."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            target.upsert(contracts.conform(batch, contract))
            rejects.write(contracts.rejected_rows(batch, contract), batch_id)
        finally:
            batch.unpersist()

    return handle


def change_log_handler(write, contract: contracts.TableContract = contracts.FACT_PAGE_VIEWS):
    """A foreachBatch handler appending each batch's changed rows with its batch_id.

    ``write(rows, batch_id)`` must make a batch appended twice appear once
    (for example by replacing the batch's partition, or by checking the id).
    Rows are conformed first, batch_id leading, in the contract's order.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = contracts.conform(batch, contract)
        rows = rows.select(F.lit(batch_id).cast("bigint").alias("batch_id"), *rows.columns)
        write(rows, batch_id)

    return handle


def append_missing(read, append, keys: tuple[str, ...] = ("window_start", "url")):
    """A change-log writer that appends only the rows of a batch that the target does not hold yet.

    ``read()`` gives the target and ``append(rows)`` adds to it.  A batch that was
    written before, in full or in part, then stands there once.
    """

    def write(rows: DataFrame, batch_id: int) -> None:
        held = read().where(F.col("batch_id") == batch_id).select(*keys)
        append(rows.join(held, list(keys), "left_anti").select(*rows.columns))

    return write


def jdbc_change_log_writer(spark: SparkSession, url: str, table: str, properties: dict):
    """Append each batch to an existing JDBC table, once however often it is replayed."""
    return append_missing(lambda: connectors.read_jdbc(spark, url, table, properties),
                          lambda rows: connectors.append_jdbc(rows, url, table, properties))
