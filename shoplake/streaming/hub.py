"""One reading of the click topics for several outputs that load at their own pace.

Each micro-batch is parsed once and staged as a table.  Every output then loads
the staged batches in order, in a thread of its own, and records the last one it
has loaded.  An output that refuses a batch stays behind and tries again from
there; the others neither wait for it nor load anything twice.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.functions import clicks as cf
from shoplake.operators import clicks
from shoplake.sinks import fs
from shoplake.sinks.tables import CommitLog, PartedTable, summed
from shoplake.streaming import archive
from shoplake.streaming.page_views import BatchLog

#: Loads one parsed batch, given its number.
Output = Callable[[DataFrame, int], None]
#: What messages are counted by, and how long a key may be.
KEY_LENGTHS = {"url": 255, "action": None}
COUNT_KEYS = ["topic", "window_start", "window_end", "item"]
COUNT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("item", T.StringType()),
    T.StructField("message_count", T.LongType()), T.StructField("window_day", T.DateType()),
])


def parsed_with_payload(messages: DataFrame) -> DataFrame:
    """All that any output needs of a message, from one parse."""
    keep = ["topic", "partition", "offset", "arrival_ts", "payload"]
    decoded = messages.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_ts"),
                              cf.decode_utf8("value").alias("payload"))
    return cf.parse_payload_columns(decoded, "payload", keep)


class ClickHub:
    """Stages parsed batches under ``folder`` and feeds them to ``outputs``.

    An output is a callable taking ``(parsed, batch_id)``.  It may get a batch
    again after a stop between its load and the record of it, and must then
    leave its target as it was.
    """

    def __init__(self, spark: SparkSession, folder: str, outputs: dict[str, Output]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.outputs = outputs
        self.loaded = {name: CommitLog(spark, f"{self.folder}/_loaded/{name}") for name in outputs}
        self.refusals: dict[str, Exception] = {}
        self._threads = {name: ThreadPoolExecutor(1, f"load-{name}") for name in outputs}

    def _staged(self, batch_id: int) -> str:
        return f"{self.folder}/staged/{batch_id:010d}"

    def last_loaded(self, name: str) -> int:
        return int(self.loaded[name].parts().get("batch", ["-1"])[0])

    def _load_waiting(self, name: str) -> None:
        """Load what is staged and not loaded yet; stop at the first refusal."""
        batch_id = self.last_loaded(name) + 1
        while fs.exists(self.spark, f"{self._staged(batch_id)}/_SUCCESS"):
            try:
                self.outputs[name](self.spark.read.parquet(self._staged(batch_id)), batch_id)
            except Exception as refusal:  # whatever the target raises; it is kept and raised by finish()
                self.refusals[name] = refusal
                return
            self.loaded[name].commit({"batch": [str(batch_id)]})
            self.refusals.pop(name, None)
            batch_id += 1

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """The foreachBatch handler: stage the batch and wake every output."""
        if not fs.exists(self.spark, f"{self._staged(batch_id)}/_SUCCESS"):
            parsed_with_payload(batch).write.mode("overwrite").parquet(self._staged(batch_id))
        for name, thread in self._threads.items():
            thread.submit(self._load_waiting, name)

    def finish(self, attempts: int = 5) -> None:
        """Wait until all outputs have loaded everything; raise the refusal of one that still refuses."""
        for _ in range(attempts):
            for waiting in [thread.submit(self._load_waiting, name) for name, thread in self._threads.items()]:
                waiting.result()
            if not self.refusals:
                return
        raise next(iter(self.refusals.values()))


def counts_table(spark: SparkSession, path: str) -> PartedTable:
    """Messages per topic, minute and item, by day; merged batches add up."""
    return PartedTable(spark, path, COUNT_SCHEMA, "window_day", summed([*COUNT_KEYS, "window_day"], ["message_count"]))


def _is_key(item: str) -> Column:
    most = KEY_LENGTHS[item]
    return F.col(item).isNotNull() & (F.char_length(item) <= most if most else F.lit(True))


def count_output(table: PartedTable, item: str) -> Output:
    """Count messages per minute and ``item`` into ``table``, each batch once."""

    def load(parsed: DataFrame, batch_id: int) -> None:
        events = clicks.countable_events(parsed).where(_is_key(item))
        counts = (events.groupBy("topic", F.window("event_timestamp", "1 minute").alias("w"), F.col(item).alias("item"))
                  .agg(F.count(F.lit(1)).alias("message_count")))
        table.merge(counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "item",
                                  "message_count", clicks.utc_date(F.col("w.start")).alias("window_day")), batch_id)

    return load


def archive_output(path: str) -> Output:
    """Every payload as a line of text, by batch and arrival date."""

    def load(parsed: DataFrame, batch_id: int) -> None:
        lines = parsed.where(F.col("payload").isNotNull()).select(
            clicks.utc_date(F.col("arrival_ts")).alias("ingest_date"), archive.as_line(F.col("payload")).alias("value"))
        (lines.write.mode("overwrite").partitionBy("ingest_date").option("maxRecordsPerFile", archive.DEFAULT_MAX_LINES_PER_FILE)
         .text(f"{path}/batch={batch_id}"))

    return load


def quarantine_output(log: BatchLog) -> Output:
    """Messages that cannot be counted, with the reason."""
    return lambda parsed, batch_id: log.write(clicks.uncountable(parsed, ["topic"]), batch_id)


def rejected_output(log: BatchLog) -> Output:
    """Messages with an event time, one row for each count that their url or action cannot be a key of."""

    def load(parsed: DataFrame, batch_id: int) -> None:
        refused = F.array_compact(F.array(*[F.when(~_is_key(item), F.lit(item)) for item in KEY_LENGTHS]))
        rows = clicks.countable_events(parsed)
        log.write(rows.select("topic", "partition", "offset", "event_timestamp", *KEY_LENGTHS, F.explode(refused).alias("refused_key")), batch_id)

    return load
