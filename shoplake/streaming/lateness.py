"""How many messages of each micro-batch come after the watermark has closed their window.

Every batch stores its figures with the largest event time seen so far, from
which the next one takes its watermark.  A batch that is run again finds the same
watermark and replaces its own figures.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import clicks
from shoplake.streaming.page_views import BatchLog

#: The page-view stream's watermark delay and window.
DELAY = SIZE = dt.timedelta(minutes=1)

SCHEMA = T.StructType([
    T.StructField("arrival_date", T.DateType()), T.StructField("messages", T.LongType()), T.StructField("no_event_time", T.LongType()),
    T.StructField("late_messages", T.LongType()), T.StructField("on_time", T.LongType()), T.StructField("latest_event", T.TimestampType()),
])


def figures(parsed: DataFrame, latest_event: dt.datetime | None, delay: dt.timedelta = DELAY, size: dt.timedelta = SIZE) -> DataFrame:
    """Per arrival date, how many messages came, and how many had no event time, came late or came in time.

    ``latest_event`` is the largest event time of earlier batches, or None.
    """
    micros = dt.timedelta(microseconds=1)
    seen, at = F.lit(latest_event).cast("timestamp"), F.unix_micros("event_timestamp")
    window_end = at - F.pmod(at, F.lit(size // micros)) + size // micros
    late = F.count_if(window_end <= F.unix_micros(seen) - delay // micros)
    counted = (parsed.groupBy(clicks.utc_date(F.col("arrival_ts")).alias("arrival_date"))
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(at.isNull()).alias("no_event_time"), late.alias("late_messages"),
                    F.greatest(F.max("event_timestamp"), seen).alias("latest_event")))
    on_time = F.col("messages") - F.col("no_event_time") - F.col("late_messages")
    return counted.select("arrival_date", "messages", "no_event_time", "late_messages", on_time.alias("on_time"), "latest_event")


def handler(log: BatchLog):
    """A foreachBatch handler over raw messages that writes each batch's figures to ``log``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = log.read(SCHEMA).where(F.col("batch_id") < batch_id).agg(F.max("latest_event")).first()[0]
        log.write(figures(clicks.parse_messages(batch), before), batch_id)

    return handle
