"""Click messages: decoding, parsing, quarantine, deduplication and counts.

All operators work on batch and streaming DataFrames alike (the counts need
a watermark to run in update or append mode on a stream).  Event-time
windows use :func:`pyspark.sql.functions.window`, which buckets by epoch
time and so does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import clicks as cf

PARSED_COLUMNS = ["partition", "offset", "arrival_ts", "valid_json", "eventid", "userid", "url",
                  "event_timestamp", "action"]
EVENT_COLUMNS = ["partition", "offset", "arrival_ts", "eventid", "userid", "url", "event_timestamp",
                 "action"]
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset and the payload decoded as UTF-8 text (U+FFFD for invalid bytes)."""
    return messages.select("partition", "offset", cf.decode_utf8("value").alias("text"))


def parse_messages(messages: DataFrame) -> DataFrame:
    """One row per message with the five payload fields; broken payloads give NULL fields."""
    decoded = messages.select("partition", "offset", F.col("timestamp").alias("arrival_ts"),
                              cf.decode_utf8("value").alias("_text"))
    return cf.parse_payload_columns(decoded, "_text", ["partition", "offset", "arrival_ts"])


def parse_text_lines(lines: DataFrame, text_column: str = "line") -> DataFrame:
    """Parse already-decoded payload text (for example archived lines) into the five fields."""
    return cf.parse_payload_columns(lines, text_column, []).drop("valid_json")


def countable_events(parsed: DataFrame) -> DataFrame:
    """Parsed messages that carry an event time; the others count nowhere."""
    return parsed.where(F.col("event_timestamp").isNotNull())


def quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be counted, with the raw payload text and a reason.

    reason is ``not_json`` when the payload is not one JSON object (NULL
    payloads included) and ``bad_timestamp`` when the event time is absent,
    NULL or unparseable.
    """
    decoded = messages.select("partition", "offset", F.col("timestamp").alias("arrival_ts"),
                              cf.decode_utf8("value").alias("payload"))
    parsed = cf.parse_payload_columns(decoded, "payload", ["partition", "offset", "arrival_ts", "payload"])
    return uncountable(parsed)


def uncountable(parsed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The same for messages that are parsed already and still have their payload."""
    reason = (F.when(~F.col("valid_json"), F.lit("not_json"))
              .when(F.col("event_timestamp").isNull(), F.lit("bad_timestamp")))
    return (parsed.select(*(extra or []), "partition", "offset", "arrival_ts", "payload", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def windowed_counts(events: DataFrame, key: str, size: str = "1 minute",
                    count_name: str = "view_count") -> DataFrame:
    """Messages per tumbling event-time window and ``key``; a NULL key is its own group.

    Start is included and end excluded.  Counting is a partial aggregate, so
    a hot key (such as the home page) is combined map-side before the shuffle.
    """
    counted = (events.groupBy(F.window("event_timestamp", size).alias("w"), F.col(key))
               .agg(F.count(F.lit(1)).alias(count_name)))
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          key, F.col(count_name).cast("bigint"))


def page_views(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """window_start, window_end, url, view_count: messages per URL per window, any action."""
    return windowed_counts(events, "url", size, "view_count")


def action_counts(events: DataFrame, size: str = "1 minute") -> DataFrame:
    """window_start, window_end, action, event_count: messages per action per window."""
    return windowed_counts(events, "action", size, "event_count")


def _copy_tag() -> Column:
    """NULL for events with an id; a message-unique value for events without one.

    Events without an id never equal anything, so the tag keeps each of them
    in a group of its own.
    """
    return F.when(F.col("eventid").isNull(),
                  F.struct(F.col("partition"), F.col("offset")))


def dedup_events(events: DataFrame) -> DataFrame:
    """Keep one copy of each event (equal eventid and event time), the earliest to arrive.

    Ties on arrival time go to the smaller partition, then the smaller offset.
    The choice is a ``min`` over a struct ordered that way, which Spark
    computes by sorting before and after the shuffle; groups are small, since
    copies of one event are few.
    """
    first = F.min(F.struct("arrival_ts", "partition", "offset", "userid", "url", "action"))
    kept = (events.groupBy("eventid", _copy_tag().alias("_tag"), "event_timestamp")
            .agg(first.alias("k")))
    return kept.select("k.partition", "k.offset", "k.arrival_ts", "eventid", "k.userid", "k.url",
                       "event_timestamp", "k.action")


def dedup_events_stream(events: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Streaming deduplication with state bounded by an event-time watermark.

    Copies share eventid and event time; the event time in the key lets
    Spark drop state for keys behind the watermark.
    """
    return (events.withColumn("_tag", _copy_tag())
            .withWatermark("event_timestamp", delay)
            .dropDuplicates(["eventid", "_tag", "event_timestamp"])
            .select(*EVENT_COLUMNS))


def user_click_counts(events: DataFrame) -> DataFrame:
    """event_date, userid, clicks: messages per user per UTC day of event time."""
    return (events.groupBy(utc_date(F.col("event_timestamp")).alias("event_date"), "userid")
            .agg(F.count(F.lit(1)).cast("bigint").alias("clicks")))


def sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """userid, session_start, session_end, clicks, cart_adds, checkouts: visits separated by more than ``gap``.

    Clicks within one stretch of the clock as long as ``gap`` always belong
    together, so they are summed up first, before the shuffle.  Only these sums
    are put in order per user, and their number is bounded by the time covered,
    however busy a user is.  Events without a userid are left out.
    """
    length = F.lit(gap // dt.timedelta(microseconds=1))
    at = F.unix_micros("event_timestamp")
    sums = {"clicks": F.count(F.lit(1)), "cart_adds": F.count_if(F.col("action") == "add_to_cart"),
            "checkouts": F.count_if(F.col("action") == "checkout")}
    stretches = (events.where(F.col("userid").isNotNull())
                 .groupBy("userid", (at - F.pmod(at, length)).alias("stretch"))
                 .agg(F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"),
                      *[c.alias(n) for n, c in sums.items()]))
    along = Window.partitionBy("userid").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(along))
    numbered = (stretches.withColumn("starts", F.coalesce((pause > length).cast("int"), F.lit(0)))
                .withColumn("session", F.sum("starts").over(along)))
    return (numbered.groupBy("userid", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(n).cast("bigint").alias(n) for n in sums])
            .drop("session"))


def field_profile(messages: DataFrame) -> DataFrame:
    """topic, arrival_date, field_name, json_type, message_count: what the payloads of each day carry.

    A name repeated in one payload counts by its last value.  Payloads that are
    not one JSON object count under a null name and the type ``invalid``.
    """
    text = F.col("text")
    decoded = messages.select("topic", utc_date(F.col("timestamp")).alias("arrival_date"), cf.decode_utf8("value").alias("text"))
    fields = decoded.select("topic", "arrival_date", F.when(cf.is_json_object(text), cf.top_level_fields(text)).alias("fields"))
    names = F.transform("fields", lambda f: f["field_name"])
    last = F.filter("fields", lambda f, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), f["field_name"]))
    found = fields.select("topic", "arrival_date", F.explode(last).alias("f")).select(
        "topic", "arrival_date", "f.field_name", cf.json_type(F.col("f.value")).alias("json_type"))
    invalid = fields.where(F.col("fields").isNull()).select(
        "topic", "arrival_date", F.lit(None).cast("string").alias("field_name"), F.lit("invalid").alias("json_type"))
    return (found.union(invalid).groupBy("topic", "arrival_date", "field_name", "json_type")
            .agg(F.count(F.lit(1)).alias("message_count")))


def page_views_by_country(events: DataFrame, users: DataFrame, size: str = "1 minute") -> DataFrame:
    """window_start, window_end, country, view_count, each click joined to its event day's users.

    Clicks are first counted per (window, user, day), which bounds the rows of
    any one user, however active, by the windows in a day; only those partial
    counts are joined to the users of that day (a left join: unknown users
    count under a NULL country) and then summed per country.
    """
    per_user = (events.groupBy(F.window("event_timestamp", size).alias("w"),
                               utc_date(F.col("event_timestamp")).alias("snapshot_date"),
                               F.col("userid").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("n")))
    dims = users.select("snapshot_date", "user_id", "country")
    joined = per_user.join(dims, ["snapshot_date", "user_id"], "left")
    return (joined.groupBy("w", "country").agg(F.sum("n").cast("bigint").alias("view_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "country", "view_count"))


def encode_events(parsed: DataFrame) -> DataFrame:
    """partition, offset, json: events serialised back to the producer's JSON."""
    return parsed.select("partition", "offset", cf.encode_event(
        F.col("eventid"), F.col("userid"), F.col("url"), F.col("event_timestamp"),
        F.col("action")).alias("json"))
