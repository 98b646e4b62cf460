"""Streaming jobs over the click topic, run to completion with ``availableNow``.

Offline, the topic is the click_messages table read as a file stream; on a
cluster :func:`shoplake.sources.topic.kafka_stream` gives the same columns.
Every job checkpoints its queries under a fresh run folder of the shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import clicks, contracts
from shoplake.session import run_folder
from shoplake.sinks import connectors
from shoplake.sources import topic
from shoplake.streaming import archive, hub, lateness, page_views as pv
from shoplake.streaming.queries import start_files, start_foreach_batch, watch

ACTION_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("action", T.StringType()), T.StructField("event_count", T.LongType()),
])
ACTION_CONTRACT = contracts.TableContract("fact_action_counts", (
    contracts.ColumnSpec("window_start", "timestamp"), contracts.ColumnSpec("window_end", "timestamp"),
    contracts.ColumnSpec("action", "string"), contracts.ColumnSpec("event_count", "bigint"),
), ("window_start", "action"))


def keep_page_views(spark: SparkSession, messages: DataFrame, folder: str, name: str = "page_views",
                    trigger: dict | None = None, target: pv.KeyedWindowTable | None = None):
    """Start the page-view query upserting into ``folder``/fact_page_views; returns (query, table, rejects).

    Another ``target`` may take the table's place, for example one that was restored.
    """
    target = target or pv.KeyedWindowTable(spark, f"{folder}/fact_page_views")
    rejects = pv.BatchLog(spark, f"{folder}/rejected_page_views")
    q = start_foreach_batch(pv.count_stream(messages), name, f"{folder}/_checkpoints/{name}",
                            pv.upsert_handler(target, rejects), trigger=trigger)
    return q, target, rejects


def page_views_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_page_views kept from the click stream by upsert, read back."""
    folder = run_folder(spark, "page_views_stream")
    q, target, _ = keep_page_views(spark, topic.table_stream(spark, tables_dir), folder)
    watch([q])
    return target.read()


def action_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute action counts kept from the click stream by upsert on (window_start, action)."""
    folder = run_folder(spark, "action_counts_stream")
    target = pv.KeyedWindowTable(spark, f"{folder}/fact_action_counts", ACTION_COUNT_SCHEMA, key="action")
    rejects = pv.BatchLog(spark, f"{folder}/rejected_action_counts")
    counts = pv.count_stream(topic.table_stream(spark, tables_dir), "action", "event_count")
    q = start_foreach_batch(counts, "action_counts", f"{folder}/_checkpoints/action_counts",
                            pv.upsert_handler(target, rejects, ACTION_CONTRACT))
    watch([q])
    return target.read()


def page_views_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_page_views kept in two sinks by two independent queries, with a sink column."""
    folder = run_folder(spark, "page_views_fanout")
    started = [keep_page_views(spark, topic.table_stream(spark, tables_dir), f"{folder}/{sink}",
                               name=f"page_views_{sink}") for sink in ("primary", "warehouse")]
    watch([q for q, _, _ in started])
    return started[0][1].read().select(F.lit("primary").alias("sink"), "*").unionByName(
        started[1][1].read().select(F.lit("warehouse").alias("sink"), "*"))


def page_views_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each micro-batch's changed counts appended with its batch id (a change log, not a fact table)."""
    folder = run_folder(spark, "page_views_change_log")
    log = pv.BatchLog(spark, f"{folder}/page_view_changes")
    q = start_foreach_batch(pv.count_stream(topic.table_stream(spark, tables_dir)), "page_view_changes",
                            f"{folder}/_checkpoints/changes",
                            pv.change_log_handler(lambda rows, b: log.write(rows.drop("batch_id"), b)))
    watch([q])
    return log.read(pv.PAGE_VIEW_SCHEMA).select("batch_id", *pv.PAGE_VIEW_SCHEMA.fieldNames())


def page_views_warehouse_append(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                                options: dict | None = None) -> DataFrame:
    """Each micro-batch's changed counts appended through a connector, batch_id first, read back."""
    folder = run_folder(spark, "page_views_warehouse_append")
    opts = options or {"path": f"{folder}/fact_page_views"}
    if options is None:
        connectors.write_connector(spark.createDataFrame([], pv.CHANGE_SCHEMA), fmt, opts, "append")
    q = start_foreach_batch(pv.count_stream(topic.table_stream(spark, tables_dir)), "page_views_warehouse",
                            f"{folder}/_checkpoints/warehouse",
                            pv.change_log_handler(pv.append_missing(
                                lambda: connectors.read_connector(spark, fmt, opts),
                                lambda rows: connectors.write_connector(rows, fmt, opts, "append"))))
    watch([q])
    return connectors.read_connector(spark, fmt, opts)


def page_views_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute counts emitted once each, after the watermark closes the window (append mode)."""
    folder = run_folder(spark, "page_views_closed_windows")
    counts = pv.count_stream(topic.table_stream(spark, tables_dir))
    q = start_files(contracts.conform(counts, contracts.FACT_PAGE_VIEWS), "page_views_closed",
                    f"{folder}/_checkpoints/closed", f"{folder}/closed_page_views")
    watch([q])
    return spark.read.schema(pv.PAGE_VIEW_SCHEMA).parquet(f"{folder}/closed_page_views")


def click_dedup_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with redelivered copies removed inside the stream, state bounded by the watermark."""
    folder = run_folder(spark, "click_dedup_stream")
    events = clicks.countable_events(clicks.parse_messages(topic.table_stream(spark, tables_dir)))
    q = start_files(clicks.dedup_events_stream(events), "click_dedup", f"{folder}/_checkpoints/dedup",
                    f"{folder}/events")
    watch([q])
    return spark.read.parquet(f"{folder}/events").select(*clicks.EVENT_COLUMNS)


def click_archive_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's raw payload archived as text lines by arrival date, read back."""
    folder = run_folder(spark, "click_archive_stream")
    q = archive.start_archive(topic.table_stream(spark, tables_dir), f"{folder}/archive",
                              f"{folder}/_checkpoints/archive")
    watch([q])
    return archive.read_archive(spark, f"{folder}/archive")


def click_stream_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and page-view counts fed from one topic by two checkpointed queries; the counts."""
    folder = run_folder(spark, "click_stream_fanout")
    qa = archive.start_archive(topic.table_stream(spark, tables_dir), f"{folder}/archive",
                               f"{folder}/_checkpoints/archive")
    qc, target, _ = keep_page_views(spark, topic.table_stream(spark, tables_dir), folder)
    watch([qa, qc])
    return target.read()


def hub_outputs(spark: SparkSession, folder: str) -> dict[str, hub.Output]:
    """Counts by url and by action, archive, quarantine and rejected messages, each under ``folder``."""
    return {
        "page_views": hub.count_output(hub.counts_table(spark, f"{folder}/page_views"), "url"),
        "action_counts": hub.count_output(hub.counts_table(spark, f"{folder}/action_counts"), "action"),
        "archive": hub.archive_output(f"{folder}/archive"),
        "quarantine": hub.quarantine_output(pv.BatchLog(spark, f"{folder}/quarantine")),
        "rejected": hub.rejected_output(pv.BatchLog(spark, f"{folder}/rejected")),
    }


def feed_hub(spark: SparkSession, messages: DataFrame, folder: str, outputs: dict[str, hub.Output]) -> DataFrame:
    """Feed all ``outputs`` from one reading of ``messages``; the two count tables with an output column."""
    clicks_hub = hub.ClickHub(spark, folder, outputs)
    watch([start_foreach_batch(messages, "click_hub", f"{folder}/_checkpoints/hub", clicks_hub.handle, "append")])
    clicks_hub.finish()
    views, actions = (hub.counts_table(spark, f"{folder}/{name}").read().select(F.lit(name).alias("output"), *hub.COUNT_KEYS, "message_count")
                      for name in ("page_views", "action_counts"))
    return views.union(actions).select("output", "topic", "window_start", "window_end", "item", "message_count")


def report_lateness(spark: SparkSession, messages: DataFrame, folder: str) -> pv.BatchLog:
    """Run what is there of ``messages`` and store how many of each micro-batch came too late for their window."""
    log = pv.BatchLog(spark, f"{folder}/lateness")
    watch([start_foreach_batch(messages, "lateness", f"{folder}/_checkpoints/lateness", lateness.handler(log), "append")])
    return log


def restore_page_views(spark: SparkSession, archive_path: str, target: pv.KeyedWindowTable) -> None:
    """Fill a lost page-view table from the archive, closed windows included.

    The stream can then go on from its checkpoint: it sets totals, so a window
    that is still open gets its count from the stream's own state.
    """
    target.upsert(contracts.conform(recount_archive(spark, archive_path), contracts.FACT_PAGE_VIEWS))


def page_views_from_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page-view counts recomputed in batch from the archive written by the archiving stream."""
    folder = run_folder(spark, "page_views_from_archive")
    q = archive.start_archive(topic.table_stream(spark, tables_dir), f"{folder}/archive",
                              f"{folder}/_checkpoints/archive")
    watch([q])
    return recount_archive(spark, f"{folder}/archive")


def recount_archive(spark: SparkSession, archive_path: str, days=None) -> DataFrame:
    """Page views per URL per minute from archived lines (optionally only event days ``days``)."""
    events = clicks.countable_events(clicks.parse_text_lines(archive.read_archive(spark, archive_path)))
    if days is not None:
        events = events.where(clicks.utc_date(F.col("event_timestamp")).isin(list(days)))
    return clicks.page_views(events)


def backfill_day_from_archive(spark: SparkSession, archive_path: str, target: pv.KeyedWindowTable, day) -> None:
    """Recount event day ``day`` from the whole archive and replace exactly that day's rows in ``target``.

    Urls that cannot be keys are left out, as in the stream.  Other days'
    partitions are not touched.
    """
    counts = recount_archive(spark, archive_path, days=[day])
    target.replace_days(contracts.conform(counts, contracts.FACT_PAGE_VIEWS), [day])
