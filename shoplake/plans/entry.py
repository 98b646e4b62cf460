"""The shop's ETL entry point: the day's order facts, then the page-view streams.

The batch load runs first; a failure there raises before any stream starts.
The streams then run as independent queries (one per sink), all watched, and
the first failure is raised rather than printed and swallowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans import orders_fact, streams
from shoplake.session import run_folder
from shoplake.sinks.tables import VersionedTable
from shoplake.sources import tables, topic
from shoplake.streaming.queries import watch


def run(spark: SparkSession, tables_dir: str, messages_for_sink, folder: str,
        sinks: tuple[str, ...] = ("primary", "warehouse"), trigger: dict | None = None) -> DataFrame:
    """Load the latest day's fact_orders, then keep fact_page_views in every sink.

    ``messages_for_sink(sink)`` returns the message stream for one sink's
    query (each query reads the topic itself, with its own offsets).
    Returns the loaded fact_orders.
    """
    day = orders_fact.latest_day(tables.read_orders(spark, tables_dir))
    fact = VersionedTable(spark, f"{folder}/fact_orders", orders_fact.FACT_SCHEMA)
    orders_fact.load_day(spark, tables_dir, day, [fact.replace])
    started = [streams.keep_page_views(spark, messages_for_sink(s), f"{folder}/{s}", name=f"page_views_{s}",
                                       trigger=trigger) for s in sinks]
    watch([q for q, _, _ in started])
    return fact.read()


def etl_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the entry point over the tables (the topic read as a file stream); the loaded fact_orders."""
    folder = run_folder(spark, "etl_entry")
    return run(spark, tables_dir, lambda sink: topic.table_stream(spark, tables_dir), folder)
