"""Landing jobs: daily extracts to dated CSV folders, the click topic to the raw archive."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import clicks
from shoplake.plans import orders_fact
from shoplake.session import run_folder
from shoplake.sinks.tables import DayPartitionedTable
from shoplake.sources import landed_csv, tables, topic
from shoplake.streaming import archive
from shoplake.streaming.queries import watch

SCHEMA_VERSION = 1
MANIFEST = "table_name string, snapshot_date date, row_count long, schema_version int"


def _extract_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: tables.read_table(spark, tables_dir, t) for name, t in landed_csv.TABLE_OF.items()}


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """What is landed under ``root``: rows and schema version of every extract and day."""
    return spark.read.schema(MANIFEST).parquet(f"{root.rstrip('/')}/_manifest")


def land_extracts(spark: SparkSession, sources: dict[str, DataFrame], root: str, version: int = SCHEMA_VERSION) -> DataFrame:
    """Land all days of the given extracts under ``root/yyyy/MM/dd/`` and write the manifest.

    The manifest is counted from the sources in one aggregation and written
    after the files.  Days landed earlier stay in it, and a day landed again
    replaces its rows.
    """
    for name, rows in sources.items():
        landed_csv.land(rows, root, name, version)
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("snapshot_date").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        .select(F.lit(name).alias("table_name"), "snapshot_date", "row_count") for name, df in sources.items()])
    (counts.withColumn("schema_version", F.lit(version)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("table_name", "snapshot_date").parquet(f"{root.rstrip('/')}/_manifest"))
    return read_manifest(spark, root).select("table_name", "snapshot_date", "row_count")


def land_snapshots(spark: SparkSession, tables_dir: str, root: str, days: list[dt.date] | None = None) -> DataFrame:
    """Land the Users, Products and Orders of ``days`` (every day when None); the manifest."""
    sources = _extract_tables(spark, tables_dir)
    if days is not None:
        sources = {name: df.where(F.col("snapshot_date").isin(list(days))) for name, df in sources.items()}
    return land_extracts(spark, sources, root)


def read_versions(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All landed days of an extract as one table, each read by the schema version that the manifest gives for it.

    Columns that a version lacks are null.  An unknown version, or a file whose
    header is not that of its day's version, fails the read.
    """
    days: dict[int, list[dt.date]] = {}
    for row in read_manifest(spark, root).where(F.col("table_name") == name).collect():
        days.setdefault(row.schema_version, []).append(row.snapshot_date)
    parts = []
    for version in sorted(days):
        paths = [landed_csv.day_path(root, day, name) for day in sorted(days[version])]
        parts.append(landed_csv.read_landed(spark, paths, name, version).select(F.lit(version).alias("schema_version"), "*"))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = ["schema_version", *landed_csv.read_columns(name)]
    later = [c for c in every.columns if c not in names]
    return every.select(*names, *[F.to_date(c).alias(c) if c.endswith("_date") else F.col(c) for c in later])


def snapshot_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every extract day as CSV and return the manifest of what was landed."""
    return land_snapshots(spark, tables_dir, f"{run_folder(spark, 'snapshot_landing')}/raw-data")


def csv_snapshot_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products landed as CSV and read back with a declared schema and a header check."""
    root = f"{run_folder(spark, 'csv_snapshot_read')}/raw-data"
    land_snapshots(spark, tables_dir, root)
    return landed_csv.read_all_days(spark, root, "Products")


def csv_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders landed as CSV and read back with header and type inference."""
    root = f"{run_folder(spark, 'csv_schema_inference')}/raw-data"
    land_snapshots(spark, tables_dir, root)
    return landed_csv.read_inferred(spark, f"{root}/*/*/*/Orders.csv", "Orders")


def snapshot_for_date(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One day's landed orders, read from its dated folder only (the latest day by default)."""
    root = f"{run_folder(spark, 'snapshot_for_date')}/raw-data"
    land_snapshots(spark, tables_dir, root)
    if day is None:
        day = tables.read_orders(spark, tables_dir).agg(F.max("snapshot_date")).first()[0]
    return landed_csv.read_day(spark, root, day, "Orders")


def orders_fact_from_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every day's extracts as CSV, then build fact_orders of all days from those files alone."""
    folder = run_folder(spark, "orders_fact_from_landing")
    root = f"{folder}/raw-data"
    land_snapshots(spark, tables_dir, root)
    users, products, orders = (landed_csv.read_all_days(spark, root, name) for name in ("Users", "Products", "Orders"))
    orders_fact.left_out_report(users, products, orders).write.parquet(f"{folder}/left_out_report")
    table = DayPartitionedTable(spark, f"{folder}/fact_orders", orders_fact.DAILY_FACT_SCHEMA)
    table.write_days(orders_fact.fact_rows(users, products, orders), orders_fact.extract_days(orders))
    return table.read()


def ingest(spark: SparkSession, tables_dir: str, messages: DataFrame, folder: str) -> DataFrame:
    """Land the extracts, then archive the topic, then write and return the ingest manifest.

    The manifest has one row per (source, day): extracts by snapshot_date,
    clicks by UTC arrival date (messages with a value).  A failed landing or
    archive raises before any manifest is written.
    """
    root = f"{folder}/raw-data"
    landed = land_snapshots(spark, tables_dir, root)
    q = archive.start_archive(messages, f"{folder}/archive", f"{folder}/_checkpoints/archive")
    watch([q])
    archived = (archive.read_archive(spark, f"{folder}/archive").groupBy("ingest_date")
                .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                .select(F.lit("clicks").alias("source"), F.col("ingest_date").alias("day"), "row_count"))
    manifest = (landed.select(F.col("table_name").alias("source"), F.col("snapshot_date").alias("day"),
                              "row_count")
                .unionByName(archived).withColumn("schema_version", F.lit(SCHEMA_VERSION)))
    manifest.write.mode("overwrite").parquet(f"{folder}/_ingest_manifest")
    return spark.read.parquet(f"{folder}/_ingest_manifest").select("source", "day", "row_count")


def raw_landing_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the day's extracts, then archive the click topic; the per-source, per-day manifest."""
    folder = run_folder(spark, "raw_landing_ingest")
    return ingest(spark, tables_dir, topic.table_stream(spark, tables_dir), folder)


def click_publish(spark: SparkSession, tables_dir: str, publish=None, read_back=None) -> DataFrame:
    """Publish parsed events as unkeyed JSON messages and read them back parsed.

    ``publish(messages)`` and ``read_back()`` default to a folder of text
    files (one message per line); with a broker, pass writers built on
    :func:`publish_to_kafka`.
    """
    events = clicks.parse_messages(tables.read_clicks(spark, tables_dir)).where("valid_json")
    messages = clicks.encode_events(events).select(F.col("json").alias("value"))
    if publish is None:
        path = f"{run_folder(spark, 'click_publish')}/topic"
        messages.write.mode("errorifexists").text(path)
        lines = spark.read.text(path)
    else:
        publish(messages)
        lines = read_back()
    parsed = clicks.parse_text_lines(lines, "value")
    return parsed.select("eventid", "userid", "url", "event_timestamp", "action")


def publish_to_kafka(servers: str, topic_name: str, options: dict | None = None):
    """A publisher writing each message as an unkeyed record to ``topic_name`` on ``servers``."""

    def publish(messages: DataFrame) -> None:
        (messages.select(F.col("value").cast("binary").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", servers).option("topic", topic_name)
         .options(**(options or {})).save())

    return publish
