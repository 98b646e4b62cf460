"""The order fact table: build it per extract day and load it restart-safely.

A day's fact rows come from that day's three extracts only: each is cleaned,
orders are joined to users and products on exact ids, and rows that break the
fact_orders contract (strings over 255 characters, amounts that do not fit
decimal(10,2)) are left out.  ``total_amount`` is carried as sent, never
recomputed from quantity and price.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning, contracts, joins
from shoplake.session import run_folder
from shoplake.sinks import connectors
from shoplake.sinks.tables import BucketTable, DayPartitionedTable, VersionedTable, latest
from shoplake.sources import tables

FACT_COLUMNS = contracts.FACT_ORDERS.column_names
FACT_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()), T.StructField("user_id", T.StringType()),
    T.StructField("product_id", T.StringType()), T.StructField("quantity", T.IntegerType()),
    T.StructField("total_amount", T.DecimalType(10, 2)), T.StructField("signup_date", T.TimestampType()),
    T.StructField("country", T.StringType()), T.StructField("category", T.StringType()),
    T.StructField("product_price", T.DecimalType(10, 2)),
])
DAILY_FACT_SCHEMA = T.StructType([T.StructField("snapshot_date", T.DateType()), *FACT_SCHEMA.fields])


def fact_rows(users: DataFrame, products: DataFrame, orders: DataFrame, days: list[dt.date] | None = None) -> DataFrame:
    """snapshot_date plus the fact_orders columns, for ``days`` (all days when None).

    The day filter is applied to the raw scans, so Parquet skips the other
    days' row groups.
    """
    if days is not None:
        keep = F.col("snapshot_date").isin(list(days))
        users, products, orders = users.where(keep), products.where(keep), orders.where(keep)
    joined = joins.orders_joined(cleaning.clean_orders(orders), cleaning.clean_users(users),
                                 cleaning.clean_products(products))
    joined = joined.withColumnRenamed("price", "product_price")
    return contracts.conform(joined, contracts.FACT_ORDERS, extra=["snapshot_date"])


def left_out_report(users: DataFrame, products: DataFrame, orders: DataFrame,
                    days: list[dt.date] | None = None) -> DataFrame:
    """Per day, how many order rows each step left out: cleaning, the joins, the contract."""
    if days is not None:
        keep = F.col("snapshot_date").isin(list(days))
        users, products, orders = users.where(keep), products.where(keep), orders.where(keep)
    clean_o = cleaning.clean_orders(orders)
    cu, cp = cleaning.clean_users(users), cleaning.clean_products(products)
    raw_n = orders.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_n = clean_o.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("clean_rows"))
    joined = joins.orders_joined(clean_o, cu, cp).withColumnRenamed("price", "product_price")
    joined_n = joined.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("joined_rows"))
    fact_n = (joined.where(contracts.is_conforming(contracts.FACT_ORDERS))
              .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("fact_rows")))
    rep = raw_n.join(clean_n, "snapshot_date", "left").join(joined_n, "snapshot_date", "left") \
        .join(fact_n, "snapshot_date", "left").fillna(0)
    return rep.select("snapshot_date", "raw_rows",
                      (F.col("raw_rows") - F.col("clean_rows")).alias("left_out_cleaning"),
                      (F.col("clean_rows") - F.col("joined_rows")).alias("left_out_joins"),
                      (F.col("joined_rows") - F.col("fact_rows")).alias("left_out_contract"),
                      "fact_rows")


def _raw(spark: SparkSession, tables_dir: str):
    return (tables.read_users(spark, tables_dir), tables.read_products(spark, tables_dir),
            tables.read_orders(spark, tables_dir))


def extract_days(orders: DataFrame) -> list[dt.date]:
    """The extract days present in ``orders`` (a calendar's worth of values)."""
    return sorted(r[0] for r in orders.select("snapshot_date").distinct().collect())


def latest_day(orders: DataFrame) -> dt.date:
    return orders.agg(F.max("snapshot_date")).first()[0]


def load_day(spark: SparkSession, tables_dir: str, day: dt.date, sinks: list) -> DataFrame:
    """Build one day's fact_orders and replace it in every sink (callables taking the rows).

    The rows are checkpointed once, so every sink receives the same rows
    without recomputing the joins, and the plan's lineage is cut.
    """
    rows = fact_rows(*_raw(spark, tables_dir), days=[day]).select(*FACT_COLUMNS).checkpoint()
    for sink in sinks:
        sink(rows)
    return rows


def orders_fact_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_orders for the latest extract day, replaced in a versioned table and a connector table, read back."""
    day = latest_day(tables.read_orders(spark, tables_dir))
    folder = run_folder(spark, "orders_fact_load")
    left_out_report(*_raw(spark, tables_dir), days=[day]).write.parquet(f"{folder}/left_out_report")
    table = VersionedTable(spark, f"{folder}/fact_orders", FACT_SCHEMA)
    connector_opts = {"path": f"{folder}/fact_orders_connector"}
    load_day(spark, tables_dir, day, [
        table.replace,
        lambda rows: connectors.replace_through_connector(rows, "parquet", connector_opts, contracts.FACT_ORDERS),
    ])
    return table.read()


def backfill(spark: SparkSession, tables_dir: str, table: DayPartitionedTable,
             days: list[dt.date] | None = None) -> None:
    """Write the fact rows of ``days`` (all extract days when None) into the day-partitioned table."""
    users, products, orders = _raw(spark, tables_dir)
    days = extract_days(orders) if days is None else days
    table.write_days(fact_rows(users, products, orders, days), days)


def resume_backfill(spark: SparkSession, tables_dir: str, table: DayPartitionedTable) -> list[dt.date]:
    """Load only the extract days whose partition is not marked complete; returns those days."""
    done = set(table.complete_days())
    missing = [d for d in extract_days(tables.read_orders(spark, tables_dir)) if d not in done]
    backfill(spark, tables_dir, table, missing)
    return missing


def orders_fact_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_orders of every extract day in one table partitioned by snapshot_date, read back."""
    table = DayPartitionedTable(spark, f"{run_folder(spark, 'orders_fact_backfill')}/fact_orders",
                                DAILY_FACT_SCHEMA)
    backfill(spark, tables_dir, table)
    return table.read()


def orders_fact_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact orders per extract day, country and category."""
    rows = fact_rows(*_raw(spark, tables_dir))
    return rows.groupBy("snapshot_date", "country", "category").agg(
        F.count(F.lit(1)).cast("bigint").alias("order_count"))


def cumulative_orders(spark: SparkSession, path: str) -> BucketTable:
    """A fact table with one row per order_id, the one of its latest snapshot_date, whatever the order of merges."""
    schema = T.StructType([DAILY_FACT_SCHEMA["order_id"], DAILY_FACT_SCHEMA["snapshot_date"],
                           *[f for f in FACT_SCHEMA.fields if f.name != "order_id"]])
    return BucketTable(spark, path, schema, "order_id", latest(["order_id"], by="snapshot_date"))


def fact_orders_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cumulative fact_orders: each day's fact rows merged on order_id, in day order.

    The daily facts are built together first; each merge then writes one day's rows.
    """
    folder = run_folder(spark, "fact_orders_upsert")
    daily = DayPartitionedTable(spark, f"{folder}/daily_facts", DAILY_FACT_SCHEMA)
    backfill(spark, tables_dir, daily)
    facts, table = daily.read(), cumulative_orders(spark, f"{folder}/fact_orders")
    for day in daily.complete_days():
        table.merge(facts.where(F.col("snapshot_date") == F.lit(day)))
    return table.read()


def fact_orders_warehouse_replace(spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                                  options: dict | None = None) -> DataFrame:
    """Replace a table through a connector with the latest day's fact rows, in DDL order, read back."""
    opts = options or {"path": f"{run_folder(spark, 'fact_orders_warehouse')}/fact_orders"}
    day = latest_day(tables.read_orders(spark, tables_dir))
    load_day(spark, tables_dir, day,
             [lambda rows: connectors.replace_through_connector(rows, fmt, opts, contracts.FACT_ORDERS)])
    return connectors.read_connector(spark, fmt, opts)
