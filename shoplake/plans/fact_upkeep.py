"""Upkeep of the stored order facts: bring back orders that the joins dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.operators import cleaning, contracts
from shoplake.operators.repair import with_nearest_day
from shoplake.plans import orders_fact
from shoplake.session import run_folder
from shoplake.sinks.tables import DayPartitionedTable
from shoplake.sources import tables

DAYS_USED = ["user_day", "product_day"]
#: Order facts that also say which day's user and product they were joined to.
TRACED_FACT_SCHEMA = T.StructType([*orders_fact.DAILY_FACT_SCHEMA.fields, *[T.StructField(d, T.DateType()) for d in DAYS_USED]])


def repair_facts(table: DayPartitionedTable, users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the clean orders that ``table`` lacks, with user and product values of the nearest day known.

    Returns the orders that still stay out: snapshot_date, order_id and the
    reason, which is ``no_user``, ``no_product`` or the contract's rule broken.
    Only missing orders are looked up and written, in one commit, so a stopped
    repair leaves the table as it was, and a second one finds nothing to add.
    """
    missing = orders.join(table.read().select("snapshot_date", "order_id"), ["snapshot_date", "order_id"], "left_anti")
    found = with_nearest_day(missing, users, "user_id", ["signup_date", "country"], "user_day")
    found = with_nearest_day(found, products.withColumnRenamed("price", "product_price"), "product_id",
                             ["category", "product_price"], "product_day").checkpoint()
    complete = found.where("user_day is not null and product_day is not null")
    table.merge(contracts.conform(complete, contracts.FACT_ORDERS, extra=["snapshot_date", *DAYS_USED]))
    reason = F.when(F.col("user_day").isNull(), "no_user").otherwise("no_product")
    incomplete = found.where("user_day is null or product_day is null").withColumn("reason", reason)
    return incomplete.unionByName(contracts.rejected_rows(complete, contracts.FACT_ORDERS)).select("snapshot_date", "order_id", "reason")


def orders_fact_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_orders of every extract day, with the orders brought back whose user or product had no clean row that day.

    The orders that stay out are written beside the table, with the reason.
    """
    folder = run_folder(spark, "orders_fact_repair")
    users, products, orders = (tables.read_users(spark, tables_dir), tables.read_products(spark, tables_dir),
                               tables.read_orders(spark, tables_dir))
    table = DayPartitionedTable(spark, f"{folder}/fact_orders", TRACED_FACT_SCHEMA)
    same_day = {d: F.col("snapshot_date") for d in DAYS_USED}
    table.write_days(orders_fact.fact_rows(users, products, orders).withColumns(same_day), orders_fact.extract_days(orders))
    left_out = repair_facts(table, cleaning.clean_users(users), cleaning.clean_products(products), cleaning.clean_orders(orders))
    left_out.write.parquet(f"{folder}/left_out")
    return table.read()
