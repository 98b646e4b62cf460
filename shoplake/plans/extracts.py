"""Jobs over the daily extracts: cleaning, rejects, quality checks and order joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import cleaning, contracts, joins, quality
from shoplake.session import run_folder
from shoplake.sources import tables


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned users: one row per (snapshot_date, user_id)."""
    return cleaning.clean_users(tables.read_users(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned products: one row per (snapshot_date, product_id)."""
    return cleaning.clean_products(tables.read_products(spark, tables_dir))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, cleaned orders: one row per (snapshot_date, order_id)."""
    return cleaning.clean_orders(tables.read_orders(spark, tables_dir))


def parse_signup_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every users row with its signup time parsed, NULL where it does not parse."""
    return cleaning.parse_signup_dates(tables.read_users(spark, tables_dir))


def _raw(spark: SparkSession, tables_dir: str):
    return (tables.read_users(spark, tables_dir), tables.read_products(spark, tables_dir),
            tables.read_orders(spark, tables_dir))


def write_clean_and_rejects(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the three clean tables and their quarantine side by side under ``folder``."""
    users, products, orders = _raw(spark, tables_dir)
    for name, clean in (("clean_users", cleaning.clean_users(users)),
                        ("clean_products", cleaning.clean_products(products)),
                        ("clean_orders", cleaning.clean_orders(orders))):
        clean.write.mode("overwrite").partitionBy("snapshot_date").parquet(f"{folder}/{name}")
    (quality.all_rejects(users, products, orders).write.mode("overwrite")
     .partitionBy("table_name").parquet(f"{folder}/snapshot_rejects"))


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw extract row that cleaning drops, with the reason, written beside the clean tables."""
    folder = run_folder(spark, "snapshot_rejects")
    write_clean_and_rejects(spark, tables_dir, folder)
    return spark.read.parquet(f"{folder}/snapshot_rejects").select(
        "table_name", "snapshot_date", "key_value", "reason")


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null or repeated keys per table and day, before cleaning."""
    return quality.extract_key_violations(*_raw(spark, tables_dir))


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arrived, clean, rejected, repeated and orphaned per table and day."""
    return quality.quality_report(*_raw(spark, tables_dir))


def _clean_all(spark: SparkSession, tables_dir: str):
    users, products, orders = _raw(spark, tables_dir)
    return cleaning.clean_users(users), cleaning.clean_products(products), cleaning.clean_orders(orders)


def orders_with_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders joined to the same day's clean users."""
    users, _, orders = _clean_all(spark, tables_dir)
    return joins.orders_with_users(orders, users)


def orders_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders joined to the same day's clean products."""
    _, products, orders = _clean_all(spark, tables_dir)
    return joins.orders_with_products(orders, products)


def orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean orders without a clean user or product that day."""
    users, products, orders = _clean_all(spark, tables_dir)
    return joins.orphan_orders(orders, users, products)


def conform_fact_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the joined orders that breaks the fact_orders contract."""
    users, products, orders = _clean_all(spark, tables_dir)
    joined = joins.orders_joined(orders, users, products).withColumnRenamed("price", "product_price")
    return contracts.violations(joined, contracts.FACT_ORDERS, ["snapshot_date", "order_id"])
