"""Jobs merging the daily extracts into stored current tables (users, products, orders)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.operators import cleaning, dimensions
from shoplake.session import run_folder
from shoplake.sinks.tables import VersionedTable
from shoplake.sources import tables

USER_VALUES = ["signup_date", "country"]
PRODUCT_VALUES = ["category", "price"]
ORDER_VALUES = ["user_id", "product_id", "quantity", "total_amount"]


def merge_days(table: VersionedTable, clean: DataFrame, key: str, values: list[str],
               track_days: bool = False) -> None:
    """Merge the clean rows of any set of days into the stored table, as one new version."""
    updates = dimensions.as_dimension_rows(clean, key, values, track_days)
    table.merge(updates, lambda cur, upd: dimensions.merge_dimension(cur, upd, key, values, track_days))


def _merge_job(spark: SparkSession, name: str, clean: DataFrame, key: str, values: list[str],
               track_days: bool = False) -> DataFrame:
    table = VersionedTable(spark, f"{run_folder(spark, name)}/{name}")
    merge_days(table, clean, key, values, track_days)
    return table.read()


def users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current users: latest clean signup_date and country per user, first and last day seen."""
    clean = cleaning.clean_users(tables.read_users(spark, tables_dir))
    return _merge_job(spark, "users_latest", clean, "user_id", USER_VALUES)


def users_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every signup time and country a user had, and from when to when, merged into a stored history."""
    clean = cleaning.clean_users(tables.read_users(spark, tables_dir))
    table = VersionedTable(spark, f"{run_folder(spark, 'users_history')}/users_history")
    table.merge(clean, lambda cur, upd: dimensions.merge_history(cur, upd, "user_id", USER_VALUES))
    return table.read()


def products_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current products: latest clean category and price per product, first and last day seen."""
    clean = cleaning.clean_products(tables.read_products(spark, tables_dir))
    return _merge_job(spark, "products_latest", clean, "product_id", PRODUCT_VALUES)


def orders_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with later corrected versions replacing earlier ones, and the days each was seen."""
    clean = cleaning.clean_orders(tables.read_orders(spark, tables_dir))
    out = _merge_job(spark, "orders_latest", clean, "order_id", ORDER_VALUES, track_days=True)
    return out.select("order_id", *ORDER_VALUES, "first_seen", "last_seen",
                      F.size("days").cast("bigint").alias("days_seen"))
