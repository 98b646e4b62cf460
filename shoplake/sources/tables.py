"""Raw tables of the shop, as the platform receives them.

The three extract tables hold every field as the text written in the day's
CSV file, plus the ``snapshot_date`` the file was landed under; the click
table holds the topic's messages with the columns a topic reader gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

USERS = "shop_users"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
CLICKS = "click_messages"
APP_CLICKS = "app_clicks"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` stored under ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, USERS)


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRODUCTS)


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ORDERS)


def read_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The click topic as a bounded table (one row per message)."""
    return read_table(spark, folder, CLICKS)


def read_app_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The app's click topic as a bounded table, with the same columns."""
    return read_table(spark, folder, APP_CLICKS)
