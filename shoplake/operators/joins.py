"""Joins of the clean orders to the clean users and products of the same day.

Ids match as exact text (case and spaces significant) and only within one
snapshot_date.  The dimension side is unique per (snapshot_date, id), so each
join is many-to-one.  Order volume is skewed (one buyer and one product are
far more frequent than the rest); Spark's adaptive execution splits such a
partition of the orders and joins each slice to the same few dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orders_with_users(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Clean orders with their user's signup_date and country, same day, inner join."""
    dims = users.select("snapshot_date", "user_id", "signup_date", "country")
    return orders.join(dims, ["snapshot_date", "user_id"]).select(
        "snapshot_date", "order_id", "user_id", "product_id", "quantity", "total_amount",
        "signup_date", "country")


def orders_with_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders with their product's category and price, same day, inner join."""
    dims = products.select("snapshot_date", "product_id", "category", "price")
    return orders.join(dims, ["snapshot_date", "product_id"]).select(
        "snapshot_date", "order_id", "user_id", "product_id", "quantity", "total_amount",
        "category", "price")


def orders_joined(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders that have both a clean user and a clean product that day, with their attributes."""
    dims = products.select("snapshot_date", "product_id", "category", "price")
    return orders_with_users(orders, users).join(dims, ["snapshot_date", "product_id"])


def orphan_orders(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Clean orders the inner joins would drop, with which lookups failed."""
    user_keys = users.select("snapshot_date", "user_id", F.lit(True).alias("_has_user"))
    product_keys = products.select("snapshot_date", "product_id", F.lit(True).alias("_has_product"))
    flagged = (orders.select("snapshot_date", "order_id", "user_id", "product_id")
               .join(user_keys, ["snapshot_date", "user_id"], "left")
               .join(product_keys, ["snapshot_date", "product_id"], "left"))
    missing_user = F.col("_has_user").isNull()
    missing_product = F.col("_has_product").isNull()
    return (flagged.where(missing_user | missing_product)
            .select("snapshot_date", "order_id", "user_id", "product_id",
                    missing_user.alias("missing_user"), missing_product.alias("missing_product")))
