"""Visitors set against buyers: clicks and order facts per day and country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.clicks import utc_date

COUNTS = ["visitors", "cart_users", "checkout_users", "buyers", "order_count"]


def daily_conversion(events: DataFrame, users: DataFrame, facts: DataFrame) -> DataFrame:
    """day, country, the distinct visitors and buyers, orders and revenue.

    ``events`` are parsed clicks, ``users`` the clean users of each day, and
    ``facts`` the order facts with their ``snapshot_date``.  Clicks are first
    reduced to one row per user and day, so neither a busy user nor repeated
    messages weigh on the join.  Clicks of users unknown on that day count
    under a null country.
    """
    def did(action: str):
        return F.coalesce(F.max((F.col("action") == action).cast("bigint")), F.lit(0))

    visitors = (events.where("event_timestamp is not null and userid is not null")
                .groupBy(utc_date(F.col("event_timestamp")).alias("snapshot_date"), F.col("userid").alias("user_id"))
                .agg(did("add_to_cart").alias("cart_users"), did("checkout").alias("checkout_users"))
                .join(users.select("snapshot_date", "user_id", "country"), ["snapshot_date", "user_id"], "left")
                .withColumn("visitors", F.lit(1)))
    buyers = (facts.groupBy("snapshot_date", "country", "user_id")
              .agg(F.count(F.lit(1)).alias("order_count"), F.sum("total_amount").alias("revenue"))
              .withColumn("buyers", F.lit(1)))
    both = visitors.unionByName(buyers, allowMissingColumns=True)
    return both.groupBy(F.col("snapshot_date").alias("day"), "country").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in COUNTS],
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(20,2)").alias("revenue"))
