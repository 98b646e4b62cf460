"""Data-quality reports over the raw extracts: key violations and per-day counts."""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators import cleaning
from shoplake.operators.cleaning import ExtractSpec


# The same report in SQL over the raw tables, for checking this module against DuckDB.
KEY_VIOLATIONS_SQL = (Path(__file__).with_name("key_violations.sql")).read_text()


def key_violations(raw: DataFrame, key: str, table_name: str, day_column: str = "snapshot_date") -> DataFrame:
    """Null or repeated primary keys of one table, per day, before any cleaning.

    One row per (table_name, day, key_value) where the key is NULL or occurs on
    two or more rows that day: row_count is the number of such rows and
    distinct_rows the number of different rows among them (all columns, NULL
    equal to NULL).  Identical rows are first combined by a partial
    aggregation, so heavily repeated lines cost one row per version.
    """
    cols = raw.columns
    versions = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = (versions.groupBy(day_column, key)
               .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")))
    return (per_key.where(F.col(key).isNull() | (F.col("row_count") >= 2))
            .select(F.lit(table_name).alias("table_name"), F.col(day_column).alias("snapshot_date"),
                    F.col(key).alias("key_value"), F.col("row_count").cast("bigint"),
                    F.col("distinct_rows").cast("bigint")))


def extract_key_violations(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Key violations of the three extracts together."""
    parts = [key_violations(df, spec.key, spec.table_name)
             for df, spec in ((users, cleaning.USERS), (products, cleaning.PRODUCTS),
                              (orders, cleaning.ORDERS))]
    return reduce(DataFrame.unionByName, parts)


def all_rejects(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Rejected rows of the three extracts, with their reasons."""
    parts = [cleaning.extract_rejects(df, spec)
             for df, spec in ((users, cleaning.USERS), (products, cleaning.PRODUCTS),
                              (orders, cleaning.ORDERS))]
    return reduce(DataFrame.unionByName, parts)


def _per_day(df: DataFrame, table_name: str, name: str) -> DataFrame:
    return (df.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias(name))
            .withColumn("table_name", F.lit(table_name)))


def quality_report(users: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Per table and extract day: rows arrived, clean, rejected, repeated, and orphan orders.

    repeated_rows is total minus clean minus rejected (the extra copies of
    kept rows); orphan_rows counts clean orders with no clean user or product
    that day and is NULL for the dimension tables.  Every input here is an
    aggregate of at most (tables x days) rows, so the final joins are small.
    """
    from shoplake.operators import joins

    specs: list[tuple[DataFrame, ExtractSpec]] = [
        (users, cleaning.USERS), (products, cleaning.PRODUCTS), (orders, cleaning.ORDERS)]
    totals, cleans = [], []
    for df, spec in specs:
        totals.append(_per_day(df, spec.table_name, "total_rows"))
        cleans.append(_per_day(cleaning.clean_extract(df, spec), spec.table_name, "clean_rows"))
    rejected = (all_rejects(users, products, orders)
                .groupBy("table_name", "snapshot_date").agg(F.count(F.lit(1)).alias("rejected_rows")))
    orphans = (joins.orphan_orders(cleaning.clean_orders(orders), cleaning.clean_users(users),
                                   cleaning.clean_products(products))
               .groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("orphan_rows"))
               .withColumn("table_name", F.lit(cleaning.ORDERS.table_name)))
    keys = ["table_name", "snapshot_date"]
    report = (reduce(DataFrame.unionByName, totals)
              .join(reduce(DataFrame.unionByName, cleans), keys, "left")
              .join(rejected, keys, "left")
              .join(orphans, keys, "left"))
    clean_rows = F.coalesce(F.col("clean_rows"), F.lit(0)).cast("bigint")
    rejected_rows = F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint")
    orphan_rows = F.when(F.col("table_name") == cleaning.ORDERS.table_name,
                         F.coalesce(F.col("orphan_rows"), F.lit(0))).cast("bigint")
    return report.select(
        "table_name", "snapshot_date", F.col("total_rows").cast("bigint"),
        clean_rows.alias("clean_rows"), rejected_rows.alias("rejected_rows"),
        (F.col("total_rows") - clean_rows - rejected_rows).cast("bigint").alias("repeated_rows"),
        orphan_rows.alias("orphan_rows"))
