"""Load-test tables generated from the shapes and value domains of the real extracts.

The row count defaults to a multiple of the source table's rows, so the work
grows with the data it is modelled on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import synthetic
from shoplake.sources import tables

SEED = 42


def synth_users(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    raw = tables.read_users(spark, tables_dir)
    return synthetic.synth_users(spark, raw, n or raw.count(), seed)


def synth_products(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    raw = tables.read_products(spark, tables_dir)
    return synthetic.synth_products(spark, raw, n or raw.count(), seed)


def synth_orders(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED) -> DataFrame:
    users, products = tables.read_users(spark, tables_dir), tables.read_products(spark, tables_dir)
    orders = tables.read_orders(spark, tables_dir)
    return synthetic.synth_orders(spark, users, products, n or orders.count(), seed)


def synth_clicks(spark: SparkSession, tables_dir: str, n: int | None = None, seed: int = SEED,
                 start: dt.datetime = dt.datetime(2026, 3, 1),
                 step: dt.timedelta = dt.timedelta(seconds=1)) -> DataFrame:
    users = tables.read_users(spark, tables_dir)
    return synthetic.synth_clicks(spark, users, n or 10 * users.count(), seed, start, step)
