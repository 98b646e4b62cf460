"""Intermediate tables in the folder that all executors share.

Writing a table ends its lineage: if an executor is lost later, its rows are
read again rather than computed again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoplake.session import run_folder


#: Rows that Python tasks get at a time; texts are long, and Spark's default of 10,000 rows may not fit.
BATCH_ROWS = 1000
_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Make the session send texts to Python tasks in small batches; a smaller setting stays."""
    if not 0 < int(spark.conf.get(_ROWS_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_ROWS_SETTING, BATCH_ROWS)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and return the table read back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def merge_joins(spark: SparkSession) -> Iterator[None]:
    """Have tables joined by merging for a while, so that many small joins don't fill the driver with tables to broadcast."""
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {name: spark.conf.get(name, None) for name in names}
    for name in names:
        spark.conf.set(name, -1)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
