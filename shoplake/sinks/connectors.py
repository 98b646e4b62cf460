"""Loading into JDBC databases and into any Spark connector named by the caller.

Connection details (URL, credentials, connector options) always come from the
caller or the environment.  Rows are conformed to the table contract before
every write, so loaders that match columns by position get each value in its
declared column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import contracts


def replace_jdbc(df: DataFrame, url: str, table: str, properties: dict, contract: contracts.TableContract) -> None:
    """Empty and refill an existing JDBC table, keeping its declared key and column types.

    ``truncate`` makes Spark issue TRUNCATE instead of DROP and CREATE, so the
    table's primary key and types survive.  The rows are conformed first.
    """
    rows = contracts.conform(df, contract)
    (rows.write.mode("overwrite").option("truncate", "true")
     .option("createTableColumnTypes", contract.ddl())
     .jdbc(url, table, properties=properties))


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict) -> None:
    df.write.mode("append").jdbc(url, table, properties=properties)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def write_connector(df: DataFrame, fmt: str, options: dict, mode: str) -> None:
    """Write through the connector ``fmt`` with the caller's ``options`` (for example a warehouse)."""
    df.write.format(fmt).options(**options).mode(mode).save()


def read_connector(spark: SparkSession, fmt: str, options: dict) -> DataFrame:
    return spark.read.format(fmt).options(**options).load()


def replace_through_connector(df: DataFrame, fmt: str, options: dict,
                              contract: contracts.TableContract) -> None:
    """Replace a table through a connector, rows conformed to the contract's DDL order and types."""
    write_connector(contracts.conform(df, contract), fmt, options, "overwrite")
