"""The click topic as a stream.

On a cluster the topic is read with Spark's Kafka source.  Offline, a folder
of Parquet files with the Kafka source's columns (partition, offset,
timestamp, topic, key, value) stands in for it; each new file is a new batch
of messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of a message, as Spark's Kafka source gives them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """Subscribe to ``topic`` on ``servers`` (needs the Kafka connector on the classpath).

    ``startingOffsets`` applies only to a query's first run; a restarted query
    resumes from the offsets stored in its checkpoint.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files under ``path`` (a folder or a glob), read as a stream.

    A micro-batch may be one large file read by one task, so each is spread
    over the cluster's cores before parsing (a topic read through Kafka is
    already split by topic partition).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).repartition(spark.sparkContext.defaultParallelism)


def table_stream(spark: SparkSession, folder: str, name: str = "click_messages") -> DataFrame:
    """The Parquet table ``name`` under ``folder`` read as a stream."""
    return file_stream(spark, f"{folder.rstrip('/')}/{name}*.parquet")
