"""Merging the click archive's small files into large ones while the archive goes on growing.

The archiving stream leaves small files, several for each batch and day.  A
merge writes their lines to a store beside the archive, in large files per
arrival date, and then creates one marker that lists the files it has taken
over.  Readers take merged lines from the store and all other lines from the
archive.  A merge that stops before its marker is never seen, and the archive's
own files and log stay as they are, so the stream is not disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sinks import fs
from shoplake.streaming.archive import LINE_END, from_line

#: Bytes that one merged file should hold, as Spark measures them when it deals out the lines.
TARGET_BYTES = 256 << 20


def _merges(spark: SparkSession, store: str) -> list[str]:
    return [n for n in fs.list_names(spark, f"{store}/_commits") if n.isdigit()]


def unmerged_files(spark: SparkSession, archive: str, store: str) -> list[str]:
    """Committed archive files that no merge has taken over, as ``ingest_date=.../file``."""
    merged = {f for n in _merges(spark, store) for f in fs.read_text(spark, f"{store}/_commits/{n}").split()}
    files = {"/".join(f.split("/")[-2:]) for f in spark.read.text(archive).inputFiles()}
    return sorted(files - merged)


def _lines(spark: SparkSession, base: str, paths: list[str]) -> DataFrame:
    lines = (spark.read.schema("value string, ingest_date date").option("lineSep", LINE_END).option("basePath", base)
             .text([f"{base}/{p}" for p in paths]))
    return lines.select("ingest_date", F.col("value").alias("line"))


def merge_small_files(spark: SparkSession, archive: str, store: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge all archive files that are not merged yet; returns how many there were.

    Merging again without new files does nothing.
    """
    files = unmerged_files(spark, archive, store)
    if not files:
        return 0
    # The target size is a session setting; a session of its own keeps it from other jobs.
    own = spark.newSession()
    own.conf.set("spark.sql.adaptive.enabled", "true")
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    used = [int(n.removeprefix("merge=")) for n in fs.list_names(spark, f"{store}/data") if n.startswith("merge=")]
    merge = f"{max(used, default=0) + 1:010d}"
    (_lines(own, archive, files).hint("rebalance", "ingest_date").write.partitionBy("ingest_date")
     .option("lineSep", LINE_END).text(f"{store}/data/merge={merge}"))
    if not fs.create_marker(spark, f"{store}/_commits/{merge}", "\n".join(files)):
        raise RuntimeError(f"merge {merge} of {store} was committed by another job")
    return len(files)


def read_merged_archive(spark: SparkSession, archive: str, store: str) -> DataFrame:
    """ingest_date and line of every archived message, each from the store or else from the archive."""
    parts = [_lines(spark, f"{store}/data/merge={n}", [""]) for n in _merges(spark, store)]
    if rest := unmerged_files(spark, archive, store):
        parts.append(_lines(spark, archive, rest))
    every = parts[0]
    for part in parts[1:]:
        every = every.union(part)
    return every.withColumn("line", from_line(F.col("line")))
