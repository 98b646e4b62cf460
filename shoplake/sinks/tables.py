"""Parquet tables with restart-safe writes.

Plain Parquet has no transactions, so two layouts give the guarantees the
jobs need:

* :class:`VersionedTable` keeps whole versions of a table under
  ``data/v=N`` and makes version N current by creating the marker
  ``_commits/N`` after Spark has committed its files.  A run stopped midway
  leaves an uncommitted folder that readers never see; the previous content
  stays current.  Replacing and merging write a new version.
* :class:`PartedTable` keeps rows in parts (days or buckets of keys), each made
  of pieces.  Every write adds one folder of files, ``data/piece=N``, and a
  numbered commit then says which pieces make up the parts it touched.
  Replacing gives a part a single new piece.  Merging adds a piece that holds
  only the changed rows, and readers combine the pieces of a part.  Where a part
  has many pieces, a merge folds them into one, so its cost follows the rows it
  brings and not those already there.

On object stores without atomic renames a table format (Delta Lake, Iceberg)
gives the same guarantees through its own commit log; the formats plug in
through :mod:`shoplake.sinks.connectors`.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sinks import fs


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def versions(self) -> list[int]:
        return sorted(int(n) for n in fs.list_names(self.spark, self._commit_dir()) if n.isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _next_version(self) -> int:
        used = [int(n[2:]) for n in fs.list_names(self.spark, f"{self.path}/data") if n.startswith("v=")]
        return max(used + self.versions() + [0]) + 1

    def read(self) -> DataFrame:
        """The current version; an empty table of ``schema`` when nothing is committed yet."""
        v = self.current_version()
        if v is None:
            if self.schema is None:
                raise FileNotFoundError(f"no committed version under {self.path}")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(f"{self.path}/data/v={v}")

    def replace(self, df: DataFrame) -> int:
        """Write ``df`` as a new version and make it current; returns the version number."""
        n = self._next_version()
        df.write.mode("errorifexists").parquet(f"{self.path}/data/v={n}")
        if not fs.create_marker(self.spark, f"{self._commit_dir()}/{n:010d}"):
            raise RuntimeError(f"version {n} of {self.path} was committed by another writer")
        if self.schema is None:
            self.schema = df.schema
        return n

    def merge(self, updates: DataFrame, combine) -> int:
        """Replace the table by ``combine(current, updates)``, written as a new version."""
        current = self.read() if self.current_version() is not None or self.schema is not None else None
        merged = combine(current, updates)
        return self.replace(merged)


#: Where a commit keeps the number of the last batch merged; no part has this name.
BATCH = "<batch>"


class CommitLog:
    """Numbered commits that say which pieces make up each part of a table.

    Commits lie in folders of ``every`` files.  The first of a folder lists all
    parts and the others only those that changed, so a new reader opens one
    folder, and one that follows the log only opens what was added since.
    """

    def __init__(self, spark: SparkSession, path: str, every: int = 50):
        self.spark = spark
        self.path = path.rstrip("/")
        self.every = every
        self.number = -1
        self._parts: dict[str, list[str]] = {}

    def _file(self, number: int) -> str:
        return f"{self.path}/{number // self.every:010d}/{number % self.every:04d}"

    def _take(self, number: int) -> None:
        changes = json.loads(fs.read_text(self.spark, self._file(number)))
        self._parts = changes if number % self.every == 0 else self._parts | changes
        self.number = number

    def parts(self) -> dict[str, list[str]]:
        """The pieces of every part as of the last commit, oldest first."""
        if self.number < 0 and (folders := fs.list_names(self.spark, self.path)):
            self._take(int(folders[-1]) * self.every)
        while fs.exists(self.spark, self._file(self.number + 1)):
            self._take(self.number + 1)
        return dict(self._parts)

    def commit(self, changes: dict[str, list[str]]) -> None:
        """Add a commit after the last one read; an error if another writer was faster."""
        number, parts = self.number + 1, self._parts | changes
        if not fs.create_marker(self.spark, self._file(number), json.dumps(changes if number % self.every else parts)):
            raise RuntimeError(f"commit {number} of {self.path} was made by another writer")
        self.number, self._parts = number, parts


def summed(keys: list[str], values: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Combine pieces by adding up ``values`` for equal ``keys``."""
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def latest(keys: list[str], by: str = "piece") -> Callable[[DataFrame], DataFrame]:
    """Combine pieces by keeping, for equal ``keys``, the row with the greatest ``by`` (the last one merged)."""

    def combine(rows: DataFrame) -> DataFrame:
        values = F.struct(*[c for c in rows.columns if c not in (*keys, "piece")])
        return rows.groupBy(*keys).agg(F.max_by(values, F.struct(by, "piece")).alias("row")).select(*keys, "row.*")

    return combine


class PartedTable:
    """Rows in parts by column ``part``; ``combine`` makes one row per key out of the pieces of a part.

    It gets the rows of all pieces with their ``piece``, whose order is that of the merges.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, part: str,
                 combine: Callable[[DataFrame], DataFrame] | None = None, most_pieces: int = 16):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.part = part
        self.combine = combine
        self.most_pieces = most_pieces
        self.log = CommitLog(spark, f"{self.path}/_commits")

    def new_piece(self) -> str:
        """Name of a piece that sorts after all committed ones and that no other write uses."""
        self.log.parts()
        return f"{self.log.number + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _write(self, rows: DataFrame, piece: str) -> list[str]:
        """Write ``rows`` as ``piece``; returns the parts that it holds."""
        folder = f"{self.path}/data/piece={piece}"
        # Rebalancing gathers a part's rows in few files and still splits a large part over several tasks.
        rows.select(*self.schema.fieldNames()).hint("rebalance", self.part).write.partitionBy(self.part).parquet(folder)
        return [n.split("=", 1)[1] for n in fs.list_names(self.spark, folder) if n.startswith(f"{self.part}=")]

    def replace(self, rows: DataFrame, parts: list[str]) -> None:
        """Make ``rows`` the content of ``parts``; parts without rows become empty.

        Until the commit, and after a stopped write, readers see the table as it was.
        """
        piece = self.new_piece()
        filled = self._write(rows.where(F.col(self.part).cast("string").isin(parts)), piece)
        self.log.commit({p: [piece] if p in filled else [] for p in parts})

    def merge(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Add ``rows``, which hold each key once, as one piece of every part they touch.

        With ``batch_id``, the commit also says which batch it brought, and a
        batch that is merged again, or an earlier one, changes nothing.
        """
        piece = self.new_piece()
        before = self.log.parts()
        if batch_id is not None and int(before.get(BATCH, ["-1"])[0]) >= batch_id:
            return
        changes = {p: [*before.get(p, []), piece] for p in self._write(rows, piece)}
        crowded = {p: pieces for p, pieces in changes.items() if len(pieces) > self.most_pieces}
        if crowded:
            folded = self.new_piece()
            self._write(self._combined(crowded), folded)
            changes |= {p: [folded] for p in crowded}
        self.log.commit(changes if batch_id is None else changes | {BATCH: [str(batch_id)]})

    def _pieces(self, parts: dict[str, list[str]]) -> DataFrame:
        folders = [f"{self.path}/data/piece={piece}/{self.part}={p}" for p, pieces in parts.items() for piece in pieces]
        with_piece = T.StructType([*self.schema.fields, T.StructField("piece", T.StringType())])
        if not folders:
            return self.spark.createDataFrame([], with_piece)
        reader = self.spark.read.schema(with_piece).option("basePath", f"{self.path}/data")
        return reader.parquet(*folders).select(*with_piece.fieldNames())

    def _combined(self, parts: dict[str, list[str]]) -> DataFrame:
        rows = self._pieces(parts)
        return (self.combine(rows) if self.combine else rows).select(*self.schema.fieldNames())

    def read(self) -> DataFrame:
        """All rows; only parts of several pieces have to be combined."""
        parts = {p: pieces for p, pieces in self.log.parts().items() if p != BATCH}
        several = {p: pieces for p, pieces in parts.items() if len(pieces) > 1}
        rows = self._pieces({p: pieces for p, pieces in parts.items() if p not in several}).select(*self.schema.fieldNames())
        return rows.unionByName(self._combined(several)) if several else rows


class BucketTable:
    """One row per key, stored in buckets of keys; ``combine`` works as in :class:`PartedTable`.

    The number of buckets is fixed when the table is made.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 combine: Callable[[DataFrame], DataFrame], buckets: int = 16, most_pieces: int = 16):
        self.columns = schema.fieldNames()
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
        stored = T.StructType([*schema.fields, T.StructField("bucket", T.IntegerType())])

        def with_bucket(rows: DataFrame) -> DataFrame:
            return combine(rows.drop("bucket")).select(*self.columns, self.bucket)

        self.parts = PartedTable(spark, path, stored, "bucket", with_bucket, most_pieces)

    def merge(self, rows: DataFrame) -> None:
        self.parts.merge(rows.select(*self.columns, self.bucket))

    def read(self) -> DataFrame:
        return self.parts.read().select(*self.columns)


class DayPartitionedTable(PartedTable):
    """Rows by day, replaced by whole days."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, day_column: str = "snapshot_date"):
        super().__init__(spark, path, schema, day_column)

    def complete_days(self) -> list[dt.date]:
        return sorted(map(dt.date.fromisoformat, self.log.parts()))

    def write_days(self, df: DataFrame, days: list[dt.date]) -> None:
        """Replace the rows of ``days`` with those of ``df``; days without rows in ``df`` become empty."""
        if days:
            self.replace(df, [d.isoformat() for d in days])
