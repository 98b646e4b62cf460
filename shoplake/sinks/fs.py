"""Small file-system steps Spark's writers do not offer: list folders, create marker files.

They go through the Hadoop FileSystem of the session, so they work on any
Hadoop URI (local, HDFS, object stores) the cluster is configured for.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """Content of a small text file."""
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8"))
    finally:
        source.close()


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create the file ``path`` holding ``text``; False if it already exists.

    The text is written under another name first and then renamed, so a marker
    is either there with its content or not there at all.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}-{uuid.uuid4().hex}")
    out = fs.create(new, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(new, p))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the folder of ``target`` is made if needed, and ``target`` must not exist."""
    fs, p = _fs(spark, source)
    _, to = _fs(spark, target)
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(p, to):
        raise FileExistsError(f"cannot move {source} to {target}")
