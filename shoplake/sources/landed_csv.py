"""Daily CSV extracts in the lake, under ``ROOT/yyyy/MM/dd/<Name>.csv``.

Spark writes a landed extract as a folder of part files; a file copied in
by other tools sits at the same path.  Readers here accept both.  Fields are
written exactly as text: quotes are doubled inside quoted fields, NULL is an
empty field and the empty string is ``""``; no white space is trimmed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sinks import fs

# Source file names and header names of each extract, as the shop writes them.
EXTRACTS = {
    "Users": [("user id", "user_id"), ("signup_date", "signup_date"), ("country", "country")],
    "Products": [("product id", "product_id"), ("category", "category"), ("price", "price")],
    "Orders": [("order id", "order_id"), ("user id", "user_id"), ("product id", "product_id"),
               ("quantity", "quantity"), ("total_amount", "total_amount")],
}
# Headers of later schema versions; version 1 is the one in EXTRACTS.
NEWER_HEADERS = {
    ("Orders", 2): [(c, c) for c in ("order_id", "user_id", "product_id", "total_amount", "quantity", "order_date")],
}
TABLE_OF = {"Users": "shop_users", "Products": "shop_products", "Orders": "shop_orders"}

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# On reading, an unquoted empty field is NULL and "" the empty string; Spark needs a
# null marker that differs from "" to tell them apart, so a NUL character is used.
READ_NULL_MARKER = "\u0000"
DATE_IN_PATH = r"/(\d{4})/(\d{2})/(\d{2})/[^/]+\.csv(/|$)"


def day_path(root: str, day: dt.date, name: str) -> str:
    return f"{root.rstrip('/')}/{day:%Y/%m/%d}/{name}.csv"


def header(name: str, version: int = 1) -> list[tuple[str, str]]:
    """Header names and column names of extract ``name`` in a schema version, in the order of the file."""
    if version == 1:
        return EXTRACTS[name]
    if (name, version) not in NEWER_HEADERS:
        raise ValueError(f"{name} has no schema version {version}")
    return NEWER_HEADERS[name, version]


def text_schema(name: str, version: int = 1) -> T.StructType:
    """All-text schema whose field names are the header names of extract ``name``."""
    return T.StructType([T.StructField(h, T.StringType()) for h, _ in header(name, version)])


def land(rows: DataFrame, root: str, name: str, version: int = 1) -> None:
    """Write every day of extract ``name`` (clean column names) as CSV under its dated path.

    All days are written at once and then moved to their places.  A day that was
    landed before is moved aside, under ``root/_replaced``.
    """
    spark, root, run = rows.sparkSession, root.rstrip("/"), uuid.uuid4().hex
    out = rows.select("snapshot_date", *[F.col(c).alias(h) for h, c in header(name, version)])
    (out.hint("rebalance", "snapshot_date").write.partitionBy("snapshot_date").options(**CSV_OPTIONS).option("emptyValue", '""')
     .csv(f"{root}/_landing/{run}"))
    for folder in fs.list_names(spark, f"{root}/_landing/{run}"):
        if folder.startswith("snapshot_date="):
            day = dt.date.fromisoformat(folder.split("=")[1])
            target = day_path(root, day, name)
            if fs.exists(spark, target):
                fs.move(spark, target, f"{root}/_replaced/{run}/{day}/{name}.csv")
            fs.move(spark, f"{root}/_landing/{run}/{folder}", target)


def _date_from_path() -> F.Column:
    p = F.col("_metadata.file_path")
    return F.make_date(F.regexp_extract(p, DATE_IN_PATH, 1).cast("int"),
                       F.regexp_extract(p, DATE_IN_PATH, 2).cast("int"),
                       F.regexp_extract(p, DATE_IN_PATH, 3).cast("int"))


def read_landed(spark: SparkSession, paths: str | list[str], name: str, version: int = 1) -> DataFrame:
    """Read landed extracts with a declared all-text schema; a header that differs fails the read.

    Returns the clean column names with ``snapshot_date`` (taken from the
    dated path) after the first column, as the raw extract tables have it.
    """
    df = (spark.read.schema(text_schema(name, version)).options(**CSV_OPTIONS)
          .option("enforceSchema", "false").option("multiLine", "true").option("mode", "FAILFAST")
          .option("nullValue", READ_NULL_MARKER)
          .csv(paths))
    cols = [F.col(f"`{h}`").alias(c) for h, c in header(name, version)]
    return df.select(cols[0], _date_from_path().alias("snapshot_date"), *cols[1:])


def read_columns(name: str) -> list[str]:
    """Columns of a landed extract of the first schema version, in the order of the raw tables."""
    first, *others = [c for _, c in EXTRACTS[name]]
    return [first, "snapshot_date", *others]


def read_day(spark: SparkSession, root: str, day: dt.date, name: str) -> DataFrame:
    """Read only day ``day``'s extract ``name`` from its dated folder."""
    return read_landed(spark, day_path(root, day, name), name)


def read_all_days(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read every landed day of extract ``name``."""
    return read_landed(spark, f"{root.rstrip('/')}/*/*/*/{name}.csv", name)


def read_inferred(spark: SparkSession, paths: str | list[str], name: str) -> DataFrame:
    """Read landed extracts with header and type inference, as the original job did.

    Each column gets the type its text supports (a column with one word in a
    number column stays text).  Inference costs an extra pass over the files;
    jobs that know the layout use :func:`read_landed`.
    """
    df = (spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").option("multiLine", "true")
          .option("nullValue", READ_NULL_MARKER)
          .csv(paths))
    renames = {h: c for h, c in EXTRACTS[name]}
    return df.select(*[F.col(f"`{h}`").alias(renames.get(h, h)) for h in df.columns],
                     _date_from_path().alias("snapshot_date"))
