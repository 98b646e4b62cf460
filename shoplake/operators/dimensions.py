"""Current dimensions merged from daily snapshots: the latest clean values per key.

A merge combines the stored table with new days' rows per key: values come
from the latest day, first_seen and last_seen are the earliest and latest
days seen.  The combination is a per-key aggregate (``max_by`` on the day),
so merging a day twice, or days out of order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_dimension_rows(clean: DataFrame, key: str, values: list[str], track_days: bool = False) -> DataFrame:
    """Clean daily rows in the stored dimension's shape (one row per key and day)."""
    cols = [key, *values, F.col("snapshot_date").alias("first_seen"), F.col("snapshot_date").alias("last_seen")]
    if track_days:
        cols.append(F.array(F.col("snapshot_date")).alias("days"))
    return clean.select(*cols)


def merge_dimension(current: DataFrame | None, updates: DataFrame, key: str, values: list[str],
                    track_days: bool = False) -> DataFrame:
    """Combine stored rows and new rows per key; the latest day's values win.

    With ``track_days`` the stored table keeps the set of days seen (bounded
    by the calendar), so a day merged twice is counted once.
    """
    rows = updates if current is None else current.unionByName(updates)
    aggs = [F.max_by(F.struct(*values), F.col("last_seen")).alias("v"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")]
    if track_days:
        aggs.append(F.array_sort(F.array_distinct(F.flatten(F.collect_list("days")))).alias("days"))
    out = rows.groupBy(key).agg(*aggs)
    cols = [key, *[F.col(f"v.{c}").alias(c) for c in values], "first_seen", "last_seen"]
    if track_days:
        cols.append("days")
    return out.select(*cols)


def merge_history(current: DataFrame | None, clean: DataFrame, key: str, values: list[str]) -> DataFrame:
    """key, valid_from, valid_to and values: which values held for a key from when to when.

    ``clean`` holds the daily rows of any set of days, and ``current`` the
    history stored so far.  A version starts with the first row whose values
    differ from those before, and ends, itself not included, where the next one
    starts.  Merging a day again changes nothing.  Days should be merged in
    order: the history keeps changes only, so the values of a day that comes
    late are taken to hold until the next change.
    """
    rows = clean.select(key, F.col("snapshot_date").alias("valid_from"), *values, F.lit(True).alias("is_new"))
    if current is not None:
        rows = current.select(key, "valid_from", *values, F.lit(False).alias("is_new")).union(rows)
    in_order = Window.partitionBy(key).orderBy("valid_from", "is_new")
    # A day sent again replaces what it said before.
    rows = rows.withColumn("next", F.lead("valid_from").over(in_order)).where("next is null or next > valid_from")
    held = F.struct(*values)
    rows = rows.withColumn("before", F.lag(held).over(in_order)).where(~F.col("before").eqNullSafe(held))
    return rows.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(key, "valid_from", "valid_to", *values)
