"""Values of another day for orders whose user or product has no clean row on their own day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_nearest_day(rows: DataFrame, dimension: DataFrame, key: str, values: list[str], day_name: str) -> DataFrame:
    """``rows`` with the ``values`` that ``dimension`` gives for ``key``, and the day they are from as ``day_name``.

    The row of the same snapshot_date is taken, else that of the latest day
    before, else that of the earliest day after.  Without any, the new columns
    are null.  ``dimension`` holds a key once a day.  Each day and key is looked
    up once, however many rows ask for it, so the window of a key holds at most
    two rows a day.
    """
    found = F.struct(F.col("snapshot_date").alias(day_name), *values)
    known = dimension.select("snapshot_date", key, found.alias("found"), F.lit(False).alias("asked"))
    asked = rows.select("snapshot_date", key).distinct().withColumn("asked", F.lit(True))
    by_day = Window.partitionBy(key).orderBy("snapshot_date")
    until = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    after = by_day.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    nearest = F.coalesce(F.last("found", ignorenulls=True).over(until), F.first("found", ignorenulls=True).over(after))
    answers = (known.unionByName(asked, allowMissingColumns=True).select("snapshot_date", key, "asked", nearest.alias("found"))
               .where("asked").select("snapshot_date", key, "found.*"))
    return rows.join(answers, ["snapshot_date", key], "left")
