"""Comparison of two copies of a table, key by key and column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.contracts import TableContract


def _as_text(value: Column, kind: str) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if kind == "timestamp" else value.cast("string")


def differences(one: DataFrame, other: DataFrame, contract: TableContract, names: tuple[str, str]) -> DataFrame:
    """What tells two copies of the contract's table apart; nothing if they are equal.

    A key that only one copy has gives one row with the status ``missing_in_``
    and the name of the other copy.  A key that both have gives a row of status
    ``differs`` for each column whose values differ, with both values as text.
    Null equals null, and text is compared exactly.  Each copy holds a key once.
    The copies are joined once, whatever the number of columns.
    """
    types = {c.name: c.type for c in contract.columns}
    key, values = list(contract.key), [c for c in contract.column_names if c not in contract.key]
    sides = [side.select(*key, F.struct(*[F.col(c).cast(types[c]).alias(c) for c in values]).alias(f"row_{i}"))
             for i, side in enumerate((one, other))]
    both = sides[0].join(sides[1], key, "full")

    def found(status: str, column: str | None = None) -> Column:
        texts = [_as_text(F.col(f"row_{i}.{column}"), types[column]) if column else F.lit(None).cast("string") for i in (0, 1)]
        return F.struct(F.lit(status).alias("status"), F.lit(column).cast("string").alias("column_name"),
                        *[text.alias(f"{name}_value") for text, name in zip(texts, names, strict=True)])

    unequal = [F.when(~F.col(f"row_0.{c}").eqNullSafe(F.col(f"row_1.{c}")), found("differs", c)) for c in values]
    rows = (F.when(F.col("row_0").isNull(), F.array(found(f"missing_in_{names[0]}")))
            .when(F.col("row_1").isNull(), F.array(found(f"missing_in_{names[1]}")))
            .otherwise(F.filter(F.array(*unequal), lambda x: x.isNotNull())))
    return both.select(*key, F.explode(rows).alias("found")).select(*key, "found.*")
