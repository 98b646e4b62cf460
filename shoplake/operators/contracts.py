"""Table contracts: column order, types, length and numeric limits, and keys.

A contract is data.  :func:`violations` lists every value that breaks it,
:func:`conform` returns the rows that load cleanly, cast and ordered as the
table's DDL declares, so a loader matching columns by position gets each
value in its column.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    type: str  # Spark SQL type name, e.g. "string", "decimal(10,2)"
    max_length: int | None = None  # in Unicode code points

    @property
    def decimal_bound(self) -> int | None:
        """Exclusive bound on the absolute value for a decimal(p,s) column."""
        if not self.type.startswith("decimal("):
            return None
        p, s = (int(x) for x in self.type[len("decimal("):-1].split(","))
        return 10 ** (p - s)


@dataclass(frozen=True)
class TableContract:
    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def ddl(self) -> str:
        """Column definitions for CREATE TABLE or ``createTableColumnTypes``."""
        parts = []
        for c in self.columns:
            t = f"varchar({c.max_length})" if c.max_length else c.type
            parts.append(f"{c.name} {t.upper()}")
        return ", ".join(parts)


FACT_ORDERS = TableContract("fact_orders", (
    ColumnSpec("order_id", "string", 255),
    ColumnSpec("user_id", "string", 255),
    ColumnSpec("product_id", "string", 255),
    ColumnSpec("quantity", "int"),
    ColumnSpec("total_amount", "decimal(10,2)"),
    ColumnSpec("signup_date", "timestamp"),
    ColumnSpec("country", "string", 255),
    ColumnSpec("category", "string", 255),
    ColumnSpec("product_price", "decimal(10,2)"),
), ("order_id",))

FACT_PAGE_VIEWS = TableContract("fact_page_views", (
    ColumnSpec("window_start", "timestamp"),
    ColumnSpec("window_end", "timestamp"),
    ColumnSpec("url", "string", 255),
    ColumnSpec("view_count", "bigint"),
), ("window_start", "url"))


def _checks(contract: TableContract) -> list[tuple[str, Column, str]]:
    """(column name, failing condition, reason) for every rule of the contract."""
    out = []
    for c in contract.columns:
        col = F.col(c.name)
        if c.name in contract.key:
            out.append((c.name, col.isNull(), "null_key"))
        if c.max_length is not None:
            out.append((c.name, F.char_length(col) > c.max_length, "too_long"))
        bound = c.decimal_bound
        if bound is not None:
            out.append((c.name, F.abs(col) >= F.lit(bound), "out_of_range"))
    return out


def violations(df: DataFrame, contract: TableContract, carry: list[str]) -> DataFrame:
    """One row per (row, column) that breaks the contract: ``carry`` columns, column_name, reason.

    ``df`` has the contract's column names.  Rules are evaluated column-wise
    in one projection and exploded, so there is no shuffle.
    """
    items = [F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(reason).alias("reason")))
             for name, cond, reason in _checks(contract)]
    return (df.select(*carry, F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_v"))
            .select(*carry, "_v.column_name", "_v.reason"))


def is_conforming(contract: TableContract) -> Column:
    """True for a row that breaks no rule of the contract."""
    ok = F.lit(True)
    for _, cond, _ in _checks(contract):
        ok = ok & ~F.coalesce(cond, F.lit(False))
    return ok


def conform(df: DataFrame, contract: TableContract, extra: list[str] | None = None) -> DataFrame:
    """Rows that satisfy the contract, cast and ordered as its DDL (``extra`` columns first)."""
    cols = [F.col(c.name).cast(c.type).alias(c.name) for c in contract.columns]
    return df.where(is_conforming(contract)).select(*(extra or []), *cols)


def rejected_rows(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows that cannot be loaded, each with the first rule they break as ``reason``."""
    reason = reduce(lambda acc, chk: acc.when(chk[1], F.lit(chk[2])),
                    _checks(contract)[1:],
                    F.when(_checks(contract)[0][1], F.lit(_checks(contract)[0][2])))
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull())
