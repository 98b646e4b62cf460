"""Typing and cleaning of the daily extracts.

Rules shared by the three extracts:

* each text field is parsed (ids and names are kept exactly, case and spaces
  included; NULL is missing, a blank string is not);
* a row with a NULL field (``null_field``) or a field that does not parse
  (``bad_value``) is dropped;
* identical typed rows of one day count once;
* when a (snapshot_date, key) still has two or more different rows, all of
  them are dropped (``key_conflict``).

The per-key check is one aggregation of ``min`` and ``max`` over the typed
row: a key is clean when both agree.  Both are partial aggregates, so a key
repeated many times is combined map-side before the shuffle, and no window
or distinct is needed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions import text


@dataclass(frozen=True)
class ExtractSpec:
    """How one extract is typed: its key, and each output column's expression."""

    table_name: str
    key: str
    # (output name, raw column, parser or None for text kept as is)
    fields: list = field(default_factory=list)

    @property
    def raw_columns(self) -> list[str]:
        return [raw for _, raw, _ in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [name for name, _, _ in self.fields if name != self.key]

    def typed_columns(self) -> list[Column]:
        out = []
        for name, raw, parser in self.fields:
            out.append((parser(F.col(raw)) if parser else F.col(raw)).alias(name))
        return out


USERS = ExtractSpec("shop_users", "user_id", [
    ("user_id", "user_id", None),
    ("signup_date", "signup_date", text.parse_signup_time),
    ("country", "country", None),
])

PRODUCTS = ExtractSpec("shop_products", "product_id", [
    ("product_id", "product_id", None),
    ("category", "category", None),
    ("price", "price", text.parse_decimal),
])

ORDERS = ExtractSpec("shop_orders", "order_id", [
    ("order_id", "order_id", None),
    ("user_id", "user_id", None),
    ("product_id", "product_id", None),
    ("quantity", "quantity", text.parse_int),
    ("total_amount", "total_amount", text.parse_decimal),
])


def _typed(raw: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Typed rows with a ``status`` of ok, null_field or bad_value."""
    has_null = F.lit(False)
    for c in spec.raw_columns:
        has_null = has_null | F.col(c).isNull()
    typed = raw.select(F.col("snapshot_date"), *spec.raw_columns,
                       *[c.alias(f"_t_{n}") for c, (n, _, _) in zip(spec.typed_columns(), spec.fields)])
    has_bad = F.lit(False)
    for n, _, _ in spec.fields:
        has_bad = has_bad | F.col(f"_t_{n}").isNull()
    status = F.when(has_null, "null_field").when(has_bad, "bad_value").otherwise("ok")
    return typed.select(
        "snapshot_date", *[F.col(f"_t_{n}").alias(n) for n, _, _ in spec.fields],
        status.alias("status"))


def _key_groups(typed: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One row per (snapshot_date, key) of complete rows: lowest and highest version, row count."""
    version = F.struct(*[F.col(c) for c in spec.value_columns])
    return (typed.where(F.col("status") == "ok")
            .groupBy("snapshot_date", spec.key)
            .agg(F.min(version).alias("lo"), F.max(version).alias("hi"), F.count(F.lit(1)).alias("n")))


def clean_extract(raw: DataFrame, spec: ExtractSpec) -> DataFrame:
    """One clean row per (snapshot_date, key) of ``raw``; see the module rules."""
    groups = _key_groups(_typed(raw, spec), spec)
    out = [F.col(spec.key) if n == spec.key else F.col(f"lo.{n}").alias(n) for n, _, _ in spec.fields]
    cols = [out[0], F.col("snapshot_date"), *out[1:]]
    return groups.where(F.col("lo") == F.col("hi")).select(*cols)


def extract_rejects(raw: DataFrame, spec: ExtractSpec) -> DataFrame:
    """Every raw row that cleaning drops, copies included, with the first reason that applies.

    Columns: table_name, snapshot_date, key_value, reason.  Complete rows of a
    conflicting key are found with a semi-join against the conflicting keys,
    which stays row-parallel even when one key holds many rows.
    """
    typed = _typed(raw, spec)
    label = F.lit(spec.table_name).alias("table_name")
    direct = (typed.where(F.col("status") != "ok")
              .select(label, "snapshot_date", F.col(spec.key).alias("key_value"),
                      F.col("status").alias("reason")))
    conflict_keys = (_key_groups(typed, spec).where(F.col("lo") != F.col("hi"))
                     .select("snapshot_date", spec.key))
    conflicts = (typed.where(F.col("status") == "ok")
                 .join(conflict_keys, ["snapshot_date", spec.key], "left_semi")
                 .select(label, "snapshot_date", F.col(spec.key).alias("key_value"),
                         F.lit("key_conflict").alias("reason")))
    return direct.unionByName(conflicts)


def clean_users(raw: DataFrame) -> DataFrame:
    """Clean users: user_id, snapshot_date, signup_date (UTC timestamp), country."""
    return clean_extract(raw, USERS)


def clean_products(raw: DataFrame) -> DataFrame:
    """Clean products: product_id, snapshot_date, category, price decimal(18,2)."""
    return clean_extract(raw, PRODUCTS)


def clean_orders(raw: DataFrame) -> DataFrame:
    """Clean orders: order_id, snapshot_date, user_id, product_id, quantity int, total_amount decimal(18,2)."""
    return clean_extract(raw, ORDERS)


def parse_signup_dates(raw_users: DataFrame) -> DataFrame:
    """Every users row with its signup text parsed to ``signup_ts`` (NULL where it does not parse)."""
    return raw_users.select("user_id", "snapshot_date", "signup_date",
                            text.parse_signup_time("signup_date").alias("signup_ts"))
