"""Repaired order facts and compared copies against plain-Python versions."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
import row_rules as rules

from shoplake.operators import cleaning, compare, contracts
from shoplake.plans import fact_upkeep, orders_fact
from shoplake.sinks.tables import DayPartitionedTable
from shoplake.sources import tables

TABLES = ("shop_users", "shop_products", "shop_orders")


def bag(df):
    return Counter(tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in df.collect())


def nearest(rows, key, value, day):
    """The row of ``day``, else the latest before, else the earliest after."""
    held = {r["snapshot_date"]: r for r in rows if r[key] == value}
    before, after = [d for d in held if d <= day], [d for d in held if d > day]
    return held[max(before) if before else min(after)] if held else None


@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_repaired_facts_equal_a_search_per_order(spark, request, folder, scratch):
    raw = [tables.read_table(spark, request.getfixturevalue(folder), t) for t in TABLES]
    users, products, orders = (rules.clean([r.asDict() for r in df.collect()], t)[0] for df, t in zip(raw, TABLES, strict=True))
    want, out = Counter(), Counter()
    for o in orders:
        day = o["snapshot_date"]
        u, p = nearest(users, "user_id", o["user_id"], day), nearest(products, "product_id", o["product_id"], day)
        if not u or not p:
            out[day, o["order_id"], "no_product" if u else "no_user"] += 1
            continue
        texts = o["order_id"], o["user_id"], o["product_id"], u["country"], p["category"]
        if max(map(len, texts)) > 255:
            out[day, o["order_id"], "too_long"] += 1
        elif max(abs(o["total_amount"]), abs(p["price"])) >= 10**8:
            out[day, o["order_id"], "out_of_range"] += 1
        else:
            want[(day, o["order_id"], o["user_id"], o["product_id"], o["quantity"], o["total_amount"], u["signup_date"].replace(tzinfo=None),
                  u["country"], p["category"], p["price"], u["snapshot_date"], p["snapshot_date"])] += 1

    table = DayPartitionedTable(spark, scratch, fact_upkeep.TRACED_FACT_SCHEMA)
    facts = orders_fact.fact_rows(*raw)
    same_day = {d: facts.snapshot_date for d in fact_upkeep.DAYS_USED}
    table.write_days(facts.withColumns(same_day), orders_fact.extract_days(raw[2]))
    clean = cleaning.clean_users(raw[0]), cleaning.clean_products(raw[1]), cleaning.clean_orders(raw[2])
    for _ in range(2):  # repairing again changes nothing
        left_out = fact_upkeep.repair_facts(table, *clean)
        assert bag(table.read()) == want
        assert bag(left_out) == out
    assert sum(want.values()) > facts.count()
    same = table.read().where("user_day = snapshot_date and product_day = snapshot_date").drop(*fact_upkeep.DAYS_USED)
    assert bag(same) == bag(facts)


def test_differences_name_each_column(spark):
    signup = dt.datetime(2026, 3, 1, 9, 5)
    row = ["o1", "u1", "p1", 2, Decimal("5.50"), signup, "NL", "toys", Decimal("2.75")]

    def copy(*changes):
        rows = [tuple(change.get(c, v) for c, v in zip(contracts.FACT_ORDERS.column_names, row, strict=True)) for change in changes]
        return spark.createDataFrame(rows, orders_fact.FACT_SCHEMA)

    one = copy({}, {"order_id": "O1"}, {"order_id": "o2", "country": "NL "}, {"order_id": "o3", "country": None}, {"order_id": "o4", "category": None})
    other = copy({}, {"order_id": "o2", "total_amount": Decimal("5.00")}, {"order_id": "o3", "signup_date": None}, {"order_id": "o4", "category": None},
                 {"order_id": "o5"})
    got = {tuple(r) for r in compare.differences(one, other, contracts.FACT_ORDERS, ("left", "right")).collect()}
    assert got == {
        ("O1", "missing_in_right", None, None, None), ("o5", "missing_in_left", None, None, None),
        ("o2", "differs", "country", "NL ", "NL"), ("o2", "differs", "total_amount", "5.50", "5.00"),
        ("o3", "differs", "country", None, "NL"), ("o3", "differs", "signup_date", "2026-03-01 09:05:00", None),
    }
    back = compare.differences(other, one, contracts.FACT_ORDERS, ("right", "left"))
    assert {tuple(r) for r in back.select("order_id", "status", "column_name", "left_value", "right_value").collect()} == got
    assert compare.differences(one, one, contracts.FACT_ORDERS, ("left", "right")).count() == 0
