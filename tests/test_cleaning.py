import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

import row_rules as ref
from shoplake.operators import cleaning, quality
from shoplake.sources import tables

UTC = dt.timezone.utc


def _raw_rows(folder, name):
    return pq.read_table(tables.table_path(folder, name)).to_pylist()


def _norm_ts(v):
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.replace(tzinfo=UTC)
    return v


@pytest.mark.parametrize("name", ["shop_users", "shop_products", "shop_orders"])
@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_clean_matches_row_rules(spark, request, name, which):
    folder = request.getfixturevalue(which)
    spec = {"shop_users": cleaning.USERS, "shop_products": cleaning.PRODUCTS,
            "shop_orders": cleaning.ORDERS}[name]
    raw = tables.read_table(spark, folder, name)
    got = cleaning.clean_extract(raw, spec).collect()
    want, want_rejects = ref.clean(_raw_rows(folder, name), name)
    key = spec.key
    got_map = {(r["snapshot_date"], r[key]): {k: _norm_ts(v) for k, v in r.asDict().items()} for r in got}
    want_map = {(r["snapshot_date"], r[key]): r for r in want}
    assert len(got) == len(got_map)
    assert got_map == want_map
    got_rejects = Counter(tuple(r) for r in cleaning.extract_rejects(raw, spec).collect())
    assert got_rejects == Counter(want_rejects)


def test_clean_edge_cases(spark):
    day = dt.date(2026, 3, 1)
    rows = [
        ("u1", day, "2020-01-02 03:04:05", "Chile"),
        ("u1", day, "2020-01-02 03:04:05", "Chile"),      # identical repeat: kept once
        ("u2", day, "2020-01-02T03:04:05 ", "Peru "),     # 'T' and trailing space are fine
        ("u3", day, "2020-02-30 00:00:00", "Peru"),       # impossible date
        ("u4", day, " ", "Peru"),                          # a lone space
        ("u5", day, "2020-01-02", " "),                    # date only; blank country is kept
        ("u6", day, "02/01/2020 10:00", "Peru"),           # other format
        ("u7", day, "0000-00-00 00:00:00", "Peru"),
        ("u8", day, "2020-01-02 00:00:00", "Peru"),
        ("u8", day, "2020-01-02 00:00:00", "peru"),        # conflicting versions: both dropped
        (None, day, "2020-01-02 00:00:00", "Peru"),
        ("u9", day, None, "Peru"),
    ]
    raw = spark.createDataFrame(rows, "user_id string, snapshot_date date, signup_date string, country string")
    got = {r.user_id: r for r in cleaning.clean_users(raw).collect()}
    assert set(got) == {"u1", "u2", "u5"}
    assert got["u2"].country == "Peru "
    assert got["u5"].country == " "
    assert _norm_ts(got["u5"].signup_date) == dt.datetime(2020, 1, 2, tzinfo=UTC)
    reasons = Counter((r.key_value, r.reason) for r in cleaning.extract_rejects(raw, cleaning.USERS).collect())
    assert reasons == Counter({("u3", "bad_value"): 1, ("u4", "bad_value"): 1, ("u6", "bad_value"): 1,
                               ("u7", "bad_value"): 1, ("u8", "key_conflict"): 2,
                               (None, "null_field"): 1, ("u9", "null_field"): 1})


def test_price_and_quantity_parsing(spark):
    day = dt.date(2026, 3, 1)
    prices = ["12.5", " 450.0", "1.005", "-1.0", "NaN", "free", "1,450.00", "", "1e3", "12.", ".5",
              "12345678901234567.00", "9999999999999999.99"]
    raw = spark.createDataFrame([(f"p{i}", day, "books", p) for i, p in enumerate(prices)],
                                "product_id string, snapshot_date date, category string, price string")
    got = {r.product_id: r.price for r in cleaning.clean_products(raw).collect()}
    assert got == {"p0": Decimal("12.50"), "p1": Decimal("450.00"), "p2": Decimal("1.01"),
                   "p3": Decimal("-1.00"), "p12": Decimal("9999999999999999.99")}
    qty = ["3", " 7", "0", "-2", "3.0", "two", "2147483648", "+4"]
    raw = spark.createDataFrame([(f"o{i}", day, "u", "p", q, "1.00") for i, q in enumerate(qty)],
                                "order_id string, snapshot_date date, user_id string, product_id string, "
                                "quantity string, total_amount string")
    got = {r.order_id: r.quantity for r in cleaning.clean_orders(raw).collect()}
    assert got == {"o0": 3, "o1": 7, "o2": 0, "o3": -2, "o7": 4}


def test_key_violations_count_rows_and_versions(spark):
    day = dt.date(2026, 3, 1)
    rows = [("a", day, "1", "x"), ("a", day, "1", "x"), ("a", day, "1", None), ("b", day, "1", "x"),
            (None, day, "1", "x"), (None, day, None, None)]
    raw = spark.createDataFrame(rows, "user_id string, snapshot_date date, signup_date string, country string")
    got = {r.key_value: (r.row_count, r.distinct_rows)
           for r in quality.key_violations(raw, "user_id", "shop_users").collect()}
    assert got == {"a": (3, 2), None: (2, 2)}


def test_quality_report_adds_up(spark, odd_dir):
    users, products, orders = (tables.read_users(spark, odd_dir), tables.read_products(spark, odd_dir),
                               tables.read_orders(spark, odd_dir))
    rep = quality.quality_report(users, products, orders).collect()
    for r in rep:
        assert r.total_rows == r.clean_rows + r.rejected_rows + r.repeated_rows
        assert r.repeated_rows >= 0
        assert (r.orphan_rows is None) == (r.table_name != "shop_orders")
    total = sum(r.total_rows for r in rep if r.table_name == "shop_orders")
    assert total == orders.count()
