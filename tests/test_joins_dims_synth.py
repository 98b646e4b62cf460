import datetime as dt
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from shoplake.operators import cleaning, contracts, dimensions, joins, synthetic
from shoplake.sources import tables


def bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_orphans_are_what_the_join_drops(spark, odd_dir):
    users = cleaning.clean_users(tables.read_users(spark, odd_dir))
    products = cleaning.clean_products(tables.read_products(spark, odd_dir))
    orders = cleaning.clean_orders(tables.read_orders(spark, odd_dir))
    joined = joins.orders_joined(orders, users, products).count()
    orphans = joins.orphan_orders(orders, users, products).count()
    assert joined + orphans == orders.count()


def test_dimension_merge_is_order_free_and_idempotent(spark, odd_dir):
    clean = cleaning.clean_orders(tables.read_orders(spark, odd_dir))
    values = ["user_id", "product_id", "quantity", "total_amount"]
    days = sorted(r[0] for r in clean.select("snapshot_date").distinct().collect())
    rows = dimensions.as_dimension_rows(clean, "order_id", values, True)

    def merge(cur, ds):
        upd = rows.where(F.col("snapshot_date").isin(ds)) if "snapshot_date" in rows.columns else \
            rows.where(F.col("first_seen").isin(ds))
        return dimensions.merge_dimension(cur, upd, "order_id", values, True)

    at_once = merge(None, days)
    step = None
    for d in reversed(days):
        step = merge(step, [d])
    step = merge(step, [days[0]])
    assert bag(step) == bag(at_once)
    latest = clean.groupBy("order_id").agg(F.max("snapshot_date").alias("last_seen"),
                                           F.count(F.lit(1)).alias("n"))
    got = {r.order_id: (r.last_seen, len(r.days)) for r in at_once.collect()}
    assert got == {r.order_id: (r.last_seen, r.n) for r in latest.collect()}


def test_synthetic_tables_ignore_partitioning(spark, odd_dir):
    users, products = tables.read_users(spark, odd_dir), tables.read_products(spark, odd_dir)
    a = synthetic.synth_orders(spark, users, products, 500, 7)
    b = synthetic.synth_orders(spark, users.repartition(7), products.repartition(3), 500, 7)
    assert bag(a) == bag(b)
    assert bag(a) != bag(synthetic.synth_orders(spark, users, products, 500, 8))
    ids = {r[0] for r in users.select("user_id").where("user_id is not null").collect()}
    rows = a.collect()
    assert len(rows) == 500 and all(r.user_id in ids for r in rows)
    assert all(1 <= r.quantity <= 100 and 5 <= r.total_amount <= 1000 for r in rows)
    su = synthetic.synth_users(spark, users, 300, 1).collect()
    assert len({r.user_id for r in su}) == 300 and all(r.country == r.country.strip() for r in su)
    sp = synthetic.synth_products(spark, products, 200, 1).collect()
    assert {r.category for r in sp} <= set(synthetic.CATEGORIES)
    start = dt.datetime(2026, 3, 1)
    sc = synthetic.synth_clicks(spark, users, 100, 1, start, dt.timedelta(seconds=2)).collect()
    assert sorted(r.event_timestamp for r in sc)[1] - sorted(r.event_timestamp for r in sc)[0] == dt.timedelta(seconds=2)


def test_empty_domain_fails(spark):
    empty = spark.createDataFrame([], "user_id string, snapshot_date date, signup_date string, country string")
    try:
        synthetic.synth_users(spark, empty, 5, 1).collect()
    except ValueError:
        return
    raise AssertionError("expected a failure for an empty domain")


def test_fact_contract_violations(spark):
    rows = [("o1", "u", "p", 1, Decimal("100000000.00"), None, "x" * 256, "books", Decimal("1.00")),
            ("o2", "u", "p", 1, Decimal("5.00"), None, "Chile", "books", Decimal("-99999999.99"))]
    df = spark.createDataFrame(rows, "order_id string, user_id string, product_id string, quantity int, "
                                     "total_amount decimal(18,2), signup_date timestamp, country string, "
                                     "category string, product_price decimal(18,2)")
    got = {(r.order_id, r.column_name, r.reason)
           for r in contracts.violations(df, contracts.FACT_ORDERS, ["order_id"]).collect()}
    assert got == {("o1", "total_amount", "out_of_range"), ("o1", "country", "too_long")}
    ok = contracts.conform(df, contracts.FACT_ORDERS)
    assert [r.order_id for r in ok.collect()] == ["o2"]
    assert ok.schema["total_amount"].dataType.simpleString() == "decimal(10,2)"
