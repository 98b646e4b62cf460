"""Sessions, field profile, conversion, order facts, history and archive merging against plain-Python versions."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
import row_rules as rules
from shoplake.operators import cleaning, clicks, dimensions
from shoplake.plans import clicks as click_jobs, dimensions as dimension_jobs, orders_fact
from shoplake.sources import tables, topic

UTC = dt.timezone.utc


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def naive(ts):
    return None if ts is None else ts.astimezone(UTC).replace(tzinfo=None)


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    def rows(name):
        return rules.clean([r.asDict() for r in tables.read_table(spark, odd_dir, name).collect()], name)[0]

    return {name: rows(name) for name in rules.SPECS}


@pytest.fixture(scope="module")
def facts(clean):
    """Order facts by nested lookups, one order at a time."""
    users = {(u["snapshot_date"], u["user_id"]): u for u in clean["shop_users"]}
    products = {(p["snapshot_date"], p["product_id"]): p for p in clean["shop_products"]}
    out = []
    for o in clean["shop_orders"]:
        u, p = users.get((o["snapshot_date"], o["user_id"])), products.get((o["snapshot_date"], o["product_id"]))
        if u and p:
            texts = o["order_id"], o["user_id"], o["product_id"], u["country"], p["category"]
            if max(map(len, texts)) <= 255 and max(abs(o["total_amount"]), abs(p["price"])) < 10**8:
                out.append({**o, "signup_date": u["signup_date"], "country": u["country"], "category": p["category"],
                            "product_price": p["price"]})
    return out


def test_order_facts_equal_lookups(spark, odd_dir, facts):
    got = orders_fact.fact_rows(*(tables.read_table(spark, odd_dir, t) for t in ("shop_users", "shop_products", "shop_orders")))
    want = Counter(tuple(naive(f[c]) if c == "signup_date" else f[c] for c in got.columns) for f in facts)
    rows = Counter(tuple(naive(v) if isinstance(v, dt.datetime) else v for v in r) for r in got.collect())
    assert want and rows == want


def test_orphans_are_orders_without_a_lookup(spark, odd_dir, clean):
    from shoplake.plans import extracts

    users = {(u["snapshot_date"], u["user_id"]) for u in clean["shop_users"]}
    products = {(p["snapshot_date"], p["product_id"]) for p in clean["shop_products"]}
    want = Counter()
    for o in clean["shop_orders"]:
        no_user, no_product = (o["snapshot_date"], o["user_id"]) not in users, (o["snapshot_date"], o["product_id"]) not in products
        if no_user or no_product:
            want[o["snapshot_date"], o["order_id"], o["user_id"], o["product_id"], no_user, no_product] += 1
    assert want and bag(extracts.orphan_orders(spark, odd_dir)) == want


def test_sessions_equal_a_walk_through_each_users_clicks(spark):
    start = dt.datetime(2026, 3, 1, 23, 0, tzinfo=UTC)
    half_hour = dt.timedelta(minutes=30)
    steps = [dt.timedelta(0), half_hour, dt.timedelta(0), half_hour + dt.timedelta(microseconds=1), dt.timedelta(minutes=29), half_hour,
             dt.timedelta(hours=5)]
    # Made-up clicks: one user at exact gaps, across midnight; one before 1970; one without a name.
    rows, at = [], start
    for i, step in enumerate(steps):
        at += step
        rows.append(("a", at, ["view_item", "add_to_cart", "checkout", None][i % 4]))
    rows += [("b", dt.datetime(1969, 12, 31, 23, 50, tzinfo=UTC), "checkout"), ("b", dt.datetime(1970, 1, 1, 0, 25, tzinfo=UTC), "x"), (None, start, "x")]
    want, last = [], {}
    for user, at, action in rows:
        if user is None:
            continue
        if user not in last or at - last[user][2] > half_hour:
            last[user] = [user, at, at, 0, 0, 0]
            want.append(last[user])
        s = last[user]
        s[2], s[3], s[4], s[5] = at, s[3] + 1, s[4] + (action == "add_to_cart"), s[5] + (action == "checkout")
    events = spark.createDataFrame(rows[::-1], "userid string, event_timestamp timestamp, action string")
    got = sorted((r.userid, r.session_start.astimezone(UTC), r.session_end.astimezone(UTC), r.clicks, r.cart_adds, r.checkouts)
                 for r in clicks.sessions(events).collect())
    assert got == sorted(map(tuple, want)) and len(got) == 5


def kind(value):
    names = {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}
    return names.get(type(value), "number")


def test_field_profile_equals_a_json_parser(spark, odd_dir):
    # Made-up payloads: repeated and escaped names, marks in values, nested and empty objects, text that is not JSON.
    odd = ['{"a":1,"a":"~x","b\\u0041":[{"c":"}"}]}', '{"~":"","":null,"q\\"":{"a":"\\\\"}}', " {} ", "{'a':1}", '{"a":01}', '{"a":NaN}', '{"a":1,}', "", None,
           '[{"a":1}]', '{"a":true,"b":false,"c":-1.5e3}\r\n', '{"a":"\t"}', '{"a":1}{"a":2}']
    when = dt.datetime(2026, 3, 1, 12, tzinfo=UTC)
    made = spark.createDataFrame([(0, i, when, "made", None, None if p is None else bytearray(p.encode())) for i, p in enumerate(odd)], topic.MESSAGE_SCHEMA)
    messages = made.unionByName(tables.read_app_clicks(spark, odd_dir)).unionByName(tables.read_clicks(spark, odd_dir))
    want = Counter()
    for m in messages.collect():
        day = m.timestamp.astimezone(UTC).date()
        if not rules.parse_payload(m.value)[0]:
            want[m.topic, day, None, "invalid"] += 1
            continue
        for name, value in json.loads(m.value.decode("utf-8", errors="replace")).items():
            want[m.topic, day, name, kind(value)] += 1
    got = {tuple(r)[:4]: r.message_count for r in clicks.field_profile(messages).collect()}
    assert got == dict(want)


def test_conversion_equals_sets_of_users(spark, odd_dir, clean, facts):
    country = {(u["snapshot_date"], u["user_id"]): u["country"] for u in clean["shop_users"]}
    groups = defaultdict(lambda: [set(), set(), set(), set(), 0, Decimal("0.00")])
    for m in tables.read_clicks(spark, odd_dir).unionByName(tables.read_app_clicks(spark, odd_dir)).collect():
        _, _, user, _, at, action = rules.parse_payload(m.value)
        if user is not None and at is not None:
            g = groups[at.date(), country.get((at.date(), user))]
            for k, fits in enumerate([True, action == "add_to_cart", action == "checkout"]):
                if fits:
                    g[k].add(user)
    for f in facts:
        g = groups[f["snapshot_date"], f["country"]]
        g[3].add(f["user_id"])
        g[4] += 1
        g[5] += f["total_amount"]
    want = {(*k, *map(len, g[:4]), *g[4:]) for k, g in groups.items()}
    assert {tuple(r) for r in click_jobs.daily_conversion(spark, odd_dir).collect()} == want


def test_history_merged_by_day_equals_all_at_once(spark, odd_dir, clean):
    values = dimension_jobs.USER_VALUES
    want, before = [], {}
    for u in sorted(clean["shop_users"], key=lambda u: (u["user_id"], u["snapshot_date"])):
        held = naive(u["signup_date"]), u["country"]
        if before.get(u["user_id"], (None,))[-1] != held:
            if u["user_id"] in before:
                before[u["user_id"]][0][2] = u["snapshot_date"]
            version = [u["user_id"], u["snapshot_date"], None, *held]
            want.append(version)
            before[u["user_id"]] = version, held
    def plain(df):
        return Counter((r.user_id, r.valid_from, r.valid_to, naive(r.signup_date), r.country) for r in df.collect())

    at_once = dimension_jobs.users_history(spark, odd_dir)
    assert plain(at_once) == Counter(map(tuple, want))
    rows = cleaning.clean_users(tables.read_users(spark, odd_dir))
    days = sorted({u["snapshot_date"] for u in clean["shop_users"]})
    third = len(days) // 3
    history = None
    for some in (days[:third], days[third:], days[third:third + 2]):  # the last ones a second time
        history = dimensions.merge_history(history, rows.where(rows.snapshot_date.isin(some)), "user_id", values)
    assert plain(history) == plain(at_once)
