"""Writes that stop midway or are repeated, and texts that the parsers must refuse."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoplake.functions import clicks as cf
from shoplake.functions import text
from shoplake.plans import lake, orders_fact
from shoplake.sinks import fs
from shoplake.sinks.tables import BucketTable, CommitLog, DayPartitionedTable, latest
from shoplake.sources import landed_csv
from shoplake.streaming import page_views as pv

DAY, NEXT = dt.date(2026, 3, 1), dt.date(2026, 3, 2)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_a_day_changes_only_when_its_write_is_committed(spark, scratch):
    table = DayPartitionedTable(spark, f"{scratch}/t", spark.createDataFrame([], "n int, snapshot_date date").schema)
    rows = spark.createDataFrame([(1, DAY), (2, NEXT)], "n int, snapshot_date date")
    table.write_days(rows, [DAY, NEXT])
    rows.write.partitionBy("snapshot_date").parquet(f"{scratch}/t/data/piece={table.new_piece()}")  # stopped before its commit
    assert _rows(table.read()) == [(1, DAY), (2, NEXT)]
    table.write_days(rows.limit(0), [DAY])
    assert _rows(table.read()) == [(2, NEXT)] and table.complete_days() == [DAY, NEXT]


def test_upsert_keeps_other_keys_and_a_replayed_batch_changes_nothing(spark, scratch):
    table = pv.KeyedWindowTable(spark, f"{scratch}/views")
    at = dt.datetime(2026, 3, 1, 10)
    first = spark.createDataFrame([(at, at, "a", 1), (at, at, "b", 1)], pv.PAGE_VIEW_SCHEMA)
    later = spark.createDataFrame([(at, at, "a", 5)], pv.PAGE_VIEW_SCHEMA)
    for batch in (first, later, later):
        table.upsert(batch)
    assert _rows(table.read().select("url", "view_count")) == [("a", 5), ("b", 1)]


def test_merges_fold_pieces_and_write_only_what_changed(spark, scratch):
    table = pv.KeyedWindowTable(spark, f"{scratch}/views", most_pieces=3)
    at, want = dt.datetime(2026, 3, 1, 10), {}
    for i in range(9):
        batch = {"a": i, f"url{i}": 1}
        want |= batch
        table.upsert(spark.createDataFrame([(at, at, u, n) for u, n in batch.items()], pv.PAGE_VIEW_SCHEMA))
        assert all(len(pieces) <= 3 for pieces in table.parts.log.parts().values())
    assert dict(_rows(table.read().select("url", "view_count"))) == want
    assert _rows(pv.KeyedWindowTable(spark, f"{scratch}/views").read()) == _rows(table.read())
    sizes = [spark.read.parquet(f"{scratch}/views/data/{n}").count() for n in fs.list_names(spark, f"{scratch}/views/data")]
    assert sizes.count(2) == 9 and len(sizes) == 11  # nine batches of two rows, folded twice


def test_a_commit_costs_the_same_after_a_thousand(spark, scratch, monkeypatch):
    log = CommitLog(spark, f"{scratch}/log")
    asked = []
    for name in ("exists", "list_names", "read_text"):
        monkeypatch.setattr(fs, name, lambda *a, plain=getattr(fs, name), name=name: (asked.append(name), plain(*a))[1])
    for i in range(1000):
        asked.clear()
        log.parts()
        log.commit({f"day{i // 100}": [str(i)]})
        assert len(asked) <= 3
    asked.clear()
    fresh = CommitLog(spark, f"{scratch}/log")
    assert fresh.parts() == log.parts() == {f"day{d}": [str(100 * d + 99)] for d in range(10)}
    assert len(asked) < 2 * fresh.every + 5
    log.commit({"day0": []})
    assert fresh.parts()["day0"] == []


def test_days_merged_again_or_out_of_order_change_nothing(spark, scratch):
    schema = "id string, snapshot_date date, v int"
    days = [spark.createDataFrame([("a", DAY, 1), ("b", DAY, 1)], schema), spark.createDataFrame([("a", NEXT, 2)], schema)]
    table = BucketTable(spark, f"{scratch}/t", days[0].schema, "id", latest(["id"], by="snapshot_date"), buckets=2, most_pieces=2)
    for day in (1, 0, 1, 0, 0):
        table.merge(days[day])
        assert ("a", NEXT, 2) in _rows(table.read())
    assert _rows(table.read()) == [("a", NEXT, 2), ("b", DAY, 1)]


def test_a_half_written_batch_is_completed_once(spark, scratch):
    at = dt.datetime(2026, 3, 1, 10)
    batch = spark.createDataFrame([(0, at, at, "a", 1), (0, at, at, "b", 2)], pv.CHANGE_SCHEMA)
    batch.limit(1).write.parquet(f"{scratch}/log")
    write = pv.append_missing(lambda: spark.read.parquet(f"{scratch}/log"), lambda rows: rows.write.mode("append").parquet(f"{scratch}/log"))
    write(batch, 0)
    write(batch, 0)
    assert _rows(spark.read.parquet(f"{scratch}/log").select("url", "view_count")) == [("a", 1), ("b", 2)]


def test_extract_fields_are_read_strictly(spark):
    df = spark.createDataFrame([("2020-01-01 10:00:60",), ("0000-01-01",), ("12.5\n",), ("7\n",)], "t string")
    assert df.select(text.parse_signup_time("t"), text.parse_decimal("t"), text.parse_int("t")).distinct().collect() == [(None, None, None)]


def test_only_standard_json_objects_are_valid(spark):
    # Payloads made up for the test.
    good = ['{"a":1}', ' \r\n{"a":"x\\n\\"y\\u0041"}\t', '{"a":{"b":[1,-2.5e3,true,null]},"a":2}', "{}", '{"a":"it\'s NaN //"}']
    bad = ["{'a':'x'}", '{"a":"x\ny"}', '{"a":1}{"b":2}', '{"a":1,}', "{a:1}", '{"a":NaN}', '{"a":01}', "[{}]", "", '{"a":1} // c', '{"a":']
    df = spark.createDataFrame([(x, True) for x in good] + [(x, False) for x in bad], "t string, ok boolean")
    assert df.where(cf.is_json_object(F.col("t")) != F.col("ok")).collect() == []


def test_event_times_are_written_in_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.sql("select timestamp'2026-03-08T02:30:00.000120Z' t, 'e' e")
        out = df.select(cf.encode_event(F.col("e"), F.col("e"), F.col("e"), F.col("t"), F.col("e"))).first()[0]
        assert '"timestamp":"2026-03-08T02:30:00.000120"' in out
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_landing_keeps_earlier_days_and_feeds_the_fact_table(spark, odd_dir, scratch):
    days = orders_fact.extract_days(spark.read.parquet(f"{odd_dir}/shop_orders.parquet"))[:2]
    for day in days:
        manifest = lake.land_snapshots(spark, odd_dir, scratch, [day])
    assert {r.snapshot_date for r in manifest.collect()} == set(days)
    landed, direct = lake.orders_fact_from_landing(spark, odd_dir), orders_fact.orders_fact_backfill(spark, odd_dir)
    assert landed.exceptAll(direct).count() == direct.exceptAll(landed).count() == 0


def test_numbers_are_read_as_written(spark):
    # Payloads made up for the test.
    cases = {'{"userid": 24.50, "url":-1.250e+02}': ("24.50", "-1.250e+02"),
             '{"userid":12345678901234567890.10,"url":"x\\"userid\\": 5"}': ("12345678901234567890.10", 'x"userid": 5'),
             '{"userid":1,"userid" :\n0,"url":true}': ("0", "true"), '{"userid":"1.0","url":null}': ("1.0", None)}
    df = cf.parse_payload_columns(spark.createDataFrame([(t,) for t in cases], "t string"), "t", ["t"])
    assert {r.t: (r.userid, r.url) for r in df.collect()} == cases


def test_each_landed_day_is_read_by_its_own_schema_version(spark, scratch):
    columns = "order_id string, snapshot_date date, user_id string, product_id string, quantity string, total_amount string, order_date string"
    row = ("o1", DAY, 'u "1"', None, "", " 5", "2026-03-01")
    older = spark.createDataFrame([row, row], columns)
    newer = spark.createDataFrame([("o2", NEXT, "a,b", "line\nbreak", "1", "2.50", "2026-03-02")], columns)
    lake.land_extracts(spark, {"Orders": newer}, scratch, 1)
    lake.land_extracts(spark, {"Orders": older}, scratch, 1)
    lake.land_extracts(spark, {"Orders": newer}, scratch, 2)  # replaces the day landed first
    found = lake.read_versions(spark, scratch, "Orders")
    assert Counter(map(tuple, found.collect())) == Counter(
        {(1, *row[:6], None): 2, (2, "o2", NEXT, "a,b", "line\nbreak", "1", "2.50", NEXT): 1})
    lake.land_extracts(spark, {"Orders": older}, f"{scratch}/wrong", 1)
    landed = landed_csv.read_landed(spark, landed_csv.day_path(f"{scratch}/wrong", DAY, "Orders"), "Orders", 2)
    with pytest.raises(Exception, match="(?i)header"):
        landed.collect()
    with pytest.raises(ValueError, match="no schema version 3"):
        landed_csv.header("Orders", 3)
