import datetime as dt
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import row_rules as ref
from shoplake.functions import clicks as cf
from shoplake.operators import clicks
from shoplake.sources import tables

UTC = dt.timezone.utc


def _utc(v):
    if v is None:
        return None
    return v.replace(tzinfo=UTC) if v.tzinfo is None else v.astimezone(UTC)


def _messages(folder):
    return pq.read_table(tables.table_path(folder, "click_messages")).to_pylist()


def _made_up_messages(spark):
    """Payloads made up for the test, each breaking the format in one way."""
    t0 = dt.datetime(2026, 3, 1, 10, 0, 0)
    values = [
        b'{"eventid": "evt1", "userid": "user1", "url": "home", "timestamp": "2026-03-01T10:00:59.999999", "action": "view_item"}',
        b'{"eventid": "evt2", "userid": 24, "url": "a/b", "timestamp": "2026-03-01T12:00:30+02:00", "action": "view"}',
        b'{"eventid": "evt3", "userid": "user3", "url": "a/b/", "timestamp": "2026-03-01 10:01:00Z", "action": null, "session": "s-1"}',
        b'{"eventid": "evt4", "url": "x", "timestamp": "not-a-time"}',
        b'{"eventid": "evt5", "url": "x", "timestamp": "2026-03-01T10:00:00"}\xff',
        b'{"eventid": "evt6", "url": "caf\\u00e9", "timestamp": "2026-03-01T10:00:00.5"}',
        '{"eventid": "evt7", "url": "café", "timestamp": "2026-02-30T10:00:00"}'.encode(),
        b'{"eventid": "evt8"} {"eventid": "evt9"}',
        b'{"eventid": "evt10"}]',
        b'{"eventid": "evt11"}}',
        b'[]', b'', b'{', b'<html>503</html>', b'  {"eventid": "evt12", "timestamp": "2026-03-01T10:00:00"}  ',
        None,
    ]
    rows = [(i % 3, i, t0, "shop-clicks", None, bytearray(v) if v is not None else None)
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset bigint, timestamp timestamp, topic string, "
                                       "key binary, value binary"), values


def test_parse_made_up_payloads(spark):
    df, values = _made_up_messages(spark)
    got = {r.offset: r for r in clicks.parse_messages(df).collect()}
    for i, v in enumerate(values):
        want = ref.parse_payload(v)
        r = got[i]
        assert (r.valid_json, r.eventid, r.userid, r.url, _utc(r.event_timestamp), r.action) == want, (i, v)
    assert got[1].userid == "24"
    assert _utc(got[1].event_timestamp) == dt.datetime(2026, 3, 1, 10, 0, 30, tzinfo=UTC)
    assert got[5].url == "café"
    assert not got[7].valid_json and not got[8].valid_json and not got[9].valid_json
    assert got[14].valid_json


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_parse_matches_row_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {(r.partition, r.offset): (r.valid_json, r.eventid, r.userid, r.url, _utc(r.event_timestamp), r.action)
           for r in clicks.parse_messages(tables.read_clicks(spark, folder)).collect()}
    want = {(m["partition"], m["offset"]): ref.parse_payload(m["value"]) for m in _messages(folder)}
    assert got == want


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(0, 0, bytearray(b"ab\xffc\xe9w")), (0, 1, bytearray(b"")), (0, 2, None)],
                               "partition int, offset bigint, value binary")
    got = {r.offset: r.text for r in clicks.decode_messages(df).collect()}
    assert got == {0: "ab�c�w", 1: "", 2: None}


def test_page_views_match_brute_force(spark, odd_dir):
    msgs = _messages(odd_dir)
    events = []
    for m in msgs:
        ok, eid, uid, url, ts, action = ref.parse_payload(m["value"])
        events.append({"url": url, "action": action, "event_timestamp": ts})
    for size, secs in (("1 minute", 60), ("1 hour", 3600)):
        want = ref.page_views(events, "url", secs)
        parsed = clicks.countable_events(clicks.parse_messages(tables.read_clicks(spark, odd_dir)))
        got = {(_utc(r.window_start), r.url): r.view_count for r in clicks.page_views(parsed, size).collect()}
        assert got == dict(want)
    want = ref.page_views(events, "action", 60)
    got = {(_utc(r.window_start), r.action): r.event_count
           for r in clicks.action_counts(parsed).collect()}
    assert got == dict(want)


def test_window_edges(spark):
    rows = [(dt.datetime(2026, 3, 1, 10, 0, 59, 999999), "a"), (dt.datetime(2026, 3, 1, 10, 1, 0), "a"),
            (dt.datetime(2026, 3, 1, 10, 1, 1), None)]
    ev = spark.createDataFrame(rows, "event_timestamp timestamp, url string")
    got = sorted((r.window_start.minute, r.url, r.view_count) for r in clicks.page_views(ev).collect()
                 if r.url)
    assert got == [(0, "a", 1), (1, "a", 1)]
    assert [r.view_count for r in clicks.page_views(ev).collect() if r.url is None] == [1]


def test_dedup_keeps_earliest_copy_and_all_null_ids(spark):
    t = dt.datetime(2026, 3, 1, 10, 0, 0)
    rows = [
        (1, 5, t + dt.timedelta(seconds=2), "e1", "u", "a", t, "view_item"),
        (0, 9, t + dt.timedelta(seconds=1), "e1", "u", "a", t, "view_item"),
        (2, 1, t + dt.timedelta(seconds=1), "e1", "u", "a", t, "view_item"),
        (0, 1, t, "e1", "u", "a", t + dt.timedelta(microseconds=1), "view_item"),
        (0, 2, t, None, "u", "a", t, "view_item"),
        (0, 3, t, None, "u", "a", t, "view_item"),
    ]
    ev = spark.createDataFrame(rows, "partition int, offset bigint, arrival_ts timestamp, eventid string, "
                                     "userid string, url string, event_timestamp timestamp, action string")
    got = sorted((r.partition, r.offset) for r in clicks.dedup_events(ev).collect())
    assert got == [(0, 1), (0, 2), (0, 3), (0, 9)]


def test_quarantine_reasons(spark):
    df, values = _made_up_messages(spark)
    got = {r.offset: r.reason for r in clicks.quarantine(df).collect()}
    for i, v in enumerate(values):
        ok, *_, ts, _a = ref.parse_payload(v)
        want = "not_json" if not ok else ("bad_timestamp" if ts is None else None)
        assert got.get(i) == want, (i, v)


def test_encode_round_trip(spark, odd_dir):
    parsed = clicks.parse_messages(tables.read_clicks(spark, odd_dir)).where("valid_json")
    enc = clicks.encode_events(parsed)
    back = (enc.withColumnRenamed("json", "line"))
    from pyspark.sql import functions as F

    again = back.select("partition", "offset", F.col("line").cast("binary").alias("value"),
                        F.lit(None).cast("timestamp").alias("timestamp"))
    reparsed = {(r.partition, r.offset): (r.eventid, r.userid, r.url, r.event_timestamp, r.action)
                for r in clicks.parse_messages(again).collect()}
    orig = {(r.partition, r.offset): (r.eventid, r.userid, r.url, r.event_timestamp, r.action)
            for r in parsed.collect()}
    assert reparsed == orig
    sample = enc.where(F.col("json").contains("timestamp\":\"2026")).first().json
    assert len(json.loads(sample)["timestamp"]) == 26


def test_plain_payloads_skip_the_costly_checks(spark):
    """Payloads made up for the test: whether each is a JSON object, and whether one pattern is enough to see it."""
    payloads = {
        '{"eventid": "evt1", "url": "a/b"}': (True, True), ' {"a":"ü \' {}[],:"}\n': (True, True), '{"a": "1", "a": "2"}': (True, True),
        '{"a": 1}': (True, False), '{}': (True, False), '{"a": "\\n"}': (True, False), '{"a": {"b": "c"}}': (True, False),
        '{"a": "%s"}' % ("x" * 2000): (True, False),
        '{"a": "\\x"}': (False, False), '{"a": "1"} {"b": "2"}': (False, False), '{"a": "1",}': (False, False), '{"a": "1"': (False, False),
        '{"a": "x\ty"}': (False, False), "{'a': 'b'}": (False, False), '"a": "1"': (False, False), '{"a" "1"}': (False, False),
    }
    text = F.col("text")
    rows = spark.createDataFrame([(p,) for p in payloads], "text string").select("text", cf.is_json_object(text), text.rlike(cf.PLAIN_OBJECT))
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == payloads


def test_event_times_are_parsed_once(spark):
    """A filter on the event time uses the parsed column and does not parse the text a second time."""
    messages = spark.createDataFrame([], "partition int, offset bigint, timestamp timestamp, value binary")
    counted = clicks.page_views(clicks.countable_events(clicks.parse_messages(messages.repartition(2))))
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(cf.EVENT_TIME_PATTERN) == 1


def test_payloads_are_matched_once(spark):
    """Whether a payload is a plain object is found out once, for the JSON checks and for the field extraction."""
    messages = spark.createDataFrame([], "partition int, offset bigint, timestamp timestamp, value binary")
    plan = clicks.parse_messages(messages.repartition(2))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(cf.PLAIN_OBJECT) == 1
