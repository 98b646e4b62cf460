import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

from shoplake.plans import streams
from shoplake.sources import topic
from shoplake.streaming import hub, lateness
from shoplake.streaming import page_views as pv
from shoplake.streaming.queries import StreamFailure, start_foreach_batch, watch

# Made-up click messages: url and event time per micro-batch, one file each.
BATCHES = [
    [("a", "10:00:10"), ("a", "10:00:20"), ("b", "10:00:30")],
    [("a", "10:00:50"), ("a", "10:01:00")],
    [("b", "10:05:00")],
    [("a", "10:00:40"), ("b", "10:05:10")],
    [("a", "10:00:45"), ("b", "10:04:05")],
]


def _land_batches(folder):
    offset = 0
    for i, batch in enumerate(BATCHES):
        rows = []
        for url, t in batch:
            payload = {"eventid": f"evt{offset}", "userid": "user1", "url": url,
                       "timestamp": f"2024-01-01T{t}", "action": "view_item"}
            rows.append({"partition": 0, "offset": offset, "timestamp": dt.datetime(2024, 1, 1, 12, 0, i),
                         "topic": "shop-clicks", "key": None, "value": json.dumps(payload).encode()})
            offset += 1
        schema = pa.schema([("partition", pa.int32()), ("offset", pa.int64()),
                            ("timestamp", pa.timestamp("us", tz="UTC")), ("topic", pa.string()),
                            ("key", pa.binary()), ("value", pa.binary())])
        path = os.path.join(folder, f"batch-{i}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def _rows(df):
    return sorted((r.window_start.strftime("%H:%M"), r.url, r.view_count) for r in df.collect())


def test_late_data_upsert_and_change_log(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    stream = topic.file_stream(spark, src, max_files_per_trigger=1)
    q, target, _ = streams.keep_page_views(spark, stream, os.path.join(scratch, "out"))
    watch([q])
    assert _rows(target.read()) == [("10:00", "a", 4), ("10:00", "b", 1), ("10:01", "a", 1),
                                    ("10:04", "b", 1), ("10:05", "b", 2)]
    log = pv.BatchLog(spark, os.path.join(scratch, "log"))
    q = start_foreach_batch(pv.count_stream(topic.file_stream(spark, src, max_files_per_trigger=1)),
                            "changes", os.path.join(scratch, "ck-log"),
                            pv.change_log_handler(lambda rows, b: log.write(rows.drop("batch_id"), b)))
    watch([q])
    changes = log.read(pv.PAGE_VIEW_SCHEMA).collect()
    a10 = [r for r in changes if r.url == "a" and r.window_start.minute == 0]
    assert len(a10) == 3 and max(a10, key=lambda r: r.batch_id).view_count == 4


def test_restart_resumes_from_checkpoint(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    out = os.path.join(scratch, "out")
    for _ in range(2):
        q, target, _ = streams.keep_page_views(spark, topic.file_stream(spark, src, max_files_per_trigger=1), out)
        watch([q])
    assert sum(r[2] for r in _rows(target.read())) == 9


def test_failing_sink_is_raised(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)

    def broken(batch, batch_id):
        raise RuntimeError("sink down")

    bad = start_foreach_batch(pv.count_stream(topic.file_stream(spark, src)), "broken",
                              os.path.join(scratch, "ck-bad"), broken)
    good, target, _ = streams.keep_page_views(spark, topic.file_stream(spark, src), os.path.join(scratch, "ok"))
    try:
        watch([bad, good])
    except StreamFailure as e:
        assert e.query_name == "broken"
    else:
        raise AssertionError("the failing sink was not raised")
    good.awaitTermination()
    assert sum(r[2] for r in _rows(target.read())) == 10


def test_an_output_that_refuses_catches_up_alone(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    outputs, loads, refusals = streams.hub_outputs(spark, scratch), {"archive": [], "action_counts": []}, [1, 2, 3]

    def watched(name):
        def load(parsed, batch_id):
            if name == "action_counts" and refusals:
                refusals.pop()
                raise ConnectionError("made up for the test")
            loads[name].append(batch_id)
            outputs[name](parsed, batch_id)

        return load

    stream = topic.file_stream(spark, src, max_files_per_trigger=1)
    counts = streams.feed_hub(spark, stream, scratch, outputs | {name: watched(name) for name in loads})
    assert loads == {"archive": [0, 1, 2, 3, 4], "action_counts": [0, 1, 2, 3, 4]}
    assert dict(counts.groupBy("output").sum("message_count").collect()) == {"page_views": 10, "action_counts": 10}
    # A load that is repeated, as after a stop before it was recorded, adds nothing.
    outputs["page_views"](spark.read.parquet(f"{scratch}/staged/{4:010d}"), 4)
    table = hub.counts_table(spark, f"{scratch}/page_views")
    assert table.read().groupBy().sum("message_count").first()[0] == 10


def test_late_messages_are_counted_once_across_restarts(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    for _ in range(2):
        log = streams.report_lateness(spark, topic.file_stream(spark, src, max_files_per_trigger=1), os.path.join(scratch, "out"))
    found = {r.batch_id: (r.messages, r.late_messages, r.on_time) for r in log.read(lateness.SCHEMA).collect()}
    assert found == {0: (3, 0, 3), 1: (2, 0, 2), 2: (1, 0, 1), 3: (2, 1, 1), 4: (2, 1, 1)}


def test_a_single_landed_file_is_parsed_on_all_cores(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    tasks = []
    stream = topic.file_stream(spark, src, max_files_per_trigger=1)
    watch([start_foreach_batch(stream, "spread", os.path.join(scratch, "ck"), lambda batch, _: tasks.append(batch.rdd.getNumPartitions()), "append")])
    assert tasks == [spark.sparkContext.defaultParallelism] * len(BATCHES)


def test_state_has_no_more_partitions_than_cores(spark, scratch):
    src = os.path.join(scratch, "topic")
    os.makedirs(src)
    _land_batches(src)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        q, _, _ = streams.keep_page_views(spark, topic.file_stream(spark, src), os.path.join(scratch, "out"))
        watch([q])
        assert spark.conf.get("spark.sql.shuffle.partitions") == "50"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    state = os.listdir(os.path.join(scratch, "out", "_checkpoints", "page_views", "state", "0"))
    assert len([name for name in state if name.isdigit()]) == spark.sparkContext.defaultParallelism
