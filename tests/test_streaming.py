"""Streaming behaviour that one batch cannot show: late rows, output modes,
duplicates across batches, restarts from a checkpoint, and merges."""

import datetime as dt

from pyspark.sql import functions as F

from streamlens.jobs.companies import company_stream_join
from streamlens.operators.dedup import dedup
from streamlens.operators.joins import join_within, pack_rows
from streamlens.operators.windows import windowed
from streamlens.sources.replay import read_replay, stage_replay
from streamlens.streaming import merge, sinks
from streamlens.streaming.runner import drain_to_parquet, drain_with

BASE = dt.datetime(2026, 3, 2, 10, 0, 0)


def _at(mm_ss: str) -> dt.datetime:
    m, s = mm_ss.split(":")
    return BASE + dt.timedelta(minutes=int(m), seconds=int(s))


TRACE = [("f0", "00:00", 10), ("f0", "00:30", 20), ("f1", "02:00", 5), ("f2", "00:10", 60),
         ("f3", "00:20", 1000), ("f4", "04:00", 7)]


def _trace_stream(spark, ws):
    rows = spark.createDataFrame([(f, _at(t), v) for f, t, v in TRACE], "file_name STRING, ts TIMESTAMP, v INT")
    assert stage_replay(rows, "file_name", f"{ws}/replay", slices=10) == 5
    return read_replay(spark, f"{ws}/replay", rows.schema)


def _means(frame):
    return {(r.window_start - BASE).seconds // 60: r.m for r in frame.collect()}


def test_late_rows_per_output_mode(spark, scratch):
    append = windowed(_trace_stream(spark, f"{scratch}/a"), "ts", "1 minute", [F.avg("v").alias("m")],
                      watermark="1 minute")
    drain_to_parquet(append, f"{scratch}/a/out", f"{scratch}/a/ck")
    assert _means(spark.read.parquet(f"{scratch}/a/out")) == {0: 30.0, 2: 5.0}

    update = windowed(_trace_stream(spark, f"{scratch}/u"), "ts", "1 minute", [F.avg("v").alias("m")],
                      watermark="1 minute")
    drain_with(update, sinks.batch_writer(f"{scratch}/u/out"), f"{scratch}/u/ck", "update")
    assert _means(sinks.read_latest_rows(spark, f"{scratch}/u/out", ["window_start"])) == {0: 30.0, 2: 5.0, 4: 7.0}

    complete = windowed(_trace_stream(spark, f"{scratch}/c"), "ts", "1 minute", [F.avg("v").alias("m")])
    drain_with(complete, sinks.batch_writer(f"{scratch}/c/out"), f"{scratch}/c/ck", "complete")
    assert _means(sinks.read_latest_batch(spark, f"{scratch}/c/out")) == {0: 272.5, 2: 5.0, 4: 7.0}


def test_replay_keeps_landing_order(spark, scratch):
    rows = spark.createDataFrame([(f"file-{i:03d}", i) for i in range(40)], "file_name STRING, n INT")
    stage_replay(rows, "file_name", f"{scratch}/r", slices=8)
    seen = read_replay(spark, f"{scratch}/r", rows.schema)

    def tag(batch, batch_id):
        return batch.withColumn("batch_id", F.lit(batch_id).cast("long"))

    drain_with(seen, sinks.batch_writer(f"{scratch}/r/out", tag), f"{scratch}/r/ck")
    got = sinks.read_batches(spark, f"{scratch}/r/out").groupBy("batch_id").agg(
        F.min("n").alias("lo"), F.max("n").alias("hi"), F.count("n").alias("c")).orderBy("batch_id").collect()
    assert [(r.lo, r.hi) for r in got] == [(5 * k, 5 * k + 4) for k in range(8)]


def test_dedup_across_batches(spark, scratch):
    rows = spark.createDataFrame(
        [("f0", "a", 1, _at("00:00")), ("f0", "b", 2, _at("00:01")), ("f0", "a", 1, _at("00:02")),
         ("f1", "a", 1, _at("00:05")), ("f1", None, None, _at("00:06")), ("f2", "c", 3, _at("00:40")),
         ("f3", "d", 4, _at("01:00")), ("f4", "a", 1, _at("01:05")), ("f4", None, None, _at("01:06"))],
        "file_name STRING, key STRING, value INT, arrived_at TIMESTAMP")
    stage_replay(rows, "file_name", f"{scratch}/d", slices=5)
    forever = dedup(read_replay(spark, f"{scratch}/d", rows.schema).select("key", "value"))
    drain_to_parquet(forever, f"{scratch}/d/out", f"{scratch}/d/ck")
    assert sorted(spark.read.parquet(f"{scratch}/d/out").collect(), key=str) == sorted(
        [("a", 1), ("b", 2), ("c", 3), ("d", 4), (None, None)], key=str)


def test_restart_adds_only_unseen_files(spark, scratch):
    src = f"{scratch}/landing"
    first = spark.createDataFrame([(i,) for i in range(10)], "n INT")
    first.coalesce(1).write.parquet(f"{src}/part-a")
    drain_to_parquet(spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(src),
                     f"{scratch}/out", f"{scratch}/ck")
    spark.createDataFrame([(i,) for i in range(10, 15)], "n INT").coalesce(1).write.parquet(f"{src}/part-b")
    drain_to_parquet(spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(src),
                     f"{scratch}/out", f"{scratch}/ck")
    drain_to_parquet(spark.readStream.schema(first.schema).option("recursiveFileLookup", "true").parquet(src),
                     f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/out").collect()) == list(range(15))


def test_interval_join_bounds(spark):
    hire = _at("00:00")
    follows = spark.createDataFrame(
        [("acme", 1, hire + dt.timedelta(hours=1)), ("acme", 2, hire + dt.timedelta(hours=1, seconds=1)),
         ("acme", 3, hire - dt.timedelta(seconds=1)), ("acme", 4, hire), ("other", 5, hire),
         (None, 6, hire), ("acme", 7, None)],
        "company STRING, followers INT, follow_ts TIMESTAMP")
    hires = spark.createDataFrame([("acme", "ann", hire), (None, "bob", hire)],
                                  "company STRING, employee_name STRING, hire_ts TIMESTAMP")
    got = join_within(follows, hires, ["company"], "follow_ts", "hire_ts", "0 seconds", "1 hour")
    assert sorted(r.followers for r in got.collect()) == [1, 4]


def test_merge_is_idempotent_and_order_free(spark, scratch):
    table = f"{scratch}/merged"
    b0 = spark.createDataFrame([("s1", 5, _at("00:10")), ("s2", 7, _at("00:00"))], "k STRING, r INT, t TIMESTAMP")
    b1 = spark.createDataFrame([("s1", 9, _at("00:05")), ("s2", 8, _at("00:00")), ("s3", 1, _at("00:01"))],
                               "k STRING, r INT, t TIMESTAMP")
    merge.merge_batch(b0, 0, table, ["k"], ["t", "r"])
    merge.merge_batch(b1, 1, table, ["k"], ["t", "r"])
    once = sorted(tuple(r) for r in merge.read_current(spark, table).collect())
    merge.merge_batch(b1, 1, table, ["k"], ["t", "r"])
    again = sorted(tuple(r) for r in merge.read_current(spark, table).select("k", "r", "t").collect())
    assert once == again == [("s1", 5, _at("00:10")), ("s2", 8, _at("00:00")), ("s3", 1, _at("00:01"))]


def test_results_that_become_empty_read_as_empty(spark, scratch):
    rows = spark.createDataFrame([("s1", 5)], "k STRING, r INT")
    merge.merge_batch(rows.limit(0), 0, f"{scratch}/table", ["k"], ["r"])
    assert merge.read_current(spark, f"{scratch}/table").count() == 0
    for batch_id, batch in enumerate([rows, rows.where("r > 9")]):
        sinks.write_batch(batch, batch_id, f"{scratch}/result")
    latest = sinks.read_latest_batch(spark, f"{scratch}/result")
    assert latest.columns == ["k", "r"] and latest.count() == 0


def test_alert_stream_resumes_without_repeating_windows(spark, scratch):
    from streamlens.plans import sensors as S
    from tests.records import frame, record

    catalog = spark.createDataFrame([("s1", "press", "Integer", "P1", "L1")],
                                    "signalKey STRING, signalName STRING, dataType STRING, plant STRING, line STRING")

    def batch(offsets, minute):
        # Made-up sensor records: one reading every 5 seconds for a minute.
        rows = [record(f'{{"s1": "{140 + (i % 3)}", "TimeStamp": "2026-03-02T10:{minute:02d}:{5 * i:02d}.000Z"}}',
                       o, _at(f"{minute:02d}:59")) for i, o in enumerate(offsets)]
        return frame(spark, rows)

    src = f"{scratch}/records"
    batch(range(0, 12), 0).coalesce(1).write.parquet(f"{src}/part-0")

    def run():
        records = spark.readStream.schema(batch([0], 0).schema).option("recursiveFileLookup", "true").parquet(src)
        alerts = S.alert_windows(S.enrich_readings(S.decode_readings(records), catalog), watermark="10 seconds")
        drain_to_parquet(alerts, f"{scratch}/alerts", f"{scratch}/ck")
        return spark.read.parquet(f"{scratch}/alerts")

    first = run().count()
    batch(range(12, 24), 1).coalesce(1).write.parquet(f"{src}/part-1")
    out = run()
    again = run()
    starts = [r.window_start for r in out.collect()]
    assert first > 0 and len(starts) == len(set(starts)) == again.count()
    assert len(starts) > first


def test_batch_final_windows_equal_append_stream(spark, sf001):
    from streamlens.jobs import sensors
    from streamlens.operators.windows import final_windows
    from streamlens.plans import sensors as S

    records = spark.read.parquet(f"{sf001}/sensor_messages.parquet")
    enriched = S.enrich_readings(S.decode_readings(records), spark.read.parquet(f"{sf001}/signal_catalog.parquet"))
    batch = final_windows(S.alert_windows(enriched), enriched, "event_time", 10)
    streamed = sensors.sensor_alerts(spark, sf001)
    assert batch.exceptAll(streamed).count() == 0 and streamed.exceptAll(batch).count() == 0


def test_replay_keeps_rows_without_a_file_name(spark, scratch):
    rows = spark.createDataFrame([(None, 1), ("f1", 2), ("f2", 3), (None, 4)], "file_name STRING, n INT")
    assert stage_replay(rows, "file_name", f"{scratch}/r", slices=3) == 3
    seen = read_replay(spark, f"{scratch}/r", rows.schema)
    drain_to_parquet(seen, f"{scratch}/out", f"{scratch}/ck")
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/out").collect()) == [1, 2, 3, 4]


def test_session_option_bounds_micro_batches(spark, scratch):
    from streamlens.jobs.common import MAX_FILES_SETTING, stream

    for i in range(3):
        spark.createDataFrame([(i,)], "n INT").coalesce(1).write.mode("append").parquet(f"{scratch}/t/x.parquet")

    def tag(batch, batch_id):
        return batch.withColumn("batch_id", F.lit(batch_id).cast("long"))

    spark.conf.set(MAX_FILES_SETTING, "1")
    try:
        drain_with(stream(spark, f"{scratch}/t", "x"), sinks.batch_writer(f"{scratch}/out", tag), f"{scratch}/ck")
    finally:
        spark.conf.unset(MAX_FILES_SETTING)
    rows = sinks.read_batches(spark, f"{scratch}/out").collect()
    assert sorted(r.n for r in rows) == [0, 1, 2] and len({r.batch_id for r in rows}) == 3


def test_alerts_are_the_same_in_any_number_of_batches(spark, sf001):
    from streamlens.jobs import sensors

    whole = sensors.sensor_alerts(spark, sf001)
    sliced = sensors.sensor_alerts(spark, sf001, slices=6)
    assert whole.count() > 0 and whole.exceptAll(sliced).count() == 0 and sliced.exceptAll(whole).count() == 0


def test_merge_rewrites_only_touched_parts(spark, scratch):
    def files():
        parts = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(f"{scratch}/t/rows")
        return {r.path for r in parts.select("path").collect()}

    rows = [(f"k{i}", 1) for i in range(500)]
    merge.merge_batch(spark.createDataFrame(rows, "k STRING, r INT"), 0, f"{scratch}/t", ["k"], ["r"])
    before = files()
    for batch_id in (1, 2, 3):
        merge.merge_batch(spark.createDataFrame([("k7", batch_id)], "k STRING, r INT"), batch_id, f"{scratch}/t", ["k"], ["r"])
        assert len(before - files()) <= 1 and len(files() - before) <= 2
    assert {r.k: r.r for r in merge.read_current(spark, f"{scratch}/t").collect()} == dict(rows) | {"k7": 3}


def test_a_busy_company_is_stored_by_lines_and_not_by_pairs(spark, scratch):
    """300 x 300 lines of one made-up company; those without one, or without a time, are made up too."""
    follow = '{"event":"follow","company":%s,"followers":%d,"timestamp":"2026-03-02 00:01:14"}'
    hire = '{"event":"hire","company":%s,"employee_name":"N%d","df2_timestamp":%s}'
    lines = {"follower_lines": [follow % ('"Busy"', i) for i in range(300)] + [follow % ("null", 1), follow % ('"Lone"', 1)],
             "hire_lines": [hire % ('"Busy"', i, "null" if i == 7 else '"2026-03-01 23:45:25"') for i in range(299)]
             + [hire % ('"Busy"', 0, '"2026-03-01 23:45:25"'), hire % ("null", 1, "null")]}
    for name, values in lines.items():
        rows = spark.createDataFrame([(BASE, "f0", value) for value in values], "arrival_ts TIMESTAMP, file_name STRING, value STRING")
        rows.coalesce(1).write.parquet(f"{scratch}/data/{name}.parquet")
    got = company_stream_join(spark, f"{scratch}/data", f"{scratch}/work")
    pairs = got.groupBy("company", "followers", "employee_name").agg(F.count("*").alias("n"), F.count("hire_ts").alias("timed"))
    counts = {(r.n, r.timed): r["count"] for r in pairs.groupBy("n", "timed").count().collect()}
    assert counts == {(1, 1): 300 * 297, (1, 0): 300, (2, 2): 300}
    assert spark.read.parquet(f"{scratch}/work/pairs").count() < 300


def test_packed_rows_keep_every_row_of_a_key(spark):
    rows = spark.createDataFrame([("a", i) for i in range(7)] + [("b", None), ("b", 1), ("b", 1), (None, 1)], "k STRING, v INT")
    packs = [(r.k, [item.v for item in r.items]) for r in pack_rows(rows, "k", "items", most=3).collect()]
    assert sorted(len(values) for key, values in packs if key == "a") == [1, 3, 3]
    assert sorted(v for key, values in packs if key == "a" for v in values) == list(range(7))
    assert [sorted(values, key=str) for key, values in packs if key == "b"] == [[1, 1, None]]
    assert len(packs) == 4
