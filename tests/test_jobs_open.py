"""Jobs whose output is partly open (which duplicate survives, batch ids,
JSON spacing): checked against what the definition does fix."""

import datetime as dt
import json
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from streamlens.jobs import companies, keyvalues, sensors, votes
from streamlens.jobs.sql import reference_sql
from tests.frames import duck


def _kv(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/keyed_values.parquet")


def test_dedup_by_key_keeps_one_real_row_per_key(spark, odd):
    table = _kv(spark, odd)
    got = keyvalues.keyvalue_dedup_by_key(spark, odd).collect()
    pairs = {(r.key, r.value) for r in table.select("key", "value").collect()}
    assert Counter(r.key for r in got) == Counter({r.key for r in table.select("key").collect()})
    assert all((r.key, r.value) in pairs for r in got)


def test_dedup_with_time_keeps_one_row_per_key_and_arrival(spark, odd):
    table = _kv(spark, odd)
    got = keyvalues.keyvalue_dedup_with_time(spark, odd).collect()
    rows = {(r.key, r.arrived_at, r.value) for r in table.collect()}
    assert len(got) == len({(k, t) for k, t, _ in rows})
    assert all((r.key, r.arrived_at, r.value) in rows for r in got)


def test_dedup_within_keeps_real_rows_and_every_key(spark, sf001):
    table = _kv(spark, sf001)
    got = keyvalues.keyvalue_dedup_within(spark, sf001)
    assert got.exceptAll(table.select("key", "value", "arrived_at", "file_name")).count() == 0
    assert got.select("key").distinct().count() == table.select("key").distinct().count()
    last = {}
    expected = 0
    for row in sorted(table.collect(), key=lambda r: r.arrived_at):
        if row.key not in last or (row.arrived_at - last[row.key]).total_seconds() > 10:
            last[row.key] = row.arrived_at
            expected += 1
    assert got.count() == expected


def test_batch_tagging_tags_every_row_once(spark, odd):
    got = keyvalues.batch_tagging(spark, odd)
    table = _kv(spark, odd).select("key", "value", "arrived_at")
    assert got.select("key", "value", "arrived_at").exceptAll(table).count() == 0
    assert table.exceptAll(got.select("key", "value", "arrived_at")).count() == 0
    assert got.where((F.col("tag") != "landed") | F.col("batch_id").isNull()).count() == 0


def test_alert_log_holds_each_alerting_window_once(spark, sf001):
    log = sensors.sensor_alert_log(spark, sf001)
    alerts = sensors.sensor_alerts(spark, sf001).where("is_alert").drop("is_alert")
    cols = ["window_start", "window_end", "signalName", "plant", "line", "min_value"]
    assert log.select(*cols).exceptAll(alerts.select(*cols)).count() == 0
    assert alerts.select(*cols).exceptAll(log.select(*cols)).count() == 0
    assert log.where(F.col("batch_id").isNull()).count() == 0


def test_enriched_messages_match_catalogue_join(spark, odd):
    got = sensors.sensor_topic_enrichment(spark, odd).toPandas()
    want = duck(odd).execute("""
        WITH objs AS (
          SELECT decode(value) AS v FROM sensor_messages
          WHERE value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
        ),
        fields AS (
          SELECT e.key AS signal_key, trim(json_extract_string(e.value, '$'), E' \t\r\n') AS t,
                 json_extract_string(o.v, '$.TimeStamp') AS ts
          FROM objs o, json_each(o.v) e WHERE e.key <> 'TimeStamp'
        )
        SELECT c.signalName AS key, c.plant, c.line, f.ts,
               CASE WHEN regexp_full_match(f.t, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
                    THEN try_cast(trunc(try_cast(f.t AS DECIMAL(38, 18))) AS INTEGER) END AS reading
        FROM fields f JOIN signal_catalog c ON f.signal_key = c.signalKey
        """).df()

    def norm(key, obj):
        return (key, tuple(sorted(obj.items())))

    expected = Counter()
    for rec in want.itertuples(index=False):
        obj = {"signalName": rec.key, "value": None if pd.isna(rec.reading) else int(rec.reading),
               "plant": rec.plant, "line": rec.line, "TimeStamp": rec.ts}
        expected[norm(rec.key, {k: v for k, v in obj.items() if v is not None and not pd.isna(v)})] += 1
    assert Counter(norm(k, json.loads(v)) for k, v in zip(got["key"], got["value"])) == expected


def test_reshaped_company_payloads(spark, odd):
    got = companies.company_topic_reshape(spark, odd).toPandas()
    rows = duck(odd).execute(reference_sql("company_topic_rows")).df()
    expected = Counter()
    for r in rows.itertuples(index=False):
        obj = {"topic": "company"}
        if not pd.isna(r.company):
            obj["company"] = r.company
        if not pd.isna(r.employees):
            obj["employees"] = int(r.employees)
        expected[json.dumps(obj, sort_keys=True)] += 1
    assert Counter(json.dumps(json.loads(v), sort_keys=True) for v in got["value"]) == expected
    assert all(v.startswith('{"topic":"company"') for v in got["value"])


def test_late_follower_windows_account_for_every_timed_line(spark, sf001):
    got = companies.late_follower_windows(spark, sf001).toPandas()
    counts = duck(sf001).execute(
        f"SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start, count(*) AS n "
        f"FROM ({reference_sql('follower_rows')}) WHERE ts IS NOT NULL GROUP BY 1").df()
    merged = got.merge(counts, on="window_start")
    assert len(merged) == len(got) == len(counts)
    assert ((merged["counted_lines"] + merged["dropped_lines"]) == merged["n"]).all()
    assert merged["counted_lines"].sum() > 0 and (merged["dropped_lines"] >= 0).all()


def test_late_follower_windows_take_each_file_on_its_own(spark, scratch):
    # Lines made up for this test: names run against arrival, and many lines come late.
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    files = [(f"f{99 - i:02d}", start + dt.timedelta(minutes=i // 2),
              [(start + dt.timedelta(seconds=60 * i - 47 * (i * k % 5)), 10 * i + k) for k in range(4)])
             for i in range(40)]
    rows = [(json.dumps({"event": "follow", "company": "c", "followers": n, "timestamp": f"{ts:%Y-%m-%d %H:%M:%S}"}),
             name, arrival) for name, arrival, lines in files for ts, n in lines]
    spark.createDataFrame(rows, "value STRING, file_name STRING, arrival_ts TIMESTAMP").write.parquet(
        f"{scratch}/follower_lines.parquet")
    minute, latest, expected = dt.timedelta(minutes=1), None, {}
    for _, _, lines in sorted(files, key=lambda f: (f[1], f[0])):
        for ts, n in lines:
            begin = ts.replace(second=0)
            late = latest is not None and begin + minute <= latest - minute
            expected.setdefault(begin.timestamp(), ([], []))[late].append(n)
        latest = max([ts for ts, _ in lines] + ([latest] if latest else []))
    got = companies.late_follower_windows(spark, scratch).withColumn("at", F.unix_timestamp("window_start")).collect()
    assert {r.at: (r.avg_followers, r.counted_lines, r.dropped_lines) for r in got} == {
        at: (sum(on) / len(on) if on else None, len(on), len(late)) for at, (on, late) in expected.items()}
    assert sum(r.dropped_lines for r in got) > 10


def test_leaderboard_is_ordered(spark, sf001):
    rows = votes.vote_leaderboard(spark, sf001).collect()
    keys = [(-(r.total_votes if r.total_votes is not None else -10**18),
             r.political_party is None, r.political_party or "") for r in rows]
    assert keys == sorted(keys)


def test_alert_notices_one_per_alerting_batch(spark, sf001, scratch):
    log = sensors.sensor_alert_log(spark, sf001, work=scratch)
    notices = sensors.read_alert_notices(spark, scratch).collect()
    per_batch = Counter(r.batch_id for r in log.select("batch_id").collect())
    assert {r.batch_id: r.alerting_windows for r in notices} == dict(per_batch)


def test_merge_job_rerun_leaves_table_unchanged(spark, sf001, scratch):
    first = sorted(tuple(r) for r in sensors.signal_latest_reading(spark, sf001, work=scratch).collect())
    again = sorted(tuple(r) for r in sensors.signal_latest_reading(spark, sf001, work=scratch).collect())
    assert first == again and len(first) > 0
