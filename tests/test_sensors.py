"""Sensor decoding, alerting and triage on small built records.

All payloads below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from streamlens.jobs import sensors
from streamlens.plans import sensors as S
from tests.records import frame, record, t

CATALOG = "signalKey STRING, signalName STRING, dataType STRING, plant STRING, line STRING"


def _payload(fields: dict, ts: str | None) -> str:
    parts = [f'"{k}": "{v}"' if isinstance(v, str) else f'"{k}": {"null" if v is None else v}' for k, v in fields.items()]
    if ts is not None:
        parts.append(f'"TimeStamp": "{ts}"')
    return "{" + ", ".join(parts) + "}"


def test_decode_discovers_signal_names(spark):
    recs = frame(spark, [
        record(_payload({"Prs_21_o(77)_05": "151"}, "2026-03-02T07:15:48.250Z"), 1, t("2026-03-02 07:15:49")),
        record(_payload({"A": "5", "B": 130.4}, "2023-03-03 20:40:41"), 2, t("2023-03-03 20:40:42")),
        record("not json", 3, t("2023-03-03 20:40:42")),
        record(None, 4, t("2023-03-03 20:40:42")),
    ])
    rows = {(r.signal_key, r.raw_reading): r for r in S.decode_readings(recs).collect()}
    assert set(rows) == {("Prs_21_o(77)_05", "151"), ("A", "5"), ("B", "130.4")}
    assert rows[("B", "130.4")].reading == 130
    assert rows[("A", "5")].event_time == dt.datetime(2023, 3, 3, 20, 40, 41)


def _alerts(spark, readings):
    recs = frame(spark, [record(_payload(f, ts), i, t("2023-03-03 21:00:00")) for i, (f, ts) in enumerate(readings)])
    cat = spark.createDataFrame([("s1", "press", "Integer", "P1", "L1"), ("s2", "temp", "Integer", None, "L2"),
                                 ("s3", "flow", "Integer", "P1", "L1")], CATALOG)
    w = S.alert_windows(S.enrich_readings(S.decode_readings(recs), cat))
    return {(r.signalName, r.window_start.strftime("%H:%M:%S")): (r.min_value, r.is_alert) for r in w.collect()}


def test_alert_windows_edges(spark):
    got = _alerts(spark, [
        ({"s1": "151"}, "2026-03-02T07:15:48.250Z"),        # window 07:15:40 alerts
        ({"s1": "130"}, "2023-03-03T20:40:41.000Z"),        # exactly 130 is no alert
        ({"s1": "200"}, "2023-03-03T20:40:51.000Z"),
        ({"s1": "90"}, "2023-03-03T20:40:55.000Z"),         # high and low: min 90
        ({"s2": "abc"}, "2023-03-03T20:40:51.000Z"),        # only unparsable readings
        ({"unknown": "500"}, "2023-03-03T20:40:51.000Z"),   # not in the catalogue
        ({"s1": "150", "s3": "160"}, "2023-03-03T20:41:01.000Z"),  # two signals in one record
        ({"s1": "150"}, None),                               # no time: ignored
    ])
    assert got[("press", "07:15:40")] == (151, True)
    assert got[("press", "20:40:40")] == (130, False)
    assert got[("press", "20:40:50")] == (90, False)
    assert got[("temp", "20:40:50")] == (None, False)
    assert got[("press", "20:41:00")] == (150, True) and got[("flow", "20:41:00")] == (160, True)
    assert not any(name == "unknown" for name, _ in got)


def test_triage_first_rule_wins(spark):
    arrival = t("2026-03-03 12:00:00")
    cases = [
        ('{\n"s1": "84",  // reading checked by hand\n"TimeStamp":"2026-03-03T11:59:00.000Z"\n}', "malformed"),
        ('{"s1": "84", "TimeSt', "malformed"),
        ("", "malformed"),
        (None, "malformed"),
        ('{"s1": "84"}', "incomplete"),
        ('{"s1": "84", "TimeStamp": null}', "incomplete"),
        ('{"s1": null, "TimeStamp": "2026-03-03T11:59:00.000Z"}', "incomplete"),
        ('{"s1": "abc", "TimeStamp": "2026-03-03T11:59:00.000Z"}', "inconsistent"),
        ('{"s1": "84", "TimeStamp": "03/03/2026 11:59"}', "inconsistent"),
        ('{"s1": "134.6", "TimeStamp": "2026-03-03T11:59:00.000Z"}', "valid"),
        ('{"s1": "84", "s2": null, "TimeStamp": "2026-03-03T11:00:00.000Z"}', "late"),
        ('{"s1": 84, "TimeStamp": "2026-03-03 11:50:00"}', "valid"),
        ('{"s1": "84", "TimeStamp": "2026-03-03T12:00:05.000Z"}', "valid"),
    ]
    recs = frame(spark, [record(v, i, arrival) for i, (v, _) in enumerate(cases)])
    got = {r.offset: r.status for r in S.triage(recs).collect()}
    assert [got[i] for i in range(len(cases))] == [c for _, c in cases]


def test_quarantine_and_readings_partition_records(spark):
    arrival = t("2026-03-03 12:00:00")
    values = ['{"s1": "84", "TimeStamp": "2026-03-03T11:59:00.000Z"}', "junk",
              '{"s1": "84", "TimeStamp": "2026-03-03T11:00:00.000Z"}', '{"s1": "x", "TimeStamp": "2026-03-03T11:59:00.000Z"}']
    recs = frame(spark, [record(v, i, arrival) for i, v in enumerate(values)])
    usable, quarantine = S.split_usable(recs)
    assert sorted(r.offset for r in usable.collect()) == [0, 2]
    assert sorted((r.offset, r.reason) for r in quarantine.collect()) == [(1, "malformed"), (3, "inconsistent")]


def test_enriched_message_json(spark):
    recs = frame(spark, [record('{"s1": "151", "TimeStamp": "2026-03-02T07:15:48.250Z"}', 0, t("2026-03-02 07:16:00"))])
    cat = spark.createDataFrame([("s1", "press", "Integer", None, "L1")], CATALOG)
    msg = S.enriched_messages(S.decode_with_raw_time(recs), cat).first()
    assert msg.key == "press"
    assert msg.value == '{"signalName":"press","value":151,"line":"L1","TimeStamp":"2026-03-02T07:15:48.250Z"}'
    assert F is not None


def test_history_load_reads_each_record_once(spark, scratch, monkeypatch):
    at, arrived = "2026-03-02T07:15:48.250Z", t("2026-03-02 07:15:49")
    payloads = [
        _payload({"s1": "151", "s2": "abc"}, at), _payload({"s1": "152"}, at),  # one measurement, sent twice
        _payload({"new": "7", "s2": "8"}, at), _payload({"s1": "1"}, None), _payload({"s1": "abc", "s2": None}, at),
        _payload({}, at), "not json", "", None, None]
    frame(spark, [record(p, i, arrived) for i, p in enumerate(payloads)]).write.parquet(f"{scratch}/sensor_messages.parquet")
    lookup = [("s1", "press", "Integer", "P1", "L1"), ("s1", "press", "Double", "P1", "L1"), ("s2", None, "Integer", None, "L2")]
    spark.createDataFrame(lookup, CATALOG).write.json(f"{scratch}/catalog")
    loads, drain = [], sensors.drain_with
    monkeypatch.setattr(sensors, "drain_with", lambda *args: loads.append(drain(*args)))

    history = sensors.load_sensor_history(spark, scratch, f"{scratch}/catalog", f"{scratch}/work")

    assert sum(p.numInputRows for p in loads[0].recentProgress) == len(payloads)
    found = history.select("signal_key", "signalName", "plant", "line", "reading").collect()
    assert sorted(map(tuple, found)) == [("s1", "press", "P1", "L1", 152), ("s2", None, None, "L2", 8)]
    rejected, unregistered = sensors.read_set_aside(spark, f"{scratch}/work")
    assert {(r.offset, r.raw_value) for r in rejected.collect()} == set(enumerate(payloads)) - set(enumerate(payloads[:3]))
    assert [(r.signal_key, r.reading) for r in unregistered.collect()] == [("new", 7)]


def test_hourly_levels_carry_readings_from_one_pass(spark, scratch):
    sent = [("a", "10", "05:50:00"), ("a", "10", "05:50:00"), ("a", "4", "05:50:00"),  # one measurement, sent again
            ("a", "20", "06:00:00"), ("a", "40", "06:30:00"), ("a", "0", "08:15:00"), ("b", "x", "06:00:00"), ("B", "-7.9", "06:59:59")]
    records = [record(_payload({key: value}, f"2026-03-02T{at}Z"), i, t("2026-03-02 09:00:00")) for i, (key, value, at) in enumerate(sent)]
    records += [record(_payload({"a": "9"}, "2026-03-04T00:00:00Z"), 20, t("2026-03-04 00:00:01")), record(None, 21, t("2026-03-04 00:00:01")),
                record(_payload({"a": "9"}, None), 22, t("2026-03-04 00:00:01"))]
    frame(spark, records).write.parquet(f"{scratch}/sensor_messages.parquet")

    levels = sensors.signal_hourly_levels(spark, scratch)

    # The records are not read again for the hours that a reading is carried into.
    assert not [path for path in levels.inputFiles() if "sensor_messages" in path]
    got = {(r.signal_key, r.hour_start.strftime("%d %H")): (r.mean_value, r.covered_seconds, r.readings) for r in levels.collect()}
    assert {hour: got.pop(("a", hour)) for hour in ("02 05", "02 06", "02 07", "02 08", "03 08", "04 00")} == {
        "02 05": (10, 600, 1), "02 06": (30, 3600, 2), "02 07": (40, 3600, 0), "02 08": (10, 3600, 1),
        "03 08": (0, 900, 0), "04 00": (9, 3600, 1)}
    assert got.pop(("B", "02 06")) == (-7, 1, 1)
    assert len(got) == 23 and set(got.values()) == {(0, 3600, 0)}  # the reading of 08:15 holds for 24 hours


def test_line_incidents_work_out_the_windows_once(spark, scratch):
    sent = [("s1", "150", "07:00:01"), ("s1", "150", "07:00:01"), ("s3", "160", "07:00:02"), ("s1", "140", "07:01:10"),
            ("s3", "140", "07:02:30"), ("s2", "131", "07:00:00"), ("s2", "130", "07:00:30"), ("s1", "abc", "07:01:30")]
    frame(spark, [record(_payload({key: value}, f"2026-03-02T{at}Z"), i, t("2026-03-02 09:00:00")) for i, (key, value, at) in enumerate(sent)]
          + [record(None, 20, t("2026-03-02 09:00:00")), record(_payload({"s1": "150"}, None), 21, t("2026-03-02 09:00:00"))]
          ).write.parquet(f"{scratch}/sensor_messages.parquet")
    spark.createDataFrame([("s1", "press", "Integer", "P1", "L1"), ("s2", None, "Integer", None, "L2"),
                           ("s3", "flow", "Integer", "P1", "L1")], CATALOG).write.parquet(f"{scratch}/signal_catalog.parquet")

    incidents = sensors.line_incidents(spark, scratch)

    got = {(r.plant, r.line, f"{r.incident_start:%H:%M:%S}", f"{r.incident_end:%H:%M:%S}", r.signals, r.alert_windows, r.first_signal)
           for r in incidents.collect()}
    assert got == {("P1", "L1", "07:00:00", "07:01:20", 2, 3, "flow"), ("P1", "L1", "07:02:30", "07:02:40", 1, 1, "flow"),
                   (None, "L2", "07:00:00", "07:00:10", 1, 1, None)}
    plan = incidents._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("- Exchange hashpartitioning(window#") == 1
