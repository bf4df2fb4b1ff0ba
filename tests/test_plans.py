"""Physical plans: lookups broadcast, scans pruned, no Python in hot paths."""

import io
import contextlib

from streamlens.jobs import sensors, topics, votes


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_alert_windows_broadcast_catalogue_and_stay_in_jvm(spark, sf001):
    plan = _plan(sensors.plant_line_alert_summary(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_sensor_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sensors.signal_hourly_stats(spark, sf001))
    schema_lines = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schema_lines and all("key:" not in line.replace("signal_key", "") for line in schema_lines)
    assert all("timestampType" not in line for line in schema_lines)


def test_payloads_are_parsed_once(spark, sf001):
    for job in (sensors.quarantine_reasons_hourly, sensors.signal_hourly_stats, sensors.triage_counts,
                sensors.plant_line_alert_summary):
        optimised = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert optimised.count("from_json") == 1, job.__name__


def test_aggregates_combine_before_shuffle(spark, sf001):
    plan = _plan(topics.duplicate_message_rate(spark, sf001))
    assert plan.count("HashAggregate") >= 2 and "partial" in plan.lower()


def test_name_normalising_is_the_only_python_step(spark, sf001):
    plan = _plan(votes.vote_daily_winner(spark, sf001))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_alert_stream_plan_broadcasts_catalogue_into_state(spark, sf001, scratch):
    from streamlens.plans import sensors as S
    from streamlens.sources.tables import read_table_stream
    from streamlens.streaming.runner import drain_to_parquet

    records = read_table_stream(spark, sf001, "sensor_messages")
    alerts = S.alert_windows(S.enrich_readings(S.decode_readings(records),
                                               spark.read.parquet(f"{sf001}/signal_catalog.parquet")),
                             watermark="10 seconds")
    query = drain_to_parquet(alerts, f"{scratch}/out", f"{scratch}/ck")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        query.explain()
    plan = buf.getvalue()
    assert "BroadcastHashJoin" in plan and "StateStoreSave" in plan and "EventTimeWatermark" in plan
    assert "EvalPython" not in plan


def test_lookup_above_the_bound_is_shuffled_not_broadcast(spark):
    from streamlens.operators.joins import enrich

    facts = spark.range(1000).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small = _plan(enrich(facts, lookup, "k", max_rows=100))
        large = _plan(enrich(facts, lookup, "k", max_rows=10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in small
    assert "BroadcastHashJoin" not in large
