"""Streaming-query monitoring from a log of listener events.

``progress_events`` rows hold one listener event each (started, progress or
terminated) with the event as JSON in ``body``. Progress events can be
logged twice; every report counts a (runId, batchId) pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.casting import ZONELESS_FRACTION, parse_time, utc_hour
from streamlens.functions.json import parse_object
from streamlens.jobs.common import table
from streamlens.operators.reshape import with_computed

EVENT_SCHEMA = """
    id STRING, runId STRING, name STRING, timestamp STRING, batchId BIGINT,
    numInputRows BIGINT, inputRowsPerSecond DOUBLE, processedRowsPerSecond DOUBLE,
    durationMs STRUCT<addBatch: BIGINT, triggerExecution: BIGINT>,
    stateOperators ARRAY<STRUCT<operatorName: STRING, numRowsTotal: BIGINT, numRowsUpdated: BIGINT,
                                memoryUsedBytes: BIGINT, numRowsDroppedByWatermark: BIGINT>>,
    exception STRING
"""


def events(log: DataFrame) -> DataFrame:
    """Listener events with the JSON body parsed."""
    return with_computed(log, "e", parse_object("body", EVENT_SCHEMA)).select("logged_at", "kind", "e.*")


def batches(log: DataFrame) -> DataFrame:
    """One row per (runId, batchId) progress event, with state totals."""
    p = events(log).where((F.col("kind") == "progress") & F.col("batchId").isNotNull())
    p = p.dropDuplicates(["runId", "batchId"])
    return p.select(
        "id", "runId", "name", "batchId", "numInputRows",
        F.col("durationMs.triggerExecution").alias("trigger_ms"),
        parse_time(F.col("timestamp"), zoneless=ZONELESS_FRACTION, zoned=True).alias("event_ts"),
        F.array_max(F.transform("stateOperators", lambda s: s["numRowsTotal"])).alias("state_rows"),
        F.aggregate(F.transform("stateOperators", lambda s: F.coalesce(s["numRowsDroppedByWatermark"], F.lit(0))),
                    F.lit(0).cast("long"), lambda acc, x: acc + x).alias("dropped"),
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "progress_events")


def _runs(log: DataFrame) -> DataFrame:
    """Per run: query id, name and how it ended (from any of its events)."""
    ev = events(log).where(F.col("runId").isNotNull())
    terminated = F.col("kind") == "terminated"
    return ev.groupBy("runId").agg(
        F.max("id").alias("query_id"),
        F.max("name").alias("name"),
        F.max(terminated).alias("ended"),
        F.max(F.when(terminated, F.col("exception"))).alias("error"),
    )


def progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: batches, input rows, dropped rows, largest state, end state."""
    log = _log(spark, data_dir)
    per_run = batches(log).groupBy("runId").agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("numInputRows").alias("input_rows"),
        F.sum("dropped").alias("dropped_rows"),
        F.max("state_rows").alias("max_state_rows"))
    runs = _runs(log).join(per_run, "runId", "left")
    return runs.select(
        F.col("runId").alias("run_id"), "query_id", "name",
        F.coalesce("batches", F.lit(0)).cast("long").alias("batches"),
        F.coalesce("input_rows", F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce("dropped_rows", F.lit(0)).cast("long").alias("dropped_rows"),
        "max_state_rows", F.coalesce("ended", F.lit(False)).alias("ended"), "error")


def progress_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query name and UTC hour of the event time: batches, rows, largest state."""
    b = batches(_log(spark, data_dir)).where(F.col("event_ts").isNotNull())
    return b.groupBy("name", utc_hour("event_ts").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.sum("numInputRows").alias("input_rows"),
        F.max("state_rows").alias("max_state_rows"))


def progress_batch_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of trigger time per query name."""
    b = batches(_log(spark, data_dir))
    q = F.percentile_approx(F.col("trigger_ms").cast("double"), [0.5, 0.95], 10000)
    out = b.groupBy("name").agg(F.count(F.lit(1)).alias("batches"), q.alias("_q"))
    return out.select("name", "batches", F.col("_q")[0].cast("double").alias("p50_ms"),
                      F.col("_q")[1].cast("double").alias("p95_ms"))


def progress_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that failed, or that never reported an end."""
    log = _log(spark, data_dir)
    last = batches(log).groupBy("runId").agg(F.max("batchId").alias("last_batch"))
    runs = _runs(log).join(last, "runId", "left")
    outcome = (F.when(~F.coalesce("ended", F.lit(False)), F.lit("unfinished"))
               .when(F.col("error").isNotNull(), F.lit("failed")))
    return runs.select(F.col("runId").alias("run_id"), "query_id", outcome.alias("outcome"),
                       "last_batch", F.col("error").alias("exception")).where(F.col("outcome").isNotNull())
