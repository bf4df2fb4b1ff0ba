"""Health reports over landed topic records (sensor and company topics):
duplicates left by retries, offset completeness, hourly volume, key skew and
the fields that payloads carry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.casting import utc_hour
from streamlens.functions.json import as_text, field_types
from streamlens.jobs.common import table
from streamlens.operators.reshape import with_computed

ENVELOPE = ["topic", "partition", "offset", "timestamp", "key", "value"]


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return (table(spark, data_dir, "sensor_messages").select(*ENVELOPE)
            .unionByName(table(spark, data_dir, "company_messages").select(*ENVELOPE)))


def duplicate_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, distinct (key, value) payloads and their surplus per topic.

    Payloads are first counted per (topic, key, value), so a payload repeated
    many times is combined map-side before anything moves.
    """
    rec = table(spark, data_dir, "sensor_messages")
    per_payload = rec.groupBy("topic", "key", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_payload.groupBy("topic").agg(F.sum("n").alias("records"),
                                          F.count(F.lit(1)).alias("distinct_payloads"))
    return out.select("topic", "records", "distinct_payloads",
                      (F.col("records") - F.col("distinct_payloads")).alias("duplicates"))


def partition_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset range, distinct offsets and missing offsets per topic partition."""
    offsets = _all_records(spark, data_dir).select("topic", "partition", "offset").distinct()
    out = offsets.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"))
    return out.withColumn("missing_offsets",
                          F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))


def topic_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, payload bytes and empty payloads per topic and UTC arrival hour."""
    rec = _all_records(spark, data_dir)
    size = F.coalesce(F.length("value"), F.lit(0))
    return rec.groupBy("topic", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(size).cast("long").alias("payload_bytes"),
        F.count(F.when(size == 0, 1)).alias("null_values"))


def hot_key_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The message keys with the most records and their share (a top-k report)."""
    rec = table(spark, data_dir, "sensor_messages")
    counts = rec.groupBy(F.col("key").cast("string").alias("key")).agg(F.count(F.lit(1)).alias("records"))
    # The total comes from the per-key counts, so the records are scanned once.
    total = counts.agg(F.sum("records")).scalar()
    order = [F.desc("records"), F.asc_nulls_last("key")]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "key", "records", (F.col("records") / total).alias("share"))


def payload_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every JSON field of company records, follower lines and hire lines, by type.

    Parsing schemas can so rest on all data, not on a sample. ``records``
    counts the payloads whose field has the type, ``payloads`` all valid
    payloads of the source and topic; lines have no topic.
    """
    records = table(spark, data_dir, "company_messages").select(
        F.lit("company_messages").alias("source"), "topic", F.col("timestamp").alias("seen"), as_text("value").alias("value"))
    for name in ("follower_lines", "hire_lines"):
        records = records.unionByName(table(spark, data_dir, name).select(
            F.lit(name).alias("source"), F.lit(None).cast("string").alias("topic"), F.col("arrival_ts").alias("seen"), "value"))
    fields = with_computed(records.where(F.is_valid_utf8("value")), "fields", field_types("value")).where("fields IS NOT NULL")
    # A row without a field stands for the payload itself.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    counts = fields.select("source", "topic", "seen", F.inline(F.concat("fields", whole))).groupBy(
        "source", "topic", "field", "json_type").agg(
        F.count("*").alias("records"), F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
    totals = counts.where("field IS NULL").select(
        F.col("source").alias("_source"), F.col("topic").alias("_topic"), F.col("records").alias("payloads"))
    return counts.where("field IS NOT NULL").join(
        totals, (F.col("source") == F.col("_source")) & F.col("topic").eqNullSafe(F.col("_topic"))).select(
        "source", "topic", "field", "json_type", "records", "payloads", "first_seen", "last_seen")
