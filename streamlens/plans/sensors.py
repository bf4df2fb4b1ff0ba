"""Sensor topic records: decoding, alerting and record triage.

A sensor record's value is a JSON object whose field names are signal keys
(plus ``TimeStamp``, the event time), so the signals are discovered from the
data as a map and exploded to one row per reading. The same transforms run
on a batch DataFrame and on a stream; the streaming jobs in
`streamlens.jobs.sensors` add the sink, checkpoint and watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.casting import (
    ZONELESS_FRACTION,
    parse_time,
    to_int_truncated,
)
from streamlens.functions.json import as_text, object_fields
from streamlens.operators.joins import enrich
from streamlens.operators.reshape import with_computed
from streamlens.operators.windows import windowed

TIME_FIELD = "TimeStamp"
ALERT_THRESHOLD = 130
ALERT_WINDOW = "10 seconds"
ALERT_DELAY = "10 seconds"
LATE_AFTER = "10 minutes"

READING_COLUMNS = ["topic", "partition", "offset", "arrival_time", "signal_key",
                   "raw_reading", "reading", "event_time"]
CATALOG_COLUMNS = ["signalKey", "signalName", "dataType", "plant", "line"]


def event_time(text: Column) -> Column:
    """ISO-8601 with a zone, or zoneless ``yyyy-MM-dd HH:mm:ss[.fff]`` as UTC."""
    return parse_time(text, zoneless=ZONELESS_FRACTION, zoned=True)


def signal_fields(fields: Column) -> Column:
    """The map entries that are signals: every field except the event time."""
    return F.map_filter(fields, lambda k, v: k != F.lit(TIME_FIELD))


def decode_readings(records: DataFrame, keep_unusable: bool = False) -> DataFrame:
    """One row per record and signal field of every decodable payload.

    signal_key is the field name as written; raw_reading its JSON text;
    reading that text as an integer (decimals truncated, anything else
    NULL); event_time the parsed ``TimeStamp``; arrival_time the record's
    broker timestamp. Undecodable payloads give no rows.

    With ``keep_unusable`` one parse serves both `measurements` and
    `without_reading`: a record that gives no reading with a value and a time
    has one row, without a signal_key and with its text as raw_value. The rows
    then have no raw_reading.
    """
    parsed = with_computed(
        records.select("topic", "partition", "offset", F.col("timestamp").alias("arrival_time"), "value"),
        "_f", object_fields(as_text("value")))
    if keep_unusable:
        numbers = F.transform_values(signal_fields(F.col("_f")), lambda _, text: to_int_truncated(text))
        typed = with_computed(with_computed(parsed, "event_time", event_time(F.col("_f")[TIME_FIELD])), "_numbers", numbers)
        usable = F.col("event_time").isNotNull() & F.exists(F.map_values("_numbers"), lambda number: number.isNotNull())
        rows = typed.select("*", F.explode_outer(F.when(usable, F.col("_numbers"))).alias("signal_key", "reading"))
        return rows.select("topic", "partition", "offset", "arrival_time", "signal_key", "reading", "event_time",
                           F.when(F.col("signal_key").isNull(), as_text("value")).alias("raw_value"))
    return parsed.select(
        "topic", "partition", "offset", "arrival_time",
        F.explode(signal_fields(F.col("_f"))).alias("signal_key", "raw_reading"),
        event_time(F.col("_f")[TIME_FIELD]).alias("event_time"),
    ).select(*READING_COLUMNS[:6], to_int_truncated("raw_reading").alias("reading"), "event_time")


def record_times(records: DataFrame, name: str = "event_time") -> DataFrame:
    """The records with the event time of their payload, NULL without a valid one."""
    return with_computed(records, name, event_time(object_fields(as_text("value"))[TIME_FIELD]))


def without_reading(readings: DataFrame) -> DataFrame:
    """Records that give no reading with a value and a time, and their text.

    Takes the rows of `decode_readings` with ``keep_unusable``.
    """
    return readings.where(F.col("signal_key").isNull()).select("topic", "partition", "offset", "raw_value")


def measurements(readings: DataFrame) -> DataFrame:
    """One row per signal and event time: the greatest reading and the first arrival."""
    return usable_readings(readings).groupBy("signal_key", "event_time").agg(
        F.max("reading").alias("reading"), F.min("arrival_time").alias("first_arrival"))


def usable_readings(readings: DataFrame) -> DataFrame:
    """Readings with both a value and an event time."""
    return readings.where(F.col("reading").isNotNull() & F.col("event_time").isNotNull())


def catalog(lookup: DataFrame) -> DataFrame:
    return lookup.select(*CATALOG_COLUMNS)


def enrich_readings(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Readings with catalogue fields; unknown keys drop, double keys join twice."""
    cat = catalog(lookup)
    joined = enrich(readings, cat, readings["signal_key"] == cat["signalKey"])
    return joined.drop("signalKey")


def alert_windows(enriched: DataFrame, size: str = ALERT_WINDOW, slide: str | None = None,
                  threshold: int = ALERT_THRESHOLD, watermark: str | None = None) -> DataFrame:
    """Minimum reading per window, signal name, plant and line, with its flag.

    A window alerts when its minimum exceeds the threshold, that is when
    every valid reading in it does; a window with no valid reading never
    alerts. ``watermark`` makes the result final-only on a stream.
    """
    win = windowed(
        enriched, "event_time", size,
        [F.min("reading").alias("min_value")],
        keys=["signalName", "plant", "line"], slide=slide, watermark=watermark,
    )
    return win.withColumn("is_alert", F.coalesce(F.col("min_value") > threshold, F.lit(False)))


# ---------------------------------------------------------------- triage

STATUSES = ("malformed", "incomplete", "inconsistent", "late", "valid")


def status_of(fields: Column, arrival: Column, late_after: str = LATE_AFTER) -> Column:
    """Class of one record from its parsed payload map; the first rule wins.

    malformed: NULL, empty or not a JSON object. incomplete: no event time,
    or no signal with a value. inconsistent: the time does not parse or a
    signal value is not a number. late: event time more than ``late_after``
    before arrival. valid: the rest.
    """
    signals = signal_fields(fields)
    raw_time = fields[TIME_FIELD]
    parsed_time = event_time(raw_time)
    has_value = F.exists(F.map_values(signals), lambda v: v.isNotNull())
    bad_value = F.exists(F.map_values(signals), lambda v: v.isNotNull() & to_int_truncated(v).isNull())
    return (
        F.when(fields.isNull(), F.lit("malformed"))
        .when(raw_time.isNull() | ~has_value, F.lit("incomplete"))
        .when(parsed_time.isNull() | bad_value, F.lit("inconsistent"))
        .when(parsed_time < arrival - F.expr(f"INTERVAL {late_after}"), F.lit("late"))
        .otherwise(F.lit("valid"))
    )


def classify(records: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Records with their triage class in ``_status``; each payload parsed once."""
    parsed = with_computed(records, "_f", object_fields(as_text("value")))
    status = status_of(F.col("_f"), F.col("timestamp"), late_after)
    return with_computed(parsed, "_status", status).drop("_f")


def triage(records: DataFrame, late_after: str = LATE_AFTER) -> DataFrame:
    """Every record with its class."""
    return classify(records.select("topic", "partition", "offset", "timestamp", "value"), late_after).select(
        "topic", "partition", "offset", F.col("_status").alias("status"))


def triage_counts(records: DataFrame) -> DataFrame:
    """Records per class; the counts add up to the input rows."""
    return triage(records).groupBy("status").agg(F.count(F.lit(1)).alias("records"))


def split_usable(records: DataFrame, late_after: str = LATE_AFTER) -> tuple[DataFrame, DataFrame]:
    """(readings of valid and late records, quarantined records with reason)."""
    return split_classified(classify(records, late_after))


def split_classified(classed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records that carry ``_status`` into readings and quarantine."""
    usable = decode_readings(classed.where(F.col("_status").isin("valid", "late")))
    quarantine = classed.where(~F.col("_status").isin("valid", "late")).select(
        "topic", "partition", "offset",
        F.col("_status").alias("reason"),
        as_text("value").alias("raw_value"),
    )
    return usable, quarantine


# ---------------------------------------------------------------- enrichment

def enriched_messages(readings: DataFrame, lookup: DataFrame) -> DataFrame:
    """Messages keyed by signal name whose value is the reading row as JSON.

    The JSON holds signalName, value (the integer reading), plant, line and
    TimeStamp (the raw text of the record's time), in that order, with NULL
    fields left out.
    """
    joined = enrich_readings(readings, lookup)
    return joined.select(
        F.col("signalName").alias("key"),
        F.to_json(
            F.struct(
                F.col("signalName"),
                F.col("reading").alias("value"),
                F.col("plant"),
                F.col("line"),
                F.col("raw_time").alias(TIME_FIELD),
            ),
            {"ignoreNullFields": "true"},
        ).alias("value"),
    )


def decode_with_raw_time(records: DataFrame) -> DataFrame:
    """`decode_readings` plus the raw ``TimeStamp`` text, for republishing."""
    parsed = with_computed(records.select("value"), "_f", object_fields(as_text("value")))
    return parsed.select(
        F.explode(signal_fields(F.col("_f"))).alias("signal_key", "raw_reading"),
        F.col("_f")[TIME_FIELD].alias("raw_time"),
    ).select("signal_key", to_int_truncated("raw_reading").alias("reading"), "raw_time")
