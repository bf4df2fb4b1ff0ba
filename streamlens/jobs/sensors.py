"""Sensor jobs over ``sensor_messages`` (topic records) and ``signal_catalog``.

Streaming jobs (alerts, alert log, enrichment, landing, quarantine, latest
reading) read the records table as a stream, keep their progress in a
checkpoint under the shared root and return what their sink holds once the
input is used up. Reports over the whole history run as batch jobs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.casting import epoch_seconds, utc_date, utc_hour
from streamlens.functions.json import as_text, object_fields
from streamlens.jobs.common import cached, emit_messages, materialize, read_sink, stream, table, time_slices, workspace
from streamlens.operators.joins import enrich
from streamlens.operators.ordered import (
    keyed_ewma,
    keyed_fill_forward,
    keyed_lag,
    keyed_neighbors,
    keyed_row_number,
    time_bucket,
)
from streamlens.operators.reshape import with_processing_time
from streamlens.operators.windows import sliding_from_panes, windowed
from streamlens.plans import sensors as S
from streamlens.sources.replay import replay_by_time
from streamlens.sources.tables import load_lookup
from streamlens.streaming import merge, sinks
from streamlens.streaming.runner import default_state_partitions, drain_to_parquet, drain_with

log = logging.getLogger("streamlens.alerts")

QUARANTINE_SCHEMA = "topic STRING, partition INT, offset BIGINT, reason STRING, raw_value STRING"
ALERT_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, signalName STRING, plant STRING, line STRING, "
                "min_value INT, is_alert BOOLEAN")
ALERT_COLUMNS = [part.split()[0] for part in ALERT_SCHEMA.split(", ")]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sensor_messages")


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "signal_catalog", spread=False)


def _all_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 10-second alert window that holds a row, none withheld."""
    readings = S.decode_readings(_records(spark, data_dir))
    return S.alert_windows(S.enrich_readings(readings, _catalog(spark, data_dir)))


# ---------------------------------------------------------------- decoding

def sensor_reading_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per record and signal, keys discovered from the payload."""
    return S.decode_readings(_records(spark, data_dir))


def signal_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every signal key seen in payloads, its record count, and catalogue status."""
    fields = object_fields(as_text("value"))
    # A field name written twice in one payload still counts that record once.
    keys = (_records(spark, data_dir)
            .select(F.explode(F.array_distinct(F.map_keys(S.signal_fields(fields)))).alias("signal_key")))
    counts = keys.groupBy("signal_key").agg(F.count(F.lit(1)).alias("records"))
    known = _catalog(spark, data_dir).select(F.col("signalKey").alias("signal_key")).distinct()
    flagged = counts.join(known.withColumn("in_catalog", F.lit(True)), "signal_key", "left")
    return flagged.select("signal_key", "records", F.coalesce("in_catalog", F.lit(False)).alias("in_catalog"))


# ---------------------------------------------------------------- alerts (streaming)

def _drain_alerts(spark: SparkSession, data_dir: str, ws: str, slices: int | None, run) -> None:
    """Give ``run`` the stream of final alert windows, in ``slices`` micro-batches cut by event time.

    One slice is the backlog as it lies. More keep each micro-batch, and what has
    to be repeated after a failure, small; no reading becomes late by it.
    """
    slices = slices or time_slices(spark, 1)
    with cached(_catalog(spark, data_dir)) as catalog:

        def alerts(records: DataFrame):
            enriched = S.enrich_readings(S.decode_readings(records), catalog)
            return run(S.alert_windows(enriched, watermark=S.ALERT_DELAY))

        if slices == 1:
            alerts(stream(spark, data_dir, "sensor_messages"))
        else:
            replay_by_time(S.record_times(_records(spark, data_dir)), "event_time", f"{ws}/backlog", slices,
                           lambda records: alerts(records.drop("event_time")))


def sensor_alerts(spark: SparkSession, data_dir: str, work: str | None = None, slices: int | None = None) -> DataFrame:
    """Final 10-second alert windows, emitted in append mode under a 10 s watermark."""
    ws = workspace(spark, "sensor_alerts", work)
    _drain_alerts(spark, data_dir, ws, slices, lambda alerts: drain_to_parquet(
        alerts, f"{ws}/alerts", f"{ws}/checkpoint", "append", state_partitions=default_state_partitions(spark)))
    return read_sink(spark, f"{ws}/alerts", ALERT_SCHEMA)


NOTICE_SCHEMA = "batch_id BIGINT, alerting_windows BIGINT"


def _alert_log_handler(path: str, notices: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        alerting = batch.where("is_alert").drop("is_alert").persist()
        try:
            sinks.write_batch(alerting.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id, path)
            count = alerting.count()
            if count:
                # One notice per batch holding an alert: logged, and kept as a
                # row under the batch id so a retried batch does not repeat it.
                log.warning("batch %d: %d alerting windows", batch_id, count)
                notice = batch.sparkSession.createDataFrame([(batch_id, count)], NOTICE_SCHEMA)
                sinks.write_batch(notice, batch_id, notices)
        finally:
            alerting.unpersist()
    return handle


def read_alert_notices(spark: SparkSession, work: str) -> DataFrame:
    """Notices raised by a `sensor_alert_log` run in workspace ``work``."""
    return spark.read.schema(NOTICE_SCHEMA).option("basePath", f"{work}/notices").parquet(f"{work}/notices")


def sensor_alert_log(spark: SparkSession, data_dir: str, work: str | None = None, slices: int | None = None) -> DataFrame:
    """Alerting windows tagged with the micro-batch that emitted them.

    Each batch replaces its own part of the log, so a retried batch adds
    nothing twice; a batch holding alerts raises one log notice.
    """
    ws = workspace(spark, "sensor_alert_log", work)
    _drain_alerts(spark, data_dir, ws, slices, lambda alerts: drain_with(
        alerts, _alert_log_handler(f"{ws}/log", f"{ws}/notices"), f"{ws}/checkpoint", "append",
        state_partitions=default_state_partitions(spark)))
    schema = ALERT_SCHEMA.replace("is_alert BOOLEAN", "batch_id BIGINT")
    rows = spark.read.schema(schema).option("basePath", f"{ws}/log").parquet(f"{ws}/log")
    return rows.select("batch_id", *[c for c in ALERT_COLUMNS if c != "is_alert"])


# ---------------------------------------------------------------- windows reports

def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of back-to-back alerting windows per signal name, plant and line.

    Gaps and islands: along a run of adjacent 10-second windows, the window
    number minus the window's rank among the group's alerting windows is
    constant, so runs are groups of that difference. The rank is computed
    per (group, day) bucket plus the counts of earlier days, so a busy
    group is never ordered by a single task.
    """
    group = ["signalName", "plant", "line"]
    keys = [f"_{g}" for g in group]
    alerting = _all_windows(spark, data_dir).where("is_alert").select(
        *group, *[F.coalesce(F.col(g), F.lit("\u0000")).alias(f"_{g}") for g in group],
        "window_start", "window_end", "min_value")
    ranked = keyed_row_number(alerting, keys, [F.col("window_start")], time_bucket("window_start", 86400), "_rank")
    runs = ranked.withColumn("_run", F.floor(F.unix_seconds("window_start") / 10) - F.col("_rank"))
    return runs.groupBy(*keys, "_run").agg(
        *[F.first(g).alias(g) for g in group],
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.min("min_value").alias("min_value"),
    ).select(*group, "episode_start", "episode_end", "windows", "min_value")


def plant_line_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and alerting windows per plant, line and UTC day."""
    w = _all_windows(spark, data_dir)
    return w.groupBy("plant", "line", utc_date("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.count(F.when(F.col("is_alert"), 1)).alias("alert_windows"),
    )


def line_incidents(spark: SparkSession, data_dir: str, quiet_seconds: int = 60) -> DataFrame:
    """Alerts of all signals of a production line, joined to incidents.

    An incident lasts while the next alerting window starts within
    ``quiet_seconds`` of the end of the last one. It is named after the signal
    that alerts in its first window; of several, the one furthest above.
    """
    group, keys = ["plant", "line"], ["_plant", "_line"]
    # The join below needs a start. Asked for here, both of its sides share one computation of the windows.
    alerting = _all_windows(spark, data_dir).where("is_alert AND window_start IS NOT NULL").withColumns(
        {f"_{g}": F.coalesce(F.col(g), F.lit("\u0000")) for g in group})
    starts = alerting.select(*keys, "window_start").distinct()
    start, day = F.col("window_start"), time_bucket("window_start", 86400)
    # A window opens an incident if the last one is too far back; the others belong to the latest opening.
    before = keyed_lag(starts, keys, [start], ["window_start"], day)
    quiet = start - F.make_dt_interval(secs=F.lit(10 + quiet_seconds)) > F.col("prev_window_start")
    opening = F.when(F.coalesce(quiet, F.lit(True)), start)
    placed = keyed_fill_forward(before.select(*keys, "window_start", opening.alias("_opening")), keys, [start], "_opening",
                                day, "incident_start").drop("_opening")
    first = F.when(start == F.col("incident_start"), F.struct(
        (-F.col("min_value")).alias("low"), F.col("signalName").isNull().alias("unnamed"), "signalName"))
    return alerting.join(placed, [*keys, "window_start"]).groupBy(*keys, "incident_start").agg(
        *[F.first(g).alias(g) for g in group], F.max("window_end").alias("incident_end"),
        F.size(F.collect_set(F.struct("signalName"))).cast("long").alias("signals"), F.count(F.lit(1)).alias("alert_windows"),
        F.min(first)["signalName"].alias("first_signal"),
    ).select(*group, "incident_start", "incident_end", "signals", "alert_windows", "first_signal")


def alert_threshold_proposals(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """For each signal, the lowest threshold that at most ``percent`` % of its windows exceed.

    Windows are first counted by value, so that the exact rank needs one row per
    signal and value.
    """
    group = ["signalName", "plant", "line"]
    values = _all_windows(spark, data_dir).where(F.col("min_value").isNotNull()).groupBy(*group, "min_value").agg(
        F.count(F.lit(1)).alias("n"))
    above = Window.partitionBy(*group).orderBy(F.desc("min_value")).rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0))).withColumn(
        "windows", F.sum("n").over(Window.partitionBy(*group)))
    fits = 100 * F.col("above") <= percent * F.col("windows")
    return ranked.groupBy(*group).agg(
        F.first("windows").alias("windows"),
        F.coalesce(F.sum(F.when(F.col("min_value") > S.ALERT_THRESHOLD, F.col("n"))), F.lit(0)).alias("current_alerts"),
        F.min(F.when(fits, F.struct("min_value", "above"))).alias("best"),
    ).select(*group, "windows", "current_alerts", F.col("best.min_value").alias("proposed_threshold"),
             F.col("best.above").alias("proposed_alerts"))


def late_alert_revisions(spark: SparkSession, data_dir: str, delay: str = S.ALERT_DELAY) -> DataFrame:
    """Windows whose verdict changes once readings behind the watermark are counted.

    A reading is on time if it arrives within ``delay`` of its window's end. Both
    minima come from one aggregate over the readings.
    """
    readings = S.enrich_readings(S.decode_readings(_records(spark, data_dir)), _catalog(spark, data_dir))
    closes = F.window("event_time", S.ALERT_WINDOW)["end"] + F.expr(f"INTERVAL {delay}")
    windows = windowed(readings, "event_time", S.ALERT_WINDOW, [
        F.min(F.when(F.col("arrival_time") <= closes, F.col("reading"))).alias("on_time_min"),
        F.min("reading").alias("final_min")], keys=["signalName", "plant", "line"])
    alerts = lambda name: F.coalesce(F.col(name) > S.ALERT_THRESHOLD, F.lit(False))
    outcome = F.when(alerts("final_min") & ~alerts("on_time_min"), F.lit("missed")).when(
        alerts("on_time_min") & ~alerts("final_min"), F.lit("false_alarm"))
    return windows.withColumn("outcome", outcome).where(F.col("outcome").isNotNull())


def plant_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day: registered, reporting and silent signals, readings and alerting windows.

    Every plant of the catalogue has a row for every day on which any plant
    reported. Readings are parsed once, into one stored row per signal and alert
    window, from which all the counts follow.
    """
    window_start = F.window("event_time", S.ALERT_WINDOW)["start"]
    cells = materialize(S.decode_readings(_records(spark, data_dir)).where(F.col("event_time").isNotNull()).groupBy(
        "signal_key", window_start.alias("window_start")).agg(
        F.count("reading").alias("usable"), F.count_if(F.col("reading").isNull()).alias("unusable"),
        F.min("reading").alias("min_value")), "plant_daily_health")
    catalog = _catalog(spark, data_dir).withColumnRenamed("signalKey", "signal_key")
    placed = catalog.select("signal_key", "plant").distinct()
    days = cells.groupBy("signal_key", utc_date("window_start").alias("day")).agg(
        F.sum("usable").alias("usable"), F.sum("unusable").alias("unusable"))
    reported = enrich(days, placed, "signal_key")
    alerting = enrich(cells, catalog.drop("dataType").distinct(), "signal_key").groupBy(
        "window_start", "signalName", "plant", "line").agg(F.min("min_value").alias("min_value")).where(
        F.col("min_value") > S.ALERT_THRESHOLD)
    # One list of days, so that plants and days are never joined.
    all_days = reported.agg(F.collect_set("day")).scalar()
    grid = placed.groupBy("plant").agg(F.count(F.lit(1)).alias("registered")).select(
        "plant", "registered", F.explode(all_days).alias("day"))
    parts = [grid, reported.select("plant", "day", "usable", "unusable", (F.col("usable") > 0).cast("long").alias("reporting")),
             alerting.select("plant", utc_date("window_start").alias("day"), F.lit(1).cast("long").alias("alert_windows"))]
    counts = ["registered", "reporting", "usable", "unusable", "alert_windows"]
    total = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("plant", "day").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])
    return total.select("plant", "day", "registered", "reporting", (F.col("registered") - F.col("reporting")).alias("silent"),
                        "usable", "unusable", "alert_windows")


def top_alerting_signals(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The signal names with the most alerting windows (a top-k report)."""
    w = _all_windows(spark, data_dir).where(F.col("is_alert") & F.col("signalName").isNotNull())
    counts = w.groupBy("signalName").agg(F.count(F.lit(1)).alias("alert_windows"))
    best = counts.orderBy(F.desc("alert_windows"), F.asc("signalName")).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("alert_windows"), F.asc("signalName"))).cast("int"))
    return ranked.select("rank", "signalName", "alert_windows")


def sliding_signal_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, max and count of readings over 30 s windows starting every 10 s."""
    readings = S.decode_readings(_records(spark, data_dir))
    enriched = S.enrich_readings(readings, _catalog(spark, data_dir))
    return sliding_from_panes(enriched, "event_time", 30, 10, {
        "min_value": (F.min("reading"), F.min), "max_value": (F.max("reading"), F.max),
        "readings": (F.count("reading"), F.sum)}, keys=["signalName", "plant", "line"])


# ---------------------------------------------------------------- reading statistics

def signal_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal key and UTC hour: readings, NULL readings, min, max, mean."""
    r = S.decode_readings(_records(spark, data_dir)).where(F.col("event_time").isNotNull())
    return r.groupBy("signal_key", utc_hour("event_time").alias("hour_start")).agg(
        F.count("reading").alias("readings"),
        F.count(F.when(F.col("reading").isNull(), 1)).alias("null_readings"),
        F.min("reading").alias("min_value"),
        F.max("reading").alias("max_value"),
        F.avg("reading").alias("mean_value"),
    )


def signal_hourly_levels(spark: SparkSession, data_dir: str, hold_hours: int = 24) -> DataFrame:
    """Time-weighted mean level of every signal per UTC hour.

    Plain means of irregular readings favour busy moments. Here a reading
    holds until the signal's next one, but for ``hold_hours`` at most; the last
    one holds until its hour ends. Hours that only a held reading reaches have
    a row too. Sums are whole numbers, so the order of rows changes nothing.

    Readings are first summed up within their hour. Only the last one of an hour
    reaches into later hours, so these follow from one stored row per signal
    and hour.
    """
    hour = 3_600_000_000
    readings = S.measurements(S.decode_readings(_records(spark, data_dir))).select(
        "signal_key", "reading", F.unix_micros("event_time").alias("start"), time_bucket("event_time").alias("hour"))
    following = F.lead("start").over(Window.partitionBy("signal_key", "hour").orderBy("start"))
    hours = readings.withColumn("share", F.coalesce(following - F.col("start"), F.lit(0))).groupBy("signal_key", "hour").agg(
        F.sum(F.col("reading") * F.col("share")).alias("level"), F.sum("share").alias("covered"),
        F.count(F.lit(1)).alias("readings"), F.min("start").alias("start"), F.max("start").alias("last_start"),
        F.max_by("reading", "start").alias("last_reading"))
    held = keyed_neighbors(materialize(hours, "signal_hourly_levels"), ["signal_key"], [F.col("hour")], ["start"],
                           F.floor(F.col("hour") / 24), previous=False, following=True)
    end = F.when(F.col("next_start").isNull(), (F.col("hour") + 1) * hour).otherwise(
        F.least("next_start", F.col("last_start") + hold_hours * hour))
    parts = held.withColumn("end", end).withColumn(
        "reached", F.explode(F.sequence("hour", F.floor((F.col("end") - 1) / hour))))
    share = F.least("end", (F.col("reached") + 1) * hour) - F.greatest("last_start", F.col("reached") * hour)
    own = lambda name: F.when(F.col("reached") == F.col("hour"), F.col(name)).otherwise(0)
    return parts.withColumn("share", share).groupBy("signal_key", "reached").agg(
        F.sum(F.col("last_reading") * F.col("share") + own("level")).alias("level"),
        F.sum(F.col("share") + own("covered")).alias("covered"), F.sum(own("readings")).alias("readings")).select(
        "signal_key", F.timestamp_seconds(F.col("reached") * 3600).alias("hour_start"),
        (F.col("level") / F.col("covered")).alias("mean_value"), (F.col("covered") / 1e6).alias("covered_seconds"),
        "readings")


def arrival_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p95/p99 of arrival lag (seconds) per signal key."""
    r = S.decode_readings(_records(spark, data_dir)).where(F.col("event_time").isNotNull())
    lag = epoch_seconds("arrival_time") - epoch_seconds("event_time")
    q = F.percentile_approx(lag, [0.5, 0.95, 0.99], 10000)
    out = r.groupBy("signal_key").agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
    return out.select("signal_key", "records", F.col("_q")[0].alias("p50_s"),
                      F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s"))


def reading_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of readings per signal."""
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    q = F.percentile_approx(F.col("reading").cast("double"), [0.5, 0.9], 10000)
    out = r.groupBy("signal_key", utc_date("event_time").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return out.select("signal_key", "day", "readings",
                      F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p90"))


def distinct_signals_per_plant_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting signals per plant and UTC hour (HLL++)."""
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    e = S.enrich_readings(r, _catalog(spark, data_dir))
    return e.groupBy("plant", utc_hour("event_time").alias("hour_start")).agg(
        F.approx_count_distinct("signal_key", 0.01).alias("distinct_signals"))


def signal_latest_reading(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Current-state table: the newest reading per signal, merged per micro-batch."""
    ws = workspace(spark, "signal_latest_reading", work)
    readings = S.usable_readings(S.decode_readings(stream(spark, data_dir, "sensor_messages")))
    latest = readings.select("signal_key", "reading", "event_time")
    handler = merge.merger(f"{ws}/table", ["signal_key"], ["event_time", "reading"])
    drain_with(latest, handler, f"{ws}/checkpoint")
    return merge.read_current(spark, f"{ws}/table").select("signal_key", "reading", "event_time")


def signal_silence_gaps(spark: SparkSession, data_dir: str, min_gap_seconds: int = 600) -> DataFrame:
    """Stretches longer than ``min_gap_seconds`` with no usable reading, per signal."""
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    times = r.select("signal_key", "event_time").distinct()
    with_prev = keyed_lag(times, ["signal_key"], [F.col("event_time")], ["event_time"],
                          time_bucket("event_time"))
    gap = epoch_seconds("event_time") - epoch_seconds("prev_event_time")
    return with_prev.where(gap > min_gap_seconds).select(
        "signal_key", F.col("prev_event_time").alias("gap_start"),
        F.col("event_time").alias("gap_end"), gap.alias("gap_seconds"))


def reading_ewma(spark: SparkSession, data_dir: str, alpha: float = 0.2) -> DataFrame:
    """EWMA of each signal's readings in event-time order (hot-key safe)."""
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    cols = ["topic", "partition", "offset", "signal_key", "event_time", "reading"]
    smoothed = keyed_ewma(r.select(*cols), ["signal_key"], ["event_time", "reading", "topic", "partition", "offset"],
                          "reading", alpha)
    return smoothed.select(*cols, "ewma")


def reading_zscore_outliers(spark: SparkSession, data_dir: str, sigmas: float = 3.0) -> DataFrame:
    """Readings more than ``sigmas`` population standard deviations from the signal mean.

    Per-key moments are a partial aggregate joined back on the key; the
    moments table has one row per signal.
    """
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    moments = r.groupBy("signal_key").agg(F.avg("reading").alias("_mean"),
                                          F.stddev_pop("reading").alias("_sd"))
    z = (F.col("reading") - F.col("_mean")) / F.col("_sd")
    return (r.join(moments, "signal_key")
            .where((F.col("_sd") > 0) & (F.abs(F.col("reading") - F.col("_mean")) > sigmas * F.col("_sd")))
            .select("topic", "partition", "offset", "signal_key", "reading", z.alias("zscore")))


TREND_ORIGIN = "2026-03-02 00:00:00"


def reading_trend_forecast(spark: SparkSession, data_dir: str, min_hours: int = 24,
                           origin: str = TREND_ORIGIN) -> DataFrame:
    """Least-squares line through each signal's hourly means; next-hour forecast.

    Sums of x, y, xy and x^2 per signal are plain aggregates, so the fit is
    two group-bys with no per-key collection.
    """
    r = S.usable_readings(S.decode_readings(_records(spark, data_dir)))
    origin_s = F.unix_seconds(F.lit(origin).cast("timestamp"))
    hourly = r.groupBy("signal_key", utc_hour("event_time").alias("h")).agg(F.avg("reading").alias("y"))
    hourly = hourly.withColumn("x", (F.unix_seconds("h") - origin_s) / 3600.0)
    s = hourly.groupBy("signal_key").agg(
        F.count(F.lit(1)).alias("hours"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("last_x"))
    n = F.col("hours")
    slope = (n * F.col("sxy") - F.col("sx") * F.col("sy")) / (n * F.col("sxx") - F.col("sx") * F.col("sx"))
    fit = s.where(n >= min_hours).withColumn("slope", slope)
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / n)
    return fit.select("signal_key", "hours", "slope", "intercept",
                      (F.col("intercept") + F.col("slope") * (F.col("last_x") + 1)).alias("forecast"))


# ---------------------------------------------------------------- triage and quarantine

def reading_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record labelled malformed, incomplete, inconsistent, late or valid."""
    return S.triage(_records(spark, data_dir))


def triage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per triage class."""
    return S.triage_counts(_records(spark, data_dir))


def _quarantine_handler(readings_path: str, quarantine_path: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Classify once; both tables are written from the persisted result.
        classed = S.classify(batch).persist()
        try:
            usable, quarantined = S.split_classified(classed)
            sinks.write_batch(usable, batch_id, readings_path)
            sinks.write_batch(quarantined, batch_id, quarantine_path)
        finally:
            classed.unpersist()
    return handle


def sensor_ingest_quarantine(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Typed readings of usable records to one table, the rest to a quarantine.

    Returns the quarantine. Both tables are written per micro-batch under
    the batch id, so a retried batch replaces its own rows.
    """
    ws = workspace(spark, "sensor_ingest_quarantine", work)
    records = stream(spark, data_dir, "sensor_messages")
    drain_with(records, _quarantine_handler(f"{ws}/readings", f"{ws}/quarantine"), f"{ws}/checkpoint")
    return read_sink(spark, f"{ws}/quarantine", QUARANTINE_SCHEMA)


CATALOG_SCHEMA = "signalKey STRING, signalName STRING, dataType STRING, plant STRING, line STRING"
HISTORY_KEYS = ["signal_key", "signalName", "plant", "line", "event_time"]
REJECT_SCHEMA = "topic STRING, partition INT, offset BIGINT, raw_value STRING"
UNREGISTERED_SCHEMA = "signal_key STRING, event_time TIMESTAMP, reading INT, first_arrival TIMESTAMP"


def _history_handler(catalog: DataFrame, ws: str):
    """Merge a batch's measurements into the history, and set aside what cannot go there."""

    def one_row_each(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*HISTORY_KEYS).agg(F.max("reading").alias("reading"), F.min("first_arrival").alias("first_arrival"),
                                               F.min("loaded_at").alias("loaded_at"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The batch is read and parsed once; all three tables are written from the persisted rows.
        decoded = S.decode_readings(batch, keep_unusable=True).persist()
        found = S.measurements(decoded)
        placed = enrich(found, catalog, found["signal_key"] == catalog["signalKey"], "left").persist()
        try:
            sinks.write_batch(S.without_reading(decoded), batch_id, f"{ws}/rejected")
            strange = placed.where(F.col("signalKey").isNull()).select(*found.columns)
            sinks.write_batch(strange, batch_id, f"{ws}/unregistered")
            decoded.unpersist()  # by now the measurements are persisted themselves
            known = placed.where(F.col("signalKey").isNotNull()).drop("signalKey", "dataType")
            merge.merge_parts(with_processing_time(known, "loaded_at"), batch_id, f"{ws}/history", utc_date("event_time"), one_row_each)
        finally:
            decoded.unpersist()
            placed.unpersist()

    return handle


def load_sensor_history(spark: SparkSession, data_dir: str, catalog_path: str, work: str | None = None) -> DataFrame:
    """All measurements with their catalogue fields, in a table with one part per day.

    The catalogue is read from JSON documents. A measurement is a signal's value
    at one time, however often and on whatever topic it was sent. A batch rewrites
    only the days that it has measurements of, and one that is loaded again
    changes nothing. Records without a usable reading and measurements of
    unregistered signals are kept apart; see `read_set_aside`.
    """
    ws = workspace(spark, "sensor_history_load", work)
    with cached(load_lookup(spark, catalog_path, CATALOG_SCHEMA)) as catalog:
        drain_with(stream(spark, data_dir, "sensor_messages"), _history_handler(catalog, ws), f"{ws}/checkpoint")
    history = merge.read_current(spark, f"{ws}/history")
    return history.select(utc_date("event_time").alias("day"), "signal_key", "signalName", "plant", "line", "event_time",
                          "reading", "first_arrival", "loaded_at")


def read_set_aside(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """Unusable records and measurements of unregistered signals of the loads in workspace ``work``."""
    return read_sink(spark, f"{work}/rejected", REJECT_SCHEMA), read_sink(spark, f"{work}/unregistered", UNREGISTERED_SCHEMA)


# ---------------------------------------------------------------- republish and land

ENRICHED_TOPIC = "enriched_readings"


def sensor_topic_enrichment(spark: SparkSession, data_dir: str, work: str | None = None,
                            servers: str | None = None) -> DataFrame:
    """Readings with catalogue fields, as messages keyed by signal name.

    Messages (key, value) go to the broker at ``servers``, or without one to
    a folder shaped like the output topic.
    """
    ws = workspace(spark, "sensor_topic_enrichment", work)
    readings = S.decode_with_raw_time(stream(spark, data_dir, "sensor_messages"))
    with cached(_catalog(spark, data_dir)) as catalog:
        return emit_messages(S.enriched_messages(readings, catalog), ws, ENRICHED_TOPIC, servers)


def sensor_message_landing(spark: SparkSession, data_dir: str, work: str | None = None, runs: int = 2) -> DataFrame:
    """Land every record in a Parquet folder over several runs of one checkpoint."""
    ws = workspace(spark, "sensor_message_landing", work)
    for _ in range(runs):
        records = stream(spark, data_dir, "sensor_messages")
        landed = records.select("topic", "partition", "offset", "timestamp",
                                F.col("key").cast("string").alias("key"),
                                F.col("value").cast("string").alias("value"))
        drain_to_parquet(landed, f"{ws}/landed", f"{ws}/checkpoint")
    return read_sink(spark, f"{ws}/landed", landed.schema)


# ---------------------------------------------------------------- input quality

WATERMARK_CANDIDATES = (("10 seconds", 10), ("1 minute", 60), ("10 minutes", 600), ("1 hour", 3600))


def quarantine_reasons_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined records per reason, topic and UTC arrival hour."""
    classed = S.classify(_records(spark, data_dir))
    bad = classed.where(~F.col("_status").isin("valid", "late"))
    return bad.groupBy(F.col("_status").alias("reason"), "topic",
                       utc_hour("timestamp").alias("hour_start")).agg(F.count(F.lit(1)).alias("records"))


def watermark_drop_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each signal's timed readings that arrive later than a delay.

    One pass over the readings computes the counts for every candidate
    delay; the candidates are then unpivoted to one row per delay.
    """
    r = S.decode_readings(_records(spark, data_dir)).where(F.col("event_time").isNotNull())
    lag = epoch_seconds("arrival_time") - epoch_seconds("event_time")
    counts = r.groupBy("signal_key").agg(
        F.count(F.lit(1)).alias("readings"),
        *[F.count(F.when(lag > secs, 1)).alias(f"late_{i}") for i, (_, secs) in enumerate(WATERMARK_CANDIDATES)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(label).alias("delay"), F.lit(secs).alias("delay_seconds"), F.col(f"late_{i}").alias("later"))
        for i, (label, secs) in enumerate(WATERMARK_CANDIDATES)]))
    out = counts.select("signal_key", "readings", rows.alias("c"))
    return out.select("signal_key", F.col("c.delay").alias("delay"), F.col("c.delay_seconds").alias("delay_seconds"),
                      "readings", F.col("c.later").alias("later_than_delay"),
                      (F.col("c.later") / F.col("readings")).alias("share"))


def catalog_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signal keys registered more than once in the catalogue.

    Such a key joins every registration, so each of its readings appears
    once per registration in enriched results and alert windows.
    """
    cat = _catalog(spark, data_dir)
    per_key = cat.groupBy("signalKey").agg(
        F.count(F.lit(1)).alias("registrations"),
        F.array_join(F.array_sort(F.collect_set(F.coalesce("line", F.lit("<null>")))), ",").alias("lines"))
    return per_key.where(F.col("registrations") > 1)
