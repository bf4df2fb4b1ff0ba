"""Approximate answers stay inside their stated error bounds."""

import math

import numpy as np

from streamlens.jobs import progress, sensors
from streamlens.plans import sensors as S
from streamlens.functions.casting import epoch_seconds, utc_date


def _bounds(values, q):
    v = np.sort(np.asarray(values, dtype=float))
    n = len(v)
    lo = v[max(0, math.ceil(max(q - 0.01, 0.0) * n) - 1)]
    hi = v[min(n - 1, max(0, math.ceil(min(q + 0.01, 1.0) * n) - 1))]
    return lo, hi


def _check(groups, got, cols_q):
    assert set(groups) == set(got)
    for key, values in groups.items():
        for col, q in cols_q:
            lo, hi = _bounds(values, q)
            assert lo - 1e-6 <= got[key][col] <= hi + 1e-6, (key, col, lo, got[key][col], hi)


def test_arrival_lag_quantiles(spark, sf001):
    r = S.decode_readings(sensors._records(spark, sf001)).where("event_time IS NOT NULL")
    lags = r.select("signal_key", (epoch_seconds("arrival_time") - epoch_seconds("event_time")).alias("lag")).toPandas()
    groups = lags.groupby("signal_key")["lag"].apply(list).to_dict()
    out = sensors.arrival_lag_quantiles(spark, sf001).toPandas().set_index("signal_key")
    assert out["records"].to_dict() == lags.groupby("signal_key").size().to_dict()
    _check(groups, out.to_dict("index"), [("p50_s", 0.5), ("p95_s", 0.95), ("p99_s", 0.99)])


def test_reading_quantiles_daily(spark, sf001):
    r = S.usable_readings(S.decode_readings(sensors._records(spark, sf001)))
    vals = r.select("signal_key", utc_date("event_time").alias("day"), "reading").toPandas()
    groups = vals.groupby(["signal_key", "day"])["reading"].apply(list).to_dict()
    out = sensors.reading_quantiles_daily(spark, sf001).toPandas().set_index(["signal_key", "day"])
    _check(groups, out.to_dict("index"), [("p50", 0.5), ("p90", 0.9)])


def test_batch_duration_quantiles(spark, sf001):
    b = progress.batches(spark.read.parquet(f"{sf001}/progress_events.parquet")).toPandas()
    b["name"] = b["name"].fillna("<null>")
    groups = b.groupby("name")["trigger_ms"].apply(list).to_dict()
    out = progress.progress_batch_duration_quantiles(spark, sf001).toPandas()
    out["name"] = out["name"].fillna("<null>")
    out = out.set_index("name")
    assert out["batches"].to_dict() == b.groupby("name").size().to_dict()
    _check(groups, out.to_dict("index"), [("p50_ms", 0.5), ("p95_ms", 0.95)])


def test_distinct_signals_within_five_percent(spark, sf001):
    r = S.usable_readings(S.decode_readings(sensors._records(spark, sf001)))
    e = S.enrich_readings(r, spark.read.parquet(f"{sf001}/signal_catalog.parquet"))
    from streamlens.functions.casting import utc_hour
    from pyspark.sql import functions as F
    exact = {(row.plant, row.h): row.n for row in
             e.groupBy("plant", utc_hour("event_time").alias("h"))
             .agg(F.countDistinct("signal_key").alias("n")).collect()}
    got = {(row.plant, row.hour_start): row.distinct_signals
           for row in sensors.distinct_signals_per_plant_hour(spark, sf001).collect()}
    assert exact.keys() == got.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
