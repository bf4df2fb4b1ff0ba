"""Counter streams: mean counter value per processing-time window.

`rate_window_means` works out what stored test runs give, from their settings. A
run counts up from 0 at a fixed rate, so a window's first and last counter tell
its mean, and no counter has to be generated. `run_counter_means` measures the
same on a live stream. A rate source emits ``(timestamp, value)`` with a rising counter; the job
groups it into epoch-aligned windows on the generation time and re-emits the
whole result on every trigger (complete mode), so the latest snapshot is the
answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.jobs.common import table
from streamlens.operators.windows import windowed
from streamlens.streaming import sinks
from streamlens.streaming.runner import default_state_partitions, drain_with

COUNTER_WINDOW = "10 seconds"


def counter_window_means(counter: DataFrame, size: str = COUNTER_WINDOW) -> DataFrame:
    """Mean and count of counter values per window of generation time."""
    return windowed(counter, "timestamp", size,
                    [F.avg("value").alias("avg_value"), F.count(F.lit(1)).alias("rows")])


def run_counter_means(spark: SparkSession, counter: DataFrame, work: str, triggers: int,
                      size: str = COUNTER_WINDOW) -> DataFrame:
    """Run ``triggers`` catch-up triggers of the windowed means on one checkpoint.

    Each trigger of a ``rate-micro-batch`` source adds one batch of rows;
    the result is the snapshot written by the last trigger.
    """
    means = counter_window_means(counter, size)
    for _ in range(triggers):
        drain_with(means, sinks.batch_writer(f"{work}/snapshots"), f"{work}/checkpoint", "complete",
                   state_partitions=default_state_partitions(spark))
    return sinks.read_latest_batch(spark, f"{work}/snapshots").select(
        "window_start", "window_end", "avg_value", "rows")


def rate_window_means(spark: SparkSession, data_dir: str, seconds: int = 10) -> DataFrame:
    """Mean counter value and rows per run and window, for every run of ``counter_runs``."""
    runs = table(spark, data_dir, "counter_runs", spread=False).select(
        "run_id", F.unix_micros("started_at").alias("begin"), (F.lit(1_000_000) / F.col("rows_per_second")).cast("long").alias("step"),
        (F.col("rows_per_second") * F.col("seconds")).cast("long").alias("count")).where("count > 0")
    size = seconds * 1_000_000
    window = F.explode(F.sequence(F.floor(F.col("begin") / size), F.floor((F.col("begin") + (F.col("count") - 1) * F.col("step")) / size)))
    spread = runs.withColumn("start", window).withColumn("start", F.col("start") * size)
    # The first counter at or after a time, which is also the number of those before it.
    at = lambda time: F.least(F.greatest(F.ceil((time - F.col("begin")) / F.col("step")), F.lit(0)), F.col("count"))
    counted = spread.withColumns({"first": at(F.col("start")), "next": at(F.col("start") + size)}).where("next > first")
    return counted.select("run_id", F.timestamp_micros("start").alias("window_start"),
                          F.timestamp_micros(F.col("start") + size).alias("window_end"),
                          ((F.col("first") + F.col("next") - 1) / 2).alias("avg_value"), (F.col("next") - F.col("first")).alias("rows"))
