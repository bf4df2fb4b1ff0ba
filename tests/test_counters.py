"""Window means of counter streams: from settings, and on a live stream."""

from pyspark.sql import functions as F

from streamlens.jobs.counters import rate_window_means, run_counter_means
from streamlens.sources.files import read_rate


def test_means_from_settings_equal_generated_counters(spark, sf001, odd):
    for data_dir in (sf001, odd):
        runs = spark.read.parquet(f"{data_dir}/counter_runs.parquet").where("seconds > 0")
        rows = runs.select("run_id", "started_at", "rows_per_second", F.explode(
            F.sequence(F.lit(0), F.col("rows_per_second") * F.col("seconds") - 1)).alias("n"))
        emitted = F.timestamp_micros(F.unix_micros("started_at") + (F.col("n") * F.lit(1_000_000.0) / F.col("rows_per_second")).cast("long"))
        want = rows.withColumn("at", emitted).groupBy("run_id", F.window("at", "10 seconds").alias("w")).agg(
            F.avg("n").alias("avg_value"), F.count("n").alias("rows"))
        want = want.select("run_id", "w.start", "w.end", "avg_value", "rows")
        assert sorted(map(tuple, rate_window_means(spark, data_dir).collect())) == sorted(map(tuple, want.collect()))


def test_live_counter_means_cover_every_row(spark, scratch):
    means = run_counter_means(spark, read_rate(spark, 50, micro_batch=True), scratch, triggers=3).toPandas()
    total = int(means["rows"].sum())
    assert total == 150
    assert abs(float((means["avg_value"] * means["rows"]).sum()) / total - (total - 1) / 2) < 1e-6
