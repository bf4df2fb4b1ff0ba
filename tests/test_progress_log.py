"""Live listener capture feeds the monitoring reports."""

import time

from pyspark.sql import functions as F

from streamlens.jobs import progress
from streamlens.streaming.progress import ProgressLog
from streamlens.streaming.runner import drain_to_parquet


def test_listener_events_feed_progress_report(spark, scratch):
    listener = ProgressLog()
    spark.streams.addListener(listener)
    try:
        src = f"{scratch}/src"
        spark.range(100).withColumn("ts", F.timestamp_seconds("id")).write.parquet(f"{src}/a")
        schema = spark.read.parquet(f"{src}/a").schema
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(src)
        counted = stream.withWatermark("ts", "10 seconds").groupBy(F.window("ts", "10 seconds")).count()
        drain_to_parquet(counted.select("window.start", "count"), f"{scratch}/out", f"{scratch}/ck",
                         query_name="window_counts")
        deadline = time.time() + 30
        rows = []
        while time.time() < deadline:
            rows += listener.flush(spark).collect()
            if any(r.kind == "terminated" for r in rows):
                break
            time.sleep(0.5)
    finally:
        spark.streams.removeListener(listener)
    kinds = {r.kind for r in rows}
    assert {"started", "progress", "terminated"} <= kinds
    spark.createDataFrame(rows, "logged_at TIMESTAMP, kind STRING, body STRING").write.parquet(
        f"{scratch}/log/progress_events.parquet")
    report = progress.progress_report(spark, f"{scratch}/log").collect()
    assert len(report) == 1
    run = report[0]
    assert run.name == "window_counts" and run.ended and run.error is None
    assert run.input_rows == 100 and run.batches >= 1 and run.max_state_rows is not None
