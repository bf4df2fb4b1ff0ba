"""Start, drain and wait for streaming queries.

Every sink here writes through a checkpoint, so a stopped query resumes
where it left off. ``availableNow`` processes everything that has landed,
in as many micro-batches as the source limits ask for, runs the final
no-data batch that lets the watermark close windows, and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from streamlens.session import conf_override

Trigger = str | tuple[str, str] | None


def apply_trigger(writer: DataStreamWriter, trigger: Trigger) -> DataStreamWriter:
    """``"availableNow"``, ``"once"``, ``("processingTime", "10 seconds")`` or None."""
    if trigger is None:
        return writer
    if trigger == "availableNow":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    kind, interval = trigger
    if kind == "processingTime":
        return writer.trigger(processingTime=interval)
    raise ValueError(f"unknown trigger {trigger!r}")


def start(
    writer: DataStreamWriter,
    spark: SparkSession,
    state_partitions: int | None = None,
    path: str | None = None,
) -> StreamingQuery:
    """Start a query; ``state_partitions`` fixes its shuffle width on first start.

    The checkpoint remembers the width, so it only matters the first time.
    """
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    with conf_override(spark, settings):
        return writer.start(path) if path else writer.start()


def wait(query: StreamingQuery, timeout_s: float | None = None) -> StreamingQuery:
    """Block until the query stops; re-raise its failure."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")
    return query


def drain_to_parquet(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    partition_by: list[str] | None = None,
    trigger: Trigger = "availableNow",
    state_partitions: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder and wait for it to catch up.

    The file sink logs every committed batch, so a restart never writes a
    batch twice and readers of the folder see only committed files.
    """
    writer = (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    writer = apply_trigger(writer, trigger)
    query = start(writer, df.sparkSession, state_partitions, path)
    return wait(query) if trigger in ("availableNow", "once") else query


def drain_with(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: Trigger = "availableNow",
    state_partitions: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` on every micro-batch.

    Delivery is at least once: a batch that fails after its handler ran is
    run again with the same id, so handlers must write keyed on batch id.
    """
    writer = (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = apply_trigger(writer, trigger)
    query = start(writer, df.sparkSession, state_partitions)
    return wait(query) if trigger in ("availableNow", "once") else query


def default_state_partitions(spark: SparkSession) -> int:
    """State partitions sized to the cluster's cores rather than a fixed 200."""
    return max(1, spark.sparkContext.defaultParallelism)
