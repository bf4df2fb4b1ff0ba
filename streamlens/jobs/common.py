"""Shared helpers for jobs: table access and reading back stream sinks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from streamlens.session import ensure_utc, new_workspace
from streamlens.sources.tables import read_table, read_table_stream


def prepare(spark: SparkSession) -> None:
    ensure_utc(spark)


def table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Batch scan of a table, spread over all cores when it has fewer splits.

    A small table stored as one large row group scans as a single task; a
    round-robin spread then lets the CPU-heavy parsing use every core. Large
    tables already have more splits than cores and are left as they are.
    """
    prepare(spark)
    df = read_table(spark, data_dir, name)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """A lookup that is read once while a stream runs, and released after it."""
    held = df.cache()
    try:
        yield held
    finally:
        held.unpersist()


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts the lineage before iterative work (model fitting), so each pass
    reads a small written table and a lost executor does not recompute the
    whole upstream plan.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


SLICES_SETTING = "streamlens.stream.timeSlices"


def time_slices(spark: SparkSession, default: int) -> int:
    """Micro-batches into which a backlog is cut by time: the session's setting or ``default``."""
    return int(spark.conf.get(SLICES_SETTING, str(default)))


MAX_FILES_SETTING = "streamlens.stream.maxFilesPerTrigger"


def stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table as a stream.

    Without a limit the whole landed backlog is one micro-batch, which is
    what makes every row on time. On a large backlog set the session option
    ``streamlens.stream.maxFilesPerTrigger`` to bound each micro-batch; rows
    that then arrive behind the watermark are treated as late.
    """
    prepare(spark)
    limit = max_files_per_trigger or spark.conf.get(MAX_FILES_SETTING, None)
    return read_table_stream(spark, data_dir, name, int(limit) if limit else None)


def workspace(spark: SparkSession, name: str, given: str | None = None) -> str:
    """Folder for a job's sinks and checkpoints: the given one or a fresh one."""
    return given or new_workspace(spark, name)


def read_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Committed rows of a file sink; the schema makes an empty sink readable."""
    frame = spark.read.schema(schema).parquet(path)
    return frame.select(*[f.name for f in frame.schema.fields if f.name in _names(schema)])


def _names(schema: StructType | str) -> set[str]:
    if isinstance(schema, str):
        return {part.strip().split()[0] for part in schema.split(",")}
    return set(schema.fieldNames())


def emit_messages(df: DataFrame, work: str, topic: str, servers: str | None = None) -> DataFrame:
    """Send a message frame (``value``, optional ``key``) to ``topic``.

    With ``servers`` the stream publishes to the broker; otherwise it lands
    the same frame in ``<work>/<topic>``, a folder shaped like the topic.
    Either way the checkpoint keeps a restart from sending a batch twice.
    Returns the landed messages (empty frame when published to a broker).
    """
    from streamlens.sources.topics import publish
    from streamlens.streaming.runner import drain_to_parquet, wait

    if servers:
        wait(publish(df, servers, topic, f"{work}/checkpoint", available_now=True))
        return df.sparkSession.createDataFrame([], df.schema)
    drain_to_parquet(df, f"{work}/{topic}", f"{work}/checkpoint")
    return read_sink(df.sparkSession, f"{work}/{topic}", df.schema)
