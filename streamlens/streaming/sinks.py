"""Micro-batch writers that stay correct when a batch is retried.

A retried batch has the same id as its first attempt, so each writer puts
a batch's rows in a place named by that id and overwrites it: the retry
replaces its own rows instead of adding them again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COL = "batch_id"


def batch_dir(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, batch_id: int, path: str, fmt: str = "parquet", files: int | None = None) -> None:
    """Replace the part of ``path`` that belongs to ``batch_id``."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").format(fmt).save(batch_dir(path, batch_id))


def batch_writer(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None,
                 fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """Handler that writes each (transformed) batch under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch, batch_id) if transform else batch
        write_batch(out, batch_id, path, fmt)

    return handle


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All batches written by `batch_writer`, with their ``batch_id``."""
    return spark.read.option("basePath", path).parquet(path)


def newest_part(spark: SparkSession, path: str, column: str) -> int | None:
    """Greatest ``column=<number>`` folder under ``path``, also if it holds no rows.

    Lists the files and reads none of them.
    """
    files = spark.read.format("binaryFile").option("basePath", path).option("pathGlobFilter", "part-*").load(path)
    return files.agg(F.max(column)).first()[0]


def latest_batch_id(spark: SparkSession, path: str) -> int | None:
    """Id of the newest batch written under ``path``, empty ones included."""
    return newest_part(spark, path, BATCH_COL)


def read_latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest batch only: the current result of a complete-mode query."""
    latest = latest_batch_id(spark, path)
    if latest is None:
        raise RuntimeError(f"no batch written under {path}")
    return spark.read.parquet(batch_dir(path, latest))


def read_latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Last emitted version of every key across update-mode batches."""
    rows = read_batches(spark, path)
    value_cols = [c for c in rows.columns if c not in (*keys, BATCH_COL)]
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*value_cols), F.col(BATCH_COL)).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def write_snapshot(df: DataFrame, path: str, files: int | None = 1, fmt: str = "json") -> None:
    """Replace a result folder; ``files=1`` for small results read by people."""
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").format(fmt).save(path)


def append_to_table(df: DataFrame, name: str, path: str, checkpoint: str, trigger_available_now: bool = True):
    """Start a stream that appends to an external catalog table at ``path``."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).option("path", path)
    if trigger_available_now:
        writer = writer.trigger(availableNow=True)
    return writer.toTable(name)
