"""Replay stored rows to a stream in landing order.

Landed tables record which file each row came in (``file_name``). To watch
a job react to files as they landed, the rows are regrouped into ordered
slices of consecutive files and written as one folder per slice, each in its
own write so that the file source, which takes the oldest files first, sees
the slices in landing order. Streaming the folder with one file per trigger
then gives one micro-batch per slice.

The number of slices bounds the number of write jobs, so a replay of
thousands of files stays a fixed number of small jobs; with ``slices`` equal
to the file count every landed file becomes its own micro-batch.

`replay_by_time` cuts a backlog by time instead. Input still to come is then
never older than what was read, so a watermark drops nothing and state can be
short-lived, however many micro-batches there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLICE_COL = "_slice"


def slice_files(rows: DataFrame, file_col: str, slices: int) -> tuple[DataFrame, int]:
    """Number files in name order and map them to consecutive, non-empty slices.

    Only the distinct file names are ranked (one row per file) and joined
    back, so no data row is ordered globally. Returns the rows with their
    slice and the number of slices (at most one per file).
    """
    files = rows.select(file_col).distinct().cache()
    total = files.count()
    count = max(1, min(slices, total))
    ranked = files.withColumn("_idx", F.row_number().over(Window.orderBy(file_col)) - 1)
    ranked = ranked.withColumn(SLICE_COL, F.floor(F.col("_idx") * F.lit(count) / F.lit(max(total, 1))).cast("int"))
    ranked = ranked.select(F.col(file_col).alias("_file"), SLICE_COL)
    # A NULL file name is a file of its own (first in order); no row is dropped.
    joined = rows.join(ranked, rows[file_col].eqNullSafe(ranked["_file"]))
    return joined.drop("_file"), count


def stage_replay(rows: DataFrame, file_col: str, path: str, slices: int) -> int:
    """Write ``rows`` as ordered slice folders under ``path``; return the count.

    Rows are first written once, partitioned by slice; each slice is then
    copied to its own folder, slice by slice. Without rows there is one empty
    folder, so that a stream still starts.
    """
    spark = rows.sparkSession
    staged = f"{path}/_by_slice"
    sliced, count = slice_files(rows, file_col, slices)
    if rows.isEmpty():
        rows.write.mode("errorifexists").parquet(f"{path}/slices/slice-000000")
        return 0
    sliced.write.mode("errorifexists").partitionBy(SLICE_COL).parquet(staged)
    for k in range(count):
        part = spark.read.parquet(f"{staged}/{SLICE_COL}={k}")
        part.coalesce(1).write.mode("errorifexists").parquet(f"{path}/slices/slice-{k:06d}")
    return count


def read_replay(spark: SparkSession, path: str, schema, slices_per_trigger: int = 1) -> DataFrame:
    """Stream staged slices in landing order, ``slices_per_trigger`` at a time."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(slices_per_trigger))
            .option("recursiveFileLookup", "true")
            .parquet(f"{path}/slices"))


def replay_by_time(rows: DataFrame, ts: str, path: str, slices: int, run: Callable[[DataFrame], object]) -> None:
    """Land ``rows`` below ``path`` in slices of rising time, and drain each with ``run``.

    ``run`` gets a stream over all that has landed; started again on the same
    checkpoint, it takes the new slice as one micro-batch. Slices hold about as
    many rows each, are written by many tasks, and never split one time between
    them. Rows without a time come first. Without rows there is one empty run.
    """
    spark, micros = rows.sparkSession, F.unix_micros(ts)
    shares = [i / slices for i in range(1, slices)]
    bounds = (rows.agg(F.percentile_approx(micros, shares, 10_000)).first()[0] or []) if shares else []
    place = F.lit(0)
    for bound in sorted(set(bounds)):
        place = place + F.when(micros > bound, 1).otherwise(0)
    rows.withColumn(SLICE_COL, place).write.mode("errorifexists").partitionBy(SLICE_COL).parquet(f"{path}/_by_slice")
    for k in range(len(set(bounds)) + 1):
        part = spark.read.schema(f"{rows.schema.toDDL()}, {SLICE_COL} INT").parquet(f"{path}/_by_slice").where(
            F.col(SLICE_COL) == k).drop(SLICE_COL)
        part.write.mode("append").parquet(f"{path}/landed")
        run(spark.readStream.schema(rows.schema).parquet(f"{path}/landed"))
