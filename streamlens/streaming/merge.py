"""Keyed tables merged from micro-batches, part by part.

A table lies in parts: hash buckets of its keys, or days. A micro-batch is
combined with the parts that it touches, and only these are written again, so
the work follows the batch and not the table. Each part has two places and is
always written to the one not in use. A small list for each version names the
place in use of every part; writing it is what makes a version valid. A retried
batch starts from the list before its own and repeats itself exactly, readers
see whole versions only, and no more than one old copy of a part is kept.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.streaming.sinks import newest_part

VERSION_COL = "version"
PART_COL, PLACE_COL = "_part", "_place"
BUCKETS = 64

Combine = Callable[[DataFrame], DataFrame]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` (compared left to right,
    NULL least). Runs as partial aggregation, so a hot key is reduced on
    every executor before anything is shuffled."""
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*[F.col(c) for c in order])).alias("_best")
    )
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in rest])


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    """The hash bucket that holds a key."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))


def _list_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/parts/{VERSION_COL}={version}"


def _places(spark: SparkSession, table: str, version: int) -> tuple[dict[str, int], T.StructType]:
    """The place in use of every part, and the table's schema."""
    listed = spark.read.parquet(_list_path(table, version)).collect()  # a row for each part
    schema = next(T.StructType.fromJson(json.loads(row.schema)) for row in listed if row.part is None)
    return {row.part: row.place for row in listed if row.part is not None}, schema


def _read_parts(spark: SparkSession, table: str, places: dict[str, int], schema: T.StructType) -> DataFrame:
    rows = f"{table.rstrip('/')}/rows"
    paths = [f"{rows}/{PLACE_COL}={place}/{PART_COL}={part}" for part, place in places.items()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_parts(batch: DataFrame, batch_id: int, table: str, part: Column, combine: Combine) -> None:
    """Merge one micro-batch into the table as version ``batch_id``.

    ``combine`` leaves one row of those with equal keys, whatever their order and
    however often it is applied. ``part`` gives a row's part, plain text or a
    number, and is the same for rows with equal keys. Batch ids of a query are
    consecutive, so the version to merge into is that of the batch before.
    """
    spark = batch.sparkSession
    incoming = combine(batch).withColumn(PART_COL, part.cast("string")).persist()
    try:
        schema = incoming.drop(PART_COL).schema
        places = _places(spark, table, batch_id - 1)[0] if batch_id else {}
        touched = [row[0] for row in incoming.select(PART_COL).distinct().collect()]
        moved = {p: 1 - places.get(p, 1) for p in touched}
        merged = incoming.drop(PART_COL)
        if any(p in places for p in touched):
            held = _read_parts(spark, table, {p: places[p] for p in touched if p in places}, schema)
            merged = combine(held.unionByName(merged))
        second = F.array(*[F.lit(p) for p, place in moved.items() if place]).cast("array<string>")
        placed = merged.withColumn(PART_COL, part.cast("string")).withColumn(
            PLACE_COL, F.array_contains(second, F.col(PART_COL)).cast("int"))
        if touched:  # a large part is written by many tasks, small ones by one
            placed.hint("rebalance", PART_COL).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                PLACE_COL, PART_COL).parquet(f"{table.rstrip('/')}/rows")
    finally:
        incoming.unpersist()
    listed = [(p, place, None) for p, place in (places | moved).items()] + [(None, None, schema.json())]
    spark.createDataFrame(listed, "part STRING, place INT, schema STRING").coalesce(1).write.mode("overwrite").parquet(
        _list_path(table, batch_id))


def merge_batch(batch: DataFrame, batch_id: int, table: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Merge one micro-batch into a current-state table: per key, the greatest row by ``order`` stays."""
    merge_parts(batch, batch_id, table, bucket_of(keys), lambda rows: latest_per_key(rows, keys, order))


def merger(table: str, keys: Sequence[str], order: Sequence[str],
           prepare: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` handler that merges each batch into ``table``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(prepare(batch) if prepare else batch, batch_id, table, keys, order)

    return handle


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a merged table, which may be empty."""
    places, schema = _places(spark, table, newest_part(spark, f"{table.rstrip('/')}/parts", VERSION_COL))
    return _read_parts(spark, table, places, schema)
