"""Key-value jobs over ``keyed_values`` (rows landed as JSON files):
streaming deduplication, table chaining, per-batch user code and draining a
stream into a table that batch SQL can query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.jobs.common import read_sink, stream, table, time_slices, workspace
from streamlens.operators.dedup import dedup, dedup_with_time
from streamlens.operators.spacing import keep_spaced
from streamlens.sources.replay import replay_by_time
from streamlens.sources.tables import tail_catalog_table
from streamlens.streaming import sinks
from streamlens.streaming.runner import (
    default_state_partitions,
    drain_to_parquet,
    drain_with,
    wait,
)

KV_COLUMNS = ["key", "value", "arrived_at", "file_name"]
DEDUP_DELAY = "10 seconds"
TAG = "landed"


def _kv(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return stream(spark, data_dir, "keyed_values", max_files)


def _drain(df: DataFrame, ws: str) -> DataFrame:
    drain_to_parquet(df, f"{ws}/out", f"{ws}/checkpoint",
                     state_partitions=default_state_partitions(df.sparkSession))
    return read_sink(df.sparkSession, f"{ws}/out", df.schema)


def keyvalue_dedup(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Distinct (key, value) pairs; every pair is remembered for ever."""
    ws = workspace(spark, "keyvalue_dedup", work)
    return _drain(dedup(_kv(spark, data_dir).select("key", "value")), ws)


def keyvalue_dedup_by_key(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """The first row seen for each key."""
    ws = workspace(spark, "keyvalue_dedup_by_key", work)
    return _drain(dedup(_kv(spark, data_dir).select("key", "value"), ["key"]), ws)


def keyvalue_dedup_with_time(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One row per key and arrival time; state expires behind a 10 s watermark."""
    ws = workspace(spark, "keyvalue_dedup_with_time", work)
    rows = _kv(spark, data_dir).select("key", "arrived_at", "value")
    return _drain(dedup_with_time(rows, ["key"], "arrived_at", DEDUP_DELAY), ws)


WAIT_SECONDS = 10
REPLAY_SLICES = 4


def _spacing_handler(kept_path: str, last_path: str):
    """Keep each batch's sends that wait is over for, and the last kept time of keys still waiting."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        others = [name for name in batch.columns if name not in ("key", "arrived_at")]
        sends = batch.groupBy("key", "arrived_at").agg(F.max(F.struct(*others)).alias("_row")).select(
            "key", "arrived_at", "_row.*")
        keys = sends.select("key", "arrived_at")
        earlier = (spark.read.schema(keys.schema).parquet(sinks.batch_dir(last_path, batch_id - 1))
                   if batch_id else None)
        sinks.write_batch(keep_spaced(sends, "key", "arrived_at", WAIT_SECONDS, earlier), batch_id, kept_path)
        last = spark.read.schema(keys.schema).parquet(sinks.batch_dir(kept_path, batch_id))
        last = last.union(earlier) if earlier else last
        waiting = F.col("arrived_at") >= last.agg(F.max("arrived_at") - F.make_dt_interval(secs=F.lit(WAIT_SECONDS))).scalar()
        sinks.write_batch(last.where(waiting).groupBy("key").agg(F.max("arrived_at").alias("arrived_at")), batch_id, last_path)

    return handle


def _spaced_sends(sends: DataFrame, ws: str, slices: int | None) -> DataFrame:
    spark = sends.sparkSession
    handler = _spacing_handler(f"{ws}/kept", f"{ws}/last")
    replay_by_time(sends, "arrived_at", f"{ws}/replay", slices or time_slices(spark, REPLAY_SLICES),
                   lambda stream: drain_with(stream, handler, f"{ws}/checkpoint"))
    return read_sink(spark, f"{ws}/kept", sends.schema)


def keyvalue_dedup_within(spark: SparkSession, data_dir: str, work: str | None = None,
                          slices: int | None = None) -> DataFrame:
    """Key-value rows without those that follow their key's last kept one within 10 s.

    Rows of one key and arrival time are one, with the greatest value. The
    landed files are taken as a stream in slices of rising arrival time, so that
    state only holds keys of the last 10 s. The number of slices, the order of
    files and repeated rows do not change the result.
    """
    sends = table(spark, data_dir, "keyed_values").select(*KV_COLUMNS)
    return _spaced_sends(sends, workspace(spark, "keyvalue_dedup_within", work), slices).select(*KV_COLUMNS)


def retried_values_dedup(spark: SparkSession, data_dir: str, work: str | None = None,
                         slices: int | None = None) -> DataFrame:
    """Sends of producers that repeat themselves until they get an answer, each burst thinned out.

    Judged as in `keyvalue_dedup_within`: a key that keeps coming appears again
    once more than 10 s have passed since its last kept send.
    """
    sends = table(spark, data_dir, "retried_values").select("key", "arrived_at", "value")
    return _spaced_sends(sends, workspace(spark, "retried_values_dedup", work), slices)


def table_chain(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """One stream appends to an external catalog table; a second tails it.

    Each query has its own checkpoint, so either can be restarted without
    losing or doubling rows.
    """
    ws = workspace(spark, "table_chain", work)
    name = f"streamlens_chain_{uuid.uuid4().hex[:12]}"
    rows = _kv(spark, data_dir).select(*KV_COLUMNS)
    wait(sinks.append_to_table(rows, name, f"{ws}/table", f"{ws}/fill_checkpoint"))
    tail = tail_catalog_table(spark, name)
    drain_to_parquet(tail, f"{ws}/out", f"{ws}/tail_checkpoint")
    return read_sink(spark, f"{ws}/out", rows.schema)


def batch_tagging(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per micro-batch user code: tag rows and append them under the batch id."""
    ws = workspace(spark, "batch_tagging", work)
    rows = _kv(spark, data_dir).select("key", "value", "arrived_at")

    def tag(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.withColumn("tag", F.lit(TAG)).withColumn("batch_id", F.lit(batch_id).cast("long"))

    drain_with(rows, sinks.batch_writer(f"{ws}/tagged", tag), f"{ws}/checkpoint")
    schema = "key STRING, value INT, arrived_at TIMESTAMP, tag STRING, batch_id BIGINT"
    return spark.read.schema(schema).option("basePath", f"{ws}/tagged").parquet(f"{ws}/tagged")


def materialize(df: DataFrame, view: str, path: str, checkpoint: str) -> DataFrame:
    """Drain a stream into Parquet and expose the committed rows as a view."""
    drain_to_parquet(df, path, checkpoint)
    table = read_sink(df.sparkSession, path, df.schema)
    table.createOrReplaceTempView(view)
    return table


def drained_row_count(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Drain the key-value stream into a table and count it with SQL."""
    ws = workspace(spark, "drained_row_count", work)
    view = f"drained_{uuid.uuid4().hex[:12]}"
    materialize(_kv(spark, data_dir).select(*KV_COLUMNS), view, f"{ws}/rows", f"{ws}/checkpoint")
    return spark.sql(f"SELECT count(*) AS rows FROM {view}")

