"""Topic records: broker subscriptions and landed copies of them.

Both paths give the broker's record schema (key, value, topic, partition,
offset, timestamp, timestampType), so every record-level job runs the same
on a live subscription and on a Parquet copy of one. Topic choice on a
landed copy mirrors the broker: a list is an exact, case-sensitive match and
a pattern must match the whole topic name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def kafka_options(
    servers: str,
    topic: str | None = None,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``format("kafka")``: exactly one of topic, topics, pattern."""
    chosen = [x for x in (topic, topics, pattern) if x]
    if len(chosen) != 1:
        raise ValueError("give exactly one of topic, topics or pattern")
    opts = {"kafka.bootstrap.servers": servers, "startingOffsets": starting_offsets}
    if topic:
        opts["subscribe"] = topic
    elif topics:
        opts["subscribe"] = ",".join(topics)
    else:
        opts["subscribePattern"] = pattern
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def subscribe(spark: SparkSession, **kafka_kwargs) -> DataFrame:
    """Stream from a broker (needs the Kafka connector on the classpath)."""
    return spark.readStream.format("kafka").options(**kafka_options(**kafka_kwargs)).load()


def publish(df: DataFrame, servers: str, topic: str, checkpoint: str, available_now: bool = False):
    """Start a stream that publishes ``value`` (and ``key`` when present).

    The checkpoint records what was sent, so a restart does not republish
    committed batches (delivery is at least once for a failed batch).
    """
    cols = [c for c in ("key", "value") if c in df.columns]
    writer = (
        df.select(*cols)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def select_topics(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    """Records of the listed topics, matched exactly."""
    return records.where(F.col("topic").isin(list(topics)))


REGEX_META = set(".^$*+?()[]{}|\\")


def literal_prefix(pattern: str) -> str:
    """Text every whole-name match of ``pattern`` must start with ("" if unknown)."""
    if "|" in pattern:
        return ""
    out: list[str] = []
    for ch in pattern:
        if ch in REGEX_META:
            if ch in "*?{" and out:
                out.pop()  # the quantifier makes the previous character optional
            break
        out.append(ch)
    return "".join(out)


def select_topic_pattern(records: DataFrame, pattern: str) -> DataFrame:
    """Records whose whole topic name matches ``pattern`` (Java regex).

    A literal prefix of the pattern is also applied as ``startswith``, which
    Parquet scans can push down to skip row groups of other topics.
    """
    matches = F.col("topic").rlike(f"^(?:{pattern})$")
    prefix = literal_prefix(pattern)
    if prefix:
        matches = F.col("topic").startswith(prefix) & matches
    return records.where(matches)


def decode_records(records: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """Key and value as UTF-8 text beside the chosen envelope columns."""
    return records.select(
        *keep,
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
