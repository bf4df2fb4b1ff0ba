"""Builders for small topic-record frames used by the tests."""

import datetime as dt

SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
          "timestamp TIMESTAMP, timestampType INT")


def record(value, offset, arrival, topic="event-topic", partition=0, key=None):
    enc = None if value is None else value.encode("utf-8")
    return (None if key is None else key.encode("utf-8"), enc, topic, partition, offset, arrival, 0)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)
