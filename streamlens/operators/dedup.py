"""Duplicate removal for batch and streaming input.

`dedup` remembers every key for ever. `dedup_with_time` puts the event time
in the key, so a watermark can expire state. Dropping what follows a key's last
kept row too closely is `operators.spacing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def dedup(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """One row per key (all columns when ``keys`` is None); NULL equals NULL."""
    return df.dropDuplicates(list(keys)) if keys else df.dropDuplicates()


def dedup_with_time(df: DataFrame, keys: Sequence[str], ts: str, delay: str) -> DataFrame:
    """One row per key and time; state older than the watermark is dropped."""
    return df.withWatermark(ts, delay).dropDuplicates([*keys, ts])
