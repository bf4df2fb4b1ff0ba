"""Joins: lookups, stream-stream equi-joins and time-bounded joins.

A lookup is broadcast only after its size is checked; above the bound the
join falls back to a shuffle join, so a catalogue that grows past
expectations slows a job down instead of exhausting executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup that is shipped whole to every task, in rows and in bytes as
# JSON text, which repeats the field names and so is an upper estimate.
BROADCAST_MAX_ROWS = 100_000
BROADCAST_MAX_BYTES = 32 * 1024 * 1024

# Rows that one array of `pack_rows` holds at most, and those that a task gathers
# before it passes arrays on.
PACK_ROWS = 256
PACK_AT_ONCE = 1 << 18


def broadcast_if_small(lookup: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, cache: bool = False) -> DataFrame:
    """Hint a broadcast of a batch lookup when its rows and bytes allow.

    With ``cache`` the lookup is read once and stays cached; whoever asks for it
    has to release it. Streams hold theirs with `jobs.common.cached` instead.
    """
    frame = lookup.cache() if cache else lookup
    text_bytes = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    rows, size = frame.agg(F.count(F.lit(1)), F.coalesce(text_bytes, F.lit(0))).first()
    return F.broadcast(frame) if rows <= max_rows and size <= BROADCAST_MAX_BYTES else frame


def enrich(stream: DataFrame, lookup: DataFrame, on: Column | str | Sequence[str],
           how: str = "inner", max_rows: int = BROADCAST_MAX_ROWS, cache: bool = False) -> DataFrame:
    """Join rows (batch or stream) to a static lookup.

    Inner by default: rows without a lookup match drop out, and a key that
    the lookup holds twice joins every copy.
    """
    return stream.join(broadcast_if_small(lookup, max_rows, cache), on, how)


def join_streams(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join of two streams with no time bound.

    Both sides stay in state for ever; prefer `join_within` when the
    events carry times.
    """
    return left.join(right, list(keys), "inner")


def pack_rows(rows: DataFrame, key: str, into: str, most: int = PACK_ROWS) -> DataFrame:
    """Rows of one key gathered in arrays: ``key`` and ``into``, an array of structs.

    Works on streams, where each micro-batch gathers its own rows. An array has
    up to ``most`` rows, and a key as many arrays as it needs. Rows without a
    key, which no join matches, are left out.
    """
    items = rows.where(F.col(key).isNotNull()).repartition(key).select(
        key, F.struct(*[c for c in rows.columns if c != key]).alias(into))

    def gather(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        lot = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        lot = lot.take(pc.sort_indices(lot[key]))
        keys = lot[key]
        first = np.r_[True, pc.not_equal(keys[1:], keys[:-1]).to_numpy(zero_copy_only=False)]
        at = np.arange(len(keys))
        starts = np.flatnonzero((at - np.maximum.accumulate(np.where(first, at, 0))) % most == 0)
        ends = pa.array(np.r_[starts, len(keys)], pa.int32())
        return pa.RecordBatch.from_arrays([keys.take(pa.array(starts)), pa.ListArray.from_arrays(ends, lot[into])], [key, into])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(map(len, held)) >= PACK_AT_ONCE:
                yield gather(held)
                held = []
        if held:
            yield gather(held)

    field = items.schema[into].dataType.simpleString()
    return items.mapInArrow(pack, f"`{key}` {items.schema[key].dataType.simpleString()}, `{into}` array<{field}>")


def join_within(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_ts: str,
    right_ts: str,
    lower: str,
    upper: str,
    left_delay: str | None = None,
    right_delay: str | None = None,
    bucket_seconds: int = 3600,
) -> DataFrame:
    """Equi-join where ``right_ts + lower <= left_ts <= right_ts + upper``.

    Both ends are inclusive. With watermark delays on both sides Spark can
    drop join state once no future row can match. Key columns of the left
    side are kept; the right side's copies are dropped. Rows also meet by time
    bucket, a right row in each bucket that its interval touches, so that a busy
    key is not joined by one task.
    """
    lft = left.withWatermark(left_ts, left_delay) if left_delay else left
    rgt = right.withWatermark(right_ts, right_delay) if right_delay else right
    bucket = lambda ts: F.floor(F.unix_seconds(ts) / bucket_seconds)
    first, last = (bucket(F.col(right_ts) + F.expr(f"INTERVAL {end}")) for end in (lower, upper))
    lft = lft.withColumn("_bucket", bucket(F.col(left_ts))).alias("l")
    rgt = rgt.withColumn("_bucket", F.explode(F.sequence(first, last))).alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in [*keys, "_bucket"]]
    lts, rts = F.col(f"l.{left_ts}"), F.col(f"r.{right_ts}")
    cond.append(lts >= rts + F.expr(f"INTERVAL {lower}"))
    cond.append(lts <= rts + F.expr(f"INTERVAL {upper}"))
    joined = lft.join(rgt, cond, "inner")
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right.columns if c not in keys])
