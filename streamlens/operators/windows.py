"""Event-time window aggregates for batch and streaming input.

One function covers tumbling and sliding windows with any aggregates; the
window struct is flattened to ``window_start`` / ``window_end``. Aggregates
are Spark built-ins, so they run as partial aggregation before the shuffle:
a hot key is combined map-side and never lands whole on one task.

`final_windows` is the batch form of append mode: it keeps only the windows
that a watermark of ``max(ts) - delay`` has closed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Combine = Callable[[Column], Column]


def windowed(
    df: DataFrame,
    ts: str,
    size: str,
    aggs: Sequence[Column],
    keys: Sequence[str | Column] = (),
    slide: str | None = None,
    watermark: str | None = None,
) -> DataFrame:
    """Aggregate per epoch-aligned window ``[start, start + size)`` and keys.

    Rows with a NULL time fall in no window. ``watermark`` sets the delay
    after which a window is final (needed for append output on streams).
    """
    src = df.withWatermark(ts, watermark) if watermark else df
    win = F.window(ts, size, slide) if slide else F.window(ts, size)
    out = src.groupBy(win.alias("window"), *keys).agg(*aggs)
    return out.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *[c for c in out.columns if c != "window"],
    )


def sliding_from_panes(df: DataFrame, ts: str, size: int, slide: int, values: dict[str, tuple[Column, Combine]],
                       keys: Sequence[str] = ()) -> DataFrame:
    """Aggregates per window of ``size`` seconds that starts every ``slide`` seconds.

    Rows are aggregated once, into panes as long as the slide; only panes are
    then put into each of the windows that hold them. ``values`` gives, for each
    result, the aggregate of a pane's rows and the one that combines panes.
    ``size`` is a multiple of ``slide``.
    """
    panes = windowed(df, ts, f"{slide} seconds", [value.alias(name) for name, (value, _) in values.items()], keys)
    starts = F.array(*[F.col("window_start") - F.make_dt_interval(secs=F.lit(back)) for back in range(0, size, slide)])
    spread = panes.drop("window_end").withColumn("window_start", F.explode(starts))
    out = spread.groupBy("window_start", *keys).agg(*[combine(F.col(name)).alias(name) for name, (_, combine) in values.items()])
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(size))
    return out.select("window_start", end.alias("window_end"), *keys, *values)


def final_windows(windows: DataFrame, rows: DataFrame, ts: str, delay_seconds: float) -> DataFrame:
    """Keep windows whose end is at or before ``max(ts) - delay``.

    The maximum is a scalar subquery over ``rows``, planned by Spark and
    never collected here. Spark's watermark has millisecond precision, so
    the maximum is cut to it.
    """
    cutoff = rows.agg(
        (F.timestamp_millis(F.floor(F.unix_micros(F.max(ts)) / 1000))
         - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("_cutoff")
    ).scalar()
    return windows.where(F.col("window_end") <= cutoff)
