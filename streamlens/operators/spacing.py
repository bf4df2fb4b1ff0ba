"""Keep a key's rows some time apart, however many rows the key has.

A row is kept if it comes more than ``seconds`` after the last kept row of its
key, so each decision hangs on the one before. To spread a busy key over many
tasks, its time is cut into pieces. Each piece works out where it would end for
every row at which it could be entered; these are few, as paths soon meet. One
walk over the pieces, not the rows, then tells how each is really entered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_SECONDS = 600
MICROS = 1_000_000


def _new(column: pa.ChunkedArray) -> np.ndarray:
    """Whether each value differs from the one before; NULL equals NULL."""
    this, last = column[1:], column[:-1]
    same = pc.fill_null(pc.equal(this, last), False)
    return np.r_[True, ~pc.or_(same, pc.and_(pc.is_null(this), pc.is_null(last))).to_numpy()]


def _whole_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """The rows with their pieces' starts; no piece is split between two tables."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held is not None else table
        starts = np.flatnonzero(_new(held["_key"]) | _new(held["_piece"]))
        if len(starts) > 1:
            yield held[:starts[-1]], starts[:-1]
            held = held[starts[-1]:]
    if held is not None:
        yield held, np.zeros(1, int)


def _next_kept(times: np.ndarray, starts: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row the row kept after it (the piece's end if none), and the ends and lengths of pieces."""
    ends = np.r_[starts[1:], len(times)]
    sizes = ends - starts
    # One rising axis for all pieces, with gaps between them that are wider than the reach.
    spans = times[ends - 1] - times[starts] + reach + 1
    axis = times + np.repeat(np.cumsum(spans) - spans - times[starts], sizes)
    return np.minimum(np.searchsorted(axis, axis + reach, "right"), np.repeat(ends, sizes)), ends, sizes


def _outcomes(reach: int):
    """For each piece (key, piece, until, last): entered before ``until``, its last kept row is at ``last``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_pieces(batches):
            times = table["_at"].to_numpy()
            following, ends, sizes = _next_kept(times, starts, reach)
            last = np.where(following < np.repeat(ends, sizes), following, np.arange(len(times)))
            while not np.array_equal(last, last[last]):
                last = last[last]
            # A row can be the first kept one if the row before it is within reach of the piece's first.
            entry = np.r_[0, times[:-1]] <= np.repeat(times[starts], sizes) + reach
            entry[starts] = True
            rows = np.flatnonzero(entry)
            piece = np.repeat(np.arange(len(starts)), sizes)[rows]
            rows = rows[np.r_[(last[rows][1:] != last[rows][:-1]) | (piece[1:] != piece[:-1]), True]]
            yield from table.select(["_key", "_piece"]).take(pa.array(rows)).append_column(
                "until", pa.array(times[rows])).append_column("last", pa.array(times[last[rows]])).to_batches()

    return work


def _entries(reach: int):
    """For each piece (key, piece, before): the key's last kept time before it, NULL if there is none."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, piece, last, entered = object(), None, None, True
        for batch in batches:
            out = []
            for row, (own, at, until, end) in enumerate(zip(*[column.to_pylist() for column in batch.columns])):
                if own != key:
                    key, piece, last = own, None, None
                if until < 0:  # what earlier input has left
                    last = end
                    continue
                if at != piece:
                    piece, entered = at, False
                    out.append((row, last))
                if not entered and (last is None or until > last + reach):
                    last, entered = end, True
            yield pa.RecordBatch.from_arrays(
                [column.take(pa.array([row for row, _ in out], pa.int64())) for column in batch.columns[:2]]
                + [pa.array([before for _, before in out], pa.int64())], ["_key", "_piece", "before"])

    return walk


def _kept(reach: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_pieces(batches):
            times = table["_at"].to_numpy()
            following, ends, sizes = _next_kept(times, starts, reach)
            before = pc.fill_null(table["before"], -(1 << 62)).to_numpy()
            at = starts + np.add.reduceat(times <= before + reach, starts)  # behind the rows that still wait
            at = at[at < ends]
            ends = np.repeat(ends, sizes)
            chosen = np.zeros(len(times), bool)
            while len(at):
                chosen[at] = True
                at = following[at][following[at] < ends[at]]
            yield from table.filter(pa.array(chosen)).to_batches()

    return choose


def keep_spaced(rows: DataFrame, key: str, ts: str, seconds: int, earlier: DataFrame | None = None,
                piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """The rows that come more than ``seconds`` after their key's last kept row.

    ``rows`` hold each key and time once. The first row of a key is kept; a
    dropped row does not prolong the wait. NULL is a key like any other.
    ``earlier`` has the last kept time of keys (``key``, ``ts``) from input that
    lies wholly before these rows.
    """
    reach, micros = seconds * MICROS, F.unix_micros(ts)
    piece = lambda at: F.floor(at / F.lit(piece_seconds * MICROS)).cast("long")
    timed = rows.withColumns({"_key": F.col(key), "_piece": piece(micros), "_at": micros})
    kind = timed.schema["_key"].dataType
    schema = lambda *names: T.StructType([T.StructField("_key", kind), *[T.StructField(n, T.LongType()) for n in names]])
    by_piece = lambda df: df.repartition("_key", "_piece").sortWithinPartitions("_key", "_piece", "_at")
    outcomes = by_piece(timed.select("_key", "_piece", "_at")).mapInArrow(_outcomes(reach), schema("_piece", "until", "last"))
    if earlier is not None:
        at = F.unix_micros(ts)
        outcomes = outcomes.union(earlier.select(F.col(key), piece(at), F.lit(-1).cast("long"), at))
    entries = outcomes.repartition("_key").sortWithinPartitions("_key", "_piece", "until").mapInArrow(
        _entries(reach), schema("_piece", "before"))
    same = timed["_key"].eqNullSafe(entries["_key"]) & (timed["_piece"] == entries["_piece"])
    entered = timed.join(entries, same).select(timed["*"], "before")
    return by_piece(entered).mapInArrow(_kept(reach), entered.schema).select(*rows.columns)
