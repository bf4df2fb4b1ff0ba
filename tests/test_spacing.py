"""Keeping a key's rows apart, against a plain loop over all rows."""

import datetime as dt
import random

import pytest

from streamlens.jobs import keyvalues
from streamlens.operators.spacing import keep_spaced

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _plain(rows, seconds):
    """Greatest value per key and time, then each key's rows in order."""
    sends = {}
    for key, at, value in rows:
        held = sends.get((key, at))
        sends[key, at] = value if held is None else max(held, value if value is not None else held)
    last, kept = {}, set()
    for key, at in sorted(sends, key=lambda s: s[1]):
        if key not in last or at > last[key] + dt.timedelta(seconds=seconds):
            last[key] = at
            kept.add((key, at, sends[key, at]))
    return kept


def _rows(seed, count=3000):
    # Made-up sends: a key that never rests, bursts, exact 10-second steps, a NULL key.
    draw = random.Random(seed)
    rows = []
    for key, step in [("HOT", 0.7), ("a", 3), ("b", 10), ("c", 40), (None, 5), ("", 9.999999)]:
        at = START + dt.timedelta(seconds=draw.randrange(100))
        for _ in range(count if key == "HOT" else count // 10):
            at += dt.timedelta(seconds=draw.choice([0, step, step, step * 2 if key != "b" else step]))
            rows.append((key, at, draw.choice([None, 1, 2, 3])))
    draw.shuffle(rows)
    return rows


def _as_set(frame):
    utc = lambda at: at.astimezone(dt.timezone.utc)
    found = [(r.key, utc(r.arrived_at), r.value) for r in frame.collect()]
    assert len(found) == len(set(found))
    return set(found)


@pytest.mark.parametrize("piece_seconds", [4, 25, 600, 10_000])
def test_pieces_do_not_change_the_result(spark, piece_seconds):
    rows = [(key, at, value) for key, at, value in _rows(piece_seconds)]
    sends = {(key, at): 1 for key, at, _ in rows}
    frame = spark.createDataFrame([(k, at, 1) for k, at in sends], "key STRING, arrived_at TIMESTAMP, value INT")
    assert _as_set(keep_spaced(frame, "key", "arrived_at", 10, piece_seconds=piece_seconds)) == \
        _plain([(k, at, 1) for k, at in sends], 10)


@pytest.mark.parametrize("slices", [1, 2, 7])
def test_micro_batches_do_not_change_the_result(spark, scratch, slices):
    rows = _rows(1, 800)
    spark.createDataFrame(rows * 2, "key STRING, arrived_at TIMESTAMP, value INT").write.parquet(f"{scratch}/retried_values.parquet")
    assert _as_set(keyvalues.retried_values_dedup(spark, scratch, slices=slices)) == _plain(rows, 10)


@pytest.mark.parametrize("job,table", [(keyvalues.retried_values_dedup, "retried_values"),
                                       (keyvalues.keyvalue_dedup_within, "keyed_values")])
def test_stored_tables(spark, sf001, odd, job, table):
    for data_dir in (sf001, odd):
        rows = [(r.key, r.arrived_at.astimezone(dt.timezone.utc), r.value)
                for r in spark.read.parquet(f"{data_dir}/{table}.parquet").collect()]
        assert _as_set(job(spark, data_dir)) == _plain(rows, 10)
